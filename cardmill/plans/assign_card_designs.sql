-- What assign_card_designs must return, in DuckDB SQL. The tests compare the two.
WITH judged AS (
    SELECT DISTINCT request_id, card_id, template_id,
           CASE WHEN product_class IS NULL THEN 'CARD_NOT_FOUND'
                WHEN status IN ('CANCELLED', 'EXPIRED') THEN 'CARD_CLOSED'
                WHEN t.is_active IS NOT TRUE THEN 'TEMPLATE_UNAVAILABLE'
                WHEN list_contains(from_json(try_cast(compatible_product_classes AS JSON), '["VARCHAR"]'),
                                   product_class) IS NOT TRUE THEN 'INCOMPATIBLE'
                WHEN length(custom_name_text) > 26 OR length(custom_color) > 7 OR length(monogram) > 2
                    THEN 'INVALID_ARGUMENT'
           END AS error_reason
    FROM card_requests LEFT JOIN cards USING (card_id)
    LEFT JOIN card_types p ON p.card_type_id = cards.card_type_id
    LEFT JOIN design_templates t USING (template_id)
    WHERE request_kind = 'DESIGN'
), codes(error_reason, error_code) AS (
    VALUES ('CARD_NOT_FOUND', 51000), ('CARD_CLOSED', 51001), ('TEMPLATE_UNAVAILABLE', 51002), ('INCOMPATIBLE', 51003)
)
SELECT request_id, card_id, template_id, if(error_reason IS NULL, 'ASSIGNED', 'REJECTED') AS outcome,
       error_reason, error_code,
       if(outcome = 'ASSIGNED', left(sha256('design_id/card_requests/' || request_id), 32)::UUID::VARCHAR, NULL)
           AS design_id
FROM judged LEFT JOIN codes USING (error_reason)
