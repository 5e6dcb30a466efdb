-- What issue_cards must return, in DuckDB SQL. The tests compare the two.
WITH judged AS (
    SELECT DISTINCT request_id, customer_id, card_type_id,
           CASE WHEN customers.status IS NULL THEN 'CUSTOMER_NOT_FOUND'
                WHEN kyc_status <> 'APPROVED' THEN 'KYC_NOT_APPROVED'
                WHEN customers.status <> 'ACTIVE' THEN 'CUSTOMER_NOT_ACTIVE'
                WHEN is_active IS NULL THEN 'CARD_TYPE_NOT_FOUND'
                WHEN NOT is_active THEN 'CARD_TYPE_INACTIVE'
                WHEN (length(card_holder_name) <= 100 AND length(masked_pan) <= 19
                      AND expiry_month BETWEEN 1 AND 12 AND expiry_year >= 2020) IS NOT TRUE
                  OR card_format NOT IN ('PHYSICAL', 'VIRTUAL', 'BOTH') OR credit_limit < 0 OR length(issued_by) > 100
                    THEN 'INVALID_ARGUMENT'
                WHEN template_id IS NOT NULL AND template_id NOT IN (SELECT template_id FROM design_templates)
                    THEN 'TEMPLATE_NOT_FOUND'
           END AS error_reason
    FROM card_requests LEFT JOIN customers USING (customer_id) LEFT JOIN card_types USING (card_type_id)
    WHERE request_kind = 'ISSUE'
), codes(error_reason, error_code) AS (
    VALUES ('CUSTOMER_NOT_FOUND', 51000), ('KYC_NOT_APPROVED', 51001), ('CUSTOMER_NOT_ACTIVE', 51002),
           ('CARD_TYPE_NOT_FOUND', 51003), ('CARD_TYPE_INACTIVE', 51004)
)
SELECT request_id, customer_id, card_type_id, if(error_reason IS NULL, 'ISSUED', 'REJECTED') AS outcome,
       error_reason, error_code,
       if(outcome = 'ISSUED', left(sha256('card_id/card_requests/' || request_id), 32)::UUID::VARCHAR, NULL) AS card_id
FROM judged LEFT JOIN codes USING (error_reason)
