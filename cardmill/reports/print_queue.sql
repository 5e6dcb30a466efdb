-- What print_queue must return, in DuckDB SQL. The tests compare the two.
WITH artwork AS (
    SELECT template_id, true AS found, len(assets) AS layers,
           len([a FOR a IN assets IF (a.is_print_ready AND a.dpi >= 300 AND a.color_profile = 'CMYK') IS NOT TRUE])
               AS unfit,
           from_json(try_cast(compatible_product_classes AS JSON), '["VARCHAR"]') AS classes,
           from_json(try_cast(compatible_networks AS JSON), '["VARCHAR"]') AS networks
    FROM design_templates
)
SELECT d.design_id, card_id, template_id, coalesce(custom_name_text, card_holder_name) AS printed_name,
       coalesce(layers, 0)::INT AS layer_count, coalesce(unfit, 0)::INT AS unfit_layers,
       CASE WHEN found IS NULL THEN 'NO_TEMPLATE'
            WHEN (list_contains(classes, product_class) AND list_contains(networks, network)) IS NOT TRUE
                THEN 'INCOMPATIBLE'
            WHEN layer_count = 0 THEN 'NO_ASSETS'
            WHEN unfit_layers > 0 THEN 'ASSETS_UNFIT'
            ELSE 'READY' END AS verdict
FROM card_designs d JOIN cards USING (card_id)
LEFT JOIN card_types USING (card_type_id) LEFT JOIN artwork USING (template_id)
WHERE is_current AND approval_status = 'APPROVED'
  AND card_format IN ('PHYSICAL', 'BOTH') AND status NOT IN ('CANCELLED', 'EXPIRED')
