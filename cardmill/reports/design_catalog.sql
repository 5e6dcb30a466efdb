-- What design_catalog must return, in DuckDB SQL. The tests compare the two.
WITH layers AS (
    SELECT template_id, layer.asset_id, layer.is_print_ready
    FROM (SELECT template_id, unnest(assets) AS layer FROM design_templates)
), paired AS (
    SELECT template_id, count(asset_id) AS total_assets, count(*) FILTER (is_print_ready) AS print_ready_assets,
           bool_and(is_print_ready) AS is_fully_print_ready,
           count(DISTINCT card_id) FILTER (is_current AND approval_status = 'APPROVED') AS cards_currently_using
    FROM design_templates LEFT JOIN layers USING (template_id) LEFT JOIN card_designs USING (template_id)
    GROUP BY ALL
)
SELECT template_id, template_name, display_name, version, description, category, tags, primary_color, secondary_color,
       base_image_url, thumbnail_url, is_dark_theme, is_default, compatible_product_classes, compatible_networks,
       download_count, total_assets, print_ready_assets, is_fully_print_ready, cards_currently_using,
       created_at, updated_at,
       (SELECT count(asset_id) FROM layers WHERE template_id = t.template_id) AS asset_count,
       (SELECT count(*) FROM layers WHERE template_id = t.template_id AND is_print_ready) AS ready_asset_count
FROM design_templates t JOIN paired USING (template_id)
WHERE is_active
