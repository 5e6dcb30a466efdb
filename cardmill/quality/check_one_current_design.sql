-- What check_one_current_design must return, in DuckDB SQL. The tests compare the two.
SELECT design_id, card_id, template_id, assigned_at, count(*) OVER (PARTITION BY card_id) AS current_count
FROM card_designs
WHERE is_current
QUALIFY current_count > 1
