-- What active_cards must return, in DuckDB SQL. The tests compare the two.
WITH dated AS (
    SELECT *, make_timestamp(expiry_year, expiry_month, 1, 0, 0, 0) AS expires_at
    FROM (FROM cards WHERE expiry_month BETWEEN 1 AND 12 AND expiry_year BETWEEN 1753 AND 9999 OFFSET 0)
), faces AS (
    SELECT card_id, display_name, thumbnail_url, primary_color
    FROM card_designs LEFT JOIN design_templates USING (template_id)
    WHERE is_current AND approval_status = 'APPROVED'
)
SELECT card_id, customer_id, masked_pan, card_holder_name, right(masked_pan, 4) AS last_four_digits,
       expiry_month, expiry_year, expires_at, card_format, is_contactless, is_online_enabled, is_international,
       status, activated_at, last_used_at, type_name AS card_type_name, product_class, network, tier,
       currency, credit_limit, available_balance, balance, pending_amount, due_date,
       display_name AS template_name, thumbnail_url AS design_thumbnail_url, primary_color AS design_primary_color
FROM dated JOIN card_types USING (card_type_id) JOIN card_accounts USING (card_id) LEFT JOIN faces USING (card_id)
WHERE status = 'ACTIVE' AND expires_at > TIMESTAMP '2024-02-01'
