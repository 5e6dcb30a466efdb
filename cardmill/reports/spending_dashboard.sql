-- What spending_dashboard must return, in DuckDB SQL. The tests compare the two.
WITH totals AS (
    SELECT customer_id, billing_currency, date_trunc('month', authorized_at)::DATE AS spend_month,
           coalesce(t.merchant_category_code, 'NONE') AS merchant_category_code,
           count(*) AS purchase_count, sum(amount)::DECIMAL(25, 2) AS total_amount
    FROM card_transactions t JOIN cards USING (card_id)
    WHERE transaction_type = 'PURCHASE' AND t.status IN ('POSTED', 'DISPUTED') AND amount > 0
    GROUP BY ALL
)
SELECT *,
       total_amount::DOUBLE / (sum(total_amount) OVER one_month)::DOUBLE AS month_share,
       (row_number() OVER (one_month ORDER BY total_amount DESC, merchant_category_code))::INT AS category_rank,
       coalesce((
           SELECT p.total_amount FROM totals p
           WHERE p.customer_id = m.customer_id AND p.billing_currency = m.billing_currency
             AND p.merchant_category_code = m.merchant_category_code
             AND p.spend_month = m.spend_month - INTERVAL 1 MONTH
       ), 0) AS previous_amount
FROM totals m
WINDOW one_month AS (PARTITION BY customer_id, billing_currency, spend_month)
