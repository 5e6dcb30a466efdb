-- What merchant_dispute_rates must return, in DuckDB SQL. The tests compare the two.
WITH purchases AS (
    FROM card_transactions
    WHERE transaction_type = 'PURCHASE' AND status IN ('POSTED', 'REVERSED', 'DISPUTED') AND merchant_id IS NOT NULL
), spellings AS (
    SELECT merchant_id, merchant_name FROM purchases WHERE merchant_name IS NOT NULL GROUP BY merchant_id, merchant_name
    QUALIFY row_number() OVER (PARTITION BY merchant_id ORDER BY count(*) DESC, merchant_name) = 1
), rates AS (
    SELECT merchant_id, date_trunc('month', authorized_at)::DATE AS report_month, spellings.merchant_name,
           count(*) AS purchase_count, count(DISTINCT card_id) AS card_count,
           count(*) FILTER (status = 'DISPUTED') AS dispute_count,
           count(*) FILTER (status = 'REVERSED') AS reversal_count,
           count(*) FILTER (status = 'DISPUTED') / count(*) AS dispute_rate
    FROM purchases LEFT JOIN spellings USING (merchant_id)
    GROUP BY ALL
)
SELECT *, CASE WHEN purchase_count >= 20
               THEN rank() OVER (PARTITION BY report_month, purchase_count >= 20 ORDER BY dispute_rate DESC)
          END::INT AS dispute_rank
FROM rates
