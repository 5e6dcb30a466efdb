-- What velocity_alerts must return, in DuckDB SQL. The tests compare the two.
WITH marked AS (
    SELECT *, (authorized_at <= lag(authorized_at) OVER in_time + INTERVAL 300 SECONDS) IS NOT TRUE AS opens_burst
    FROM card_transactions
    WHERE transaction_type IN ('PURCHASE', 'CASH_WITHDRAWAL', 'CASH_ADVANCE')
    WINDOW in_time AS (PARTITION BY card_id ORDER BY authorized_at)
), numbered AS (
    SELECT *, sum(opens_burst::INT) OVER (PARTITION BY card_id ORDER BY authorized_at) AS burst FROM marked
)
SELECT card_id, min(authorized_at) AS burst_start, max(authorized_at) AS burst_end, count(*) AS attempt_count,
       count(*) FILTER (status = 'DECLINED') AS declined_count, count(DISTINCT merchant_id) AS merchant_count,
       sum(amount)::DECIMAL(25, 2) AS total_amount
FROM numbered
GROUP BY card_id, burst
HAVING count(*) >= 5
