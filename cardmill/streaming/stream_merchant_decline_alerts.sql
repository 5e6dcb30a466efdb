-- What stream_merchant_decline_alerts must return, in DuckDB SQL. The tests compare the two.
WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 10 MINUTES, authorized_at) - to_minutes(unnest([0, 10, 20])) AS window_start
    FROM card_transactions
    WHERE transaction_type = 'PURCHASE' AND merchant_id IS NOT NULL
)
SELECT merchant_id, window_start, count(*) AS attempt_count, count(*) FILTER (status = 'DECLINED') AS declined_count,
       (sum(amount) FILTER (status = 'DECLINED'))::DECIMAL(25, 2) AS declined_amount
FROM windowed
GROUP BY merchant_id, window_start
HAVING declined_count >= 5 AND 2 * declined_count >= attempt_count
