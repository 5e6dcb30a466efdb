-- What stream_daily_limit_usage must return, in DuckDB SQL. The tests compare the two.
SELECT card_id, transaction_type, authorized_at::DATE AS spend_date, count(*) AS transaction_count,
       sum(amount)::DECIMAL(25, 2) AS daily_amount, max(daily_purchase_limit) AS daily_limit,
       (max(daily_purchase_limit) - sum(amount))::DECIMAL(25, 2) AS remaining_amount
FROM card_transactions LEFT JOIN card_limits USING (card_id)
WHERE status IN ('AUTHORIZED', 'POSTED') AND transaction_type IN ('PURCHASE', 'CASH_WITHDRAWAL', 'CASH_ADVANCE')
GROUP BY ALL
