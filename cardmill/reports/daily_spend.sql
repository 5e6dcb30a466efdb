-- What daily_spend must return, in DuckDB SQL. The tests compare the two.
SELECT card_id, transaction_type, authorized_at::DATE AS spend_date,
       count(*) AS transaction_count, sum(amount)::DECIMAL(25, 2) AS daily_amount
FROM card_transactions
WHERE status IN ('AUTHORIZED', 'POSTED')
GROUP BY ALL
