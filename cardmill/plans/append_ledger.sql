-- What append_ledger must return, in DuckDB SQL. The tests compare the two.
SELECT date_trunc('month', authorized_at)::DATE AS ledger_month, date_trunc('month', created_at)::DATE AS arrival_month,
       count(*) AS row_count, count(DISTINCT transaction_id) AS distinct_transactions,
       sum(amount)::DECIMAL(25, 2) AS total_amount
FROM card_transactions
GROUP BY ALL
