-- What duplicate_charges must return, in DuckDB SQL. The tests compare the two.
SELECT transaction_id, lag(transaction_id) OVER alike AS previous_transaction_id, card_id, merchant_id, amount,
       authorized_at, lag(authorized_at) OVER alike AS previous_authorized_at
FROM card_transactions
WHERE transaction_type = 'PURCHASE' AND status IN ('AUTHORIZED', 'POSTED', 'DISPUTED')
  AND amount > 0 AND merchant_id IS NOT NULL
WINDOW alike AS (PARTITION BY card_id, merchant_id, amount, billing_currency ORDER BY authorized_at, transaction_id)
QUALIFY authorized_at <= previous_authorized_at + INTERVAL 120 SECONDS
