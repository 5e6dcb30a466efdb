-- What match_refunds must return, in DuckDB SQL. The tests compare the two.
WITH kept AS (
    FROM card_transactions WHERE status NOT IN ('DECLINED', 'CANCELLED')
), matched AS (
    SELECT r.*, p.transaction_id AS purchase_id, p.amount AS purchase_amount
    FROM kept r
    LEFT JOIN kept p ON p.transaction_type = 'PURCHASE' AND p.card_id = r.card_id
                    AND p.authorization_code = r.authorization_code AND p.authorized_at <= r.authorized_at
    WHERE r.transaction_type IN ('REFUND', 'REVERSAL', 'CHARGEBACK')
    QUALIFY row_number() OVER (PARTITION BY r.transaction_id ORDER BY p.authorized_at DESC, p.transaction_id DESC) = 1
)
SELECT transaction_id, card_id, transaction_type, abs(amount) AS returned_amount, purchase_id, purchase_amount,
       (sum(abs(amount)) FILTER (purchase_id IS NOT NULL)
            OVER (PARTITION BY purchase_id ORDER BY authorized_at, transaction_id))::DECIMAL(25, 2) AS returned_to_date,
       CASE WHEN purchase_id IS NULL THEN 'UNMATCHED' WHEN returned_to_date > purchase_amount THEN 'EXCESS'
            ELSE 'MATCHED' END AS verdict
FROM matched
