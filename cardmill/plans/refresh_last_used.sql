-- What refresh_last_used must return, in DuckDB SQL. The tests compare the two.
WITH uses AS (
    SELECT card_id, max(authorized_at) AS used_at
    FROM card_transactions
    WHERE transaction_type IN ('PURCHASE', 'CASH_WITHDRAWAL', 'CASH_ADVANCE') AND status <> 'DECLINED'
    GROUP BY card_id
)
SELECT card_id, c.last_used_at AS previous_last_used_at, greatest(c.last_used_at, used_at) AS last_used_at,
       used_at IS NOT NULL AND (used_at <= c.last_used_at) IS NOT TRUE AS changed
FROM cards c LEFT JOIN uses USING (card_id)
