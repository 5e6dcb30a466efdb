-- What release_stale_holds must return, in DuckDB SQL. The tests compare the two.
WITH stale AS (
    SELECT card_id, count(*) AS hold_count, sum(amount)::DECIMAL(25, 2) AS hold_amount,
           min(authorized_at) AS oldest_hold_at
    FROM card_transactions
    WHERE status = 'AUTHORIZED' AND amount > 0 AND authorized_at < TIMESTAMP '2024-01-02'
    GROUP BY card_id
)
SELECT stale.*, greatest(least(hold_amount, a.pending_amount), 0)::DECIMAL(25, 2) AS released_amount,
       (a.pending_amount - released_amount)::DECIMAL(25, 2) AS pending_amount,
       (a.available_balance + released_amount)::DECIMAL(25, 2) AS available_balance
FROM stale JOIN card_accounts a USING (card_id)
