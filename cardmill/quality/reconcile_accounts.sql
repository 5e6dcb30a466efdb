-- What reconcile_accounts must return, in DuckDB SQL. The tests compare the two.
SELECT a.account_id, a.card_id, pending_amount, count(amount) AS hold_count,
       coalesce(sum(amount), 0)::DECIMAL(25, 2) AS ledger_pending,
       (pending_amount - ledger_pending)::DECIMAL(25, 2) AS pending_gap,
       CASE WHEN credit_limit > 0 THEN available_balance + balance + pending_amount - credit_limit END::DECIMAL(25, 2)
           AS available_gap,
       pending_gap = 0 AND coalesce(available_gap, 0) = 0 AS reconciled
FROM card_accounts a LEFT JOIN card_transactions t ON t.account_id = a.account_id AND status = 'AUTHORIZED'
GROUP BY a.account_id, a.card_id, pending_amount, credit_limit, available_balance, balance
