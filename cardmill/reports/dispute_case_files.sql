-- What dispute_case_files must return, in DuckDB SQL. The tests compare the two.
WITH cases AS (
    SELECT d.*,
           (SELECT last(new_status ORDER BY changed_at, history_id) FROM card_status_history h
            WHERE h.card_id = d.card_id AND changed_at <= d.authorized_at) AS status_then,
           (SELECT first(h ORDER BY changed_at, history_id) FROM card_status_history h
            WHERE h.card_id = d.card_id AND changed_at > d.authorized_at
              AND new_status IN ('BLOCKED_FRAUD', 'LOST', 'STOLEN')) AS report,
           (SELECT count(*) FROM card_transactions p
            WHERE p.card_id = d.card_id AND p.merchant_id = d.merchant_id AND p.authorized_at < d.authorized_at
              AND p.status = 'POSTED' AND p.transaction_type = 'PURCHASE') AS earlier_purchases,
           (SELECT count(*) FROM card_transactions p
            WHERE p.card_id = d.card_id AND p.authorized_at < d.authorized_at
              AND p.status = 'DISPUTED') AS earlier_disputes
    FROM card_transactions d
    WHERE status = 'DISPUTED'
)
SELECT transaction_id, card_id, customer_id, merchant_id, amount, authorized_at, status_then,
       report.new_status AS reported_status, report.changed_at AS reported_at, earlier_purchases, earlier_disputes
FROM cases LEFT JOIN cards USING (card_id)
