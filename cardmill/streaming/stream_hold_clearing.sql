-- What stream_hold_clearing must return, in DuckDB SQL. The tests compare the two.
WITH events AS (
    SELECT DISTINCT request_id, requested_at, card_id, authorization_code, amount,
           coalesce(status, 'AUTHORIZED') AS status
    FROM transaction_requests
    WHERE coalesce(transaction_type, 'PURCHASE') IN ('PURCHASE', 'CASH_WITHDRAWAL', 'CASH_ADVANCE')
      AND card_id IS NOT NULL AND authorization_code IS NOT NULL
)
SELECT h.request_id AS hold_request_id, c.request_id AS clearing_request_id, h.card_id, h.authorization_code,
       h.requested_at AS hold_at, h.amount AS hold_amount, c.requested_at AS clearing_at, c.amount AS clearing_amount,
       c.status AS clearing_status, c.amount - h.amount AS amount_difference
FROM events h
LEFT JOIN events c ON c.status IN ('POSTED', 'REVERSED') AND c.card_id = h.card_id
                  AND c.authorization_code = h.authorization_code
                  AND c.requested_at BETWEEN h.requested_at AND h.requested_at + INTERVAL 168 HOURS
WHERE h.status = 'AUTHORIZED' AND (c.request_id IS NOT NULL OR h.requested_at < TIMESTAMP '2024-01-24')
