-- What process_transactions must return, in DuckDB SQL. The tests compare the two.
WITH RECURSIVE sent AS (
    SELECT DISTINCT * REPLACE (
        coalesce(transaction_type, 'PURCHASE') AS transaction_type, coalesce(status, 'AUTHORIZED') AS status
    )
    FROM transaction_requests
), requests AS (
    SELECT r.*, credit_limit, daily_purchase_limit, requested_at::DATE AS day,
           row_number() OVER (PARTITION BY card_id ORDER BY requested_at, request_id) AS turn,
           list_position(['PURCHASE', 'CASH_WITHDRAWAL', 'CASH_ADVANCE'], transaction_type) AS kind,
           is_online AND amount > online_transaction_limit AS over_online_limit,
           CASE WHEN cards.status <> 'ACTIVE' THEN 'CARD_NOT_ACTIVE'
                WHEN kind > 0 AND amount > single_transaction_limit THEN 'EXCEEDS_SINGLE_TRANSACTION_LIMIT'
           END AS obstacle,
           CASE WHEN cards.status IS NULL OR account_id IS NULL THEN 'CARD_NOT_FOUND'
                WHEN amount IS NULL OR length(merchant_name) > 255 OR length(merchant_id) > 50
                  OR length(merchant_category_code) > 4 OR length(authorization_code) > 20
                  OR installments NOT BETWEEN 1 AND 24
                  OR r.status NOT IN ('AUTHORIZED', 'POSTED', 'REVERSED', 'DECLINED', 'CANCELLED', 'DISPUTED')
                  OR transaction_type NOT IN ('PURCHASE', 'REFUND', 'CASH_WITHDRAWAL', 'BALANCE_LOAD', 'FEE',
                                              'REVERSAL', 'CHARGEBACK', 'INTEREST', 'CASH_ADVANCE')
                    THEN 'INVALID_ARGUMENT'
                WHEN amount <= 0 AND transaction_type NOT IN ('REFUND', 'REVERSAL') THEN 'AMOUNT_NOT_POSITIVE'
                WHEN kind > 0 AND r.status NOT IN ('AUTHORIZED', 'DECLINED') THEN obstacle
           END AS rejection,
           (SELECT coalesce(sum(t.amount), 0) FROM card_transactions t
            WHERE t.card_id = r.card_id AND t.transaction_type = r.transaction_type
              AND t.authorized_at::DATE = r.requested_at::DATE AND t.status IN ('AUTHORIZED', 'POSTED')) AS booked
    FROM sent r
    LEFT JOIN cards USING (card_id) LEFT JOIN card_accounts USING (card_id) LEFT JOIN card_limits USING (card_id)
), states(card_id, done, objection, available, pending, last_day, spent) AS (
    SELECT card_id, 0::BIGINT, NULL::VARCHAR, available_balance::DECIMAL(25, 2), pending_amount::DECIMAL(25, 2),
           NULL::DATE, [0, 0, 0]::DECIMAL(25, 2)[]
    FROM card_accounts
    UNION ALL
    SELECT card_id, turn, verdict, available - moved, pending + if(status = 'AUTHORIZED', moved, 0), day,
           [today[i] + if(kind = i, moved, 0) FOR i IN [1, 2, 3]]
    FROM (
        SELECT r.*, available, pending, if(day = last_day, spent, [0, 0, 0]) AS today,
               rejection IS NULL AND status IN ('AUTHORIZED', 'POSTED') AS would_move,
               status = 'AUTHORIZED' AND kind > 0 AS is_tested,
               CASE WHEN NOT would_move THEN NULL
                    WHEN status = 'AUTHORIZED' AND obstacle IS NOT NULL THEN obstacle
                    WHEN is_tested AND booked + today[kind] + amount > daily_purchase_limit THEN 'EXCEEDS_DAILY_LIMIT'
                    WHEN is_tested AND over_online_limit THEN 'EXCEEDS_ONLINE_LIMIT'
                    WHEN is_tested AND amount > available THEN 'INSUFFICIENT_FUNDS'
                    WHEN available - amount > credit_limit OR pending + if(status = 'AUTHORIZED', amount, 0) < 0
                        THEN 'ACCOUNT_RULE'
               END AS verdict,
               if(would_move AND verdict IS NULL, amount, 0) AS moved
        FROM states s JOIN requests r ON r.card_id = s.card_id AND turn = done + 1
    )
), judged AS (
    SELECT r.*, coalesce(rejection, objection) AS reason,
           CASE WHEN rejection IS NOT NULL OR objection = 'ACCOUNT_RULE' THEN 'REJECTED'
                WHEN objection IS NOT NULL THEN 'DECLINED' ELSE status END AS outcome
    FROM requests r LEFT JOIN states s ON s.card_id = r.card_id AND done = turn
)
SELECT request_id, card_id, outcome, reason,
       CASE rejection WHEN 'CARD_NOT_FOUND' THEN 51000 WHEN 'AMOUNT_NOT_POSITIVE' THEN 51000
                      WHEN 'CARD_NOT_ACTIVE' THEN 51001 WHEN 'EXCEEDS_SINGLE_TRANSACTION_LIMIT' THEN 51002
       END AS error_code,
       CASE WHEN outcome <> 'REJECTED'
            THEN left(sha256('transaction_id/transaction_requests/' || request_id), 32)::UUID::VARCHAR
       END AS transaction_id
FROM judged
