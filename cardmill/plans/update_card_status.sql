-- What update_card_status must return, in DuckDB SQL. The tests compare the two.
WITH RECURSIVE requests AS (
    SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY requested_at, request_id) AS turn,
           (length(reason) > 255 OR length(operator_id) > 100
            OR initiated_by NOT IN ('CUSTOMER', 'SYSTEM', 'RISK_ANALYST', 'FRAUD_ENGINE', 'SUPPORT')
            OR channel NOT IN ('APP', 'WEB', 'IVR', 'BRANCH', 'API', 'BATCH')) IS TRUE AS is_invalid,
           CASE WHEN new_status = 'ACTIVE' THEN ['PENDING_ACTIVATION', 'BLOCKED_TEMPORARY']
                WHEN new_status IN ('BLOCKED_TEMPORARY', 'LOST', 'STOLEN', 'EXPIRED') THEN ['ACTIVE']
                WHEN new_status = 'BLOCKED_FRAUD' THEN ['ACTIVE', 'BLOCKED_TEMPORARY']
                WHEN new_status = 'CANCELLED' THEN ['ACTIVE', 'BLOCKED_TEMPORARY', 'BLOCKED_FRAUD', 'LOST', 'STOLEN']
                ELSE [] END AS reachable_from
    FROM (SELECT DISTINCT * FROM card_requests WHERE request_kind = 'STATUS')
), states(card_id, turn, status) AS (
    SELECT card_id, 1::BIGINT, status FROM cards
    UNION ALL
    SELECT card_id, turn + 1, if(list_contains(reachable_from, status) AND NOT is_invalid, new_status, status)
    FROM states JOIN requests USING (card_id, turn)
), judged AS (
    SELECT *, CASE WHEN status IS NULL THEN 'CARD_NOT_FOUND'
                   WHEN status = new_status THEN NULL
                   WHEN NOT list_contains(reachable_from, status) THEN 'ILLEGAL_TRANSITION'
                   WHEN is_invalid THEN 'INVALID_ARGUMENT' END AS error_reason
    FROM requests LEFT JOIN states USING (card_id, turn)
)
SELECT request_id, card_id, status AS previous_status, new_status,
       CASE WHEN error_reason IS NOT NULL THEN 'REJECTED' WHEN status = new_status THEN 'NO_CHANGE' ELSE 'APPLIED' END
           AS outcome,
       error_reason,
       CASE error_reason WHEN 'CARD_NOT_FOUND' THEN 51000 WHEN 'ILLEGAL_TRANSITION' THEN 51001 END AS error_code
FROM judged
