-- What check_status_history must return, in DuckDB SQL. The tests compare the two.
WITH legal(previous_status, targets) AS (
    VALUES ('N/A', ['PENDING_ACTIVATION']), ('PENDING_ACTIVATION', ['ACTIVE']),
           ('ACTIVE', ['BLOCKED_TEMPORARY', 'BLOCKED_FRAUD', 'CANCELLED', 'LOST', 'STOLEN', 'EXPIRED']),
           ('BLOCKED_TEMPORARY', ['ACTIVE', 'BLOCKED_FRAUD', 'CANCELLED']),
           ('BLOCKED_FRAUD', ['CANCELLED']), ('LOST', ['CANCELLED']), ('STOLEN', ['CANCELLED'])
), chained AS (
    SELECT *, lag(new_status, 1, 'N/A') OVER in_time AS left_at, lead(history_id) OVER in_time IS NULL AS is_last
    FROM card_status_history
    WINDOW in_time AS (PARTITION BY card_id ORDER BY changed_at, history_id)
)
SELECT card_id, history_id, 'BROKEN_CHAIN' AS problem, left_at AS expected_status, previous_status AS found_status
FROM chained WHERE previous_status <> left_at
UNION ALL
SELECT card_id, history_id, 'ILLEGAL_MOVE', NULL, new_status
FROM chained LEFT JOIN legal USING (previous_status) WHERE list_contains(targets, new_status) IS NOT TRUE
UNION ALL
SELECT card_id, history_id, 'STATUS_MISMATCH', new_status, status
FROM chained JOIN cards USING (card_id) WHERE is_last AND new_status <> status
UNION ALL
SELECT card_id, NULL, 'NO_HISTORY', NULL, status FROM cards ANTI JOIN card_status_history USING (card_id)
