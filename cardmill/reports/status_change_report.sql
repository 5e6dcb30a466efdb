-- What status_change_report must return, in DuckDB SQL. The tests compare the two.
WITH moves AS (
    SELECT *, epoch_us(lead(changed_at) OVER (PARTITION BY card_id ORDER BY changed_at, history_id))
              - epoch_us(changed_at) AS micros
    FROM card_status_history
)
SELECT date_trunc('month', changed_at)::DATE AS change_month, previous_status, new_status, initiated_by,
       coalesce(moves.channel, 'NONE') AS channel,
       count(*) AS move_count,
       count(DISTINCT card_id) AS card_count,
       count(*) FILTER (initiated_by IN ('RISK_ANALYST', 'SUPPORT') AND operator_id IS NULL) AS missing_operator_count,
       count(micros) AS ended_count,
       median(micros::DOUBLE) / 3600000000 AS median_hours
FROM moves
GROUP BY ALL
