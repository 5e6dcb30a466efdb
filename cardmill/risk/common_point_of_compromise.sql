-- What common_point_of_compromise must return, in DuckDB SQL. The tests compare the two.
WITH blocks AS (
    SELECT card_id, min(changed_at) AS blocked_at FROM card_status_history WHERE new_status = 'BLOCKED_FRAUD' GROUP BY 1
), visits AS (
    SELECT *, authorized_at BETWEEN blocked_at - INTERVAL 840 HOURS AND blocked_at - INTERVAL 24 HOURS AS is_suspect
    FROM card_transactions LEFT JOIN blocks USING (card_id)
    WHERE transaction_type = 'PURCHASE' AND merchant_id IS NOT NULL
), merchants AS (
    SELECT merchant_id, count(DISTINCT card_id) FILTER (is_suspect) AS blocked_cards,
           count(DISTINCT card_id) AS all_cards,
           min(authorized_at) FILTER (is_suspect) AS first_suspect_at,
           max(authorized_at) FILTER (is_suspect) AS last_suspect_at
    FROM visits
    GROUP BY merchant_id
)
SELECT *, blocked_cards / all_cards / (sum(blocked_cards) OVER () / sum(all_cards) OVER ()) AS lift
FROM merchants
QUALIFY blocked_cards >= 3
