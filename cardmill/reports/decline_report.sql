-- What decline_report must return, in DuckDB SQL. The tests compare the two.
WITH attempts AS (
    SELECT date_trunc('month', authorized_at)::DATE AS report_month,
           coalesce(product_class, 'UNKNOWN') AS product_class,
           CASE WHEN is_online THEN 'ONLINE' WHEN t.is_contactless THEN 'CONTACTLESS' ELSE 'OTHER' END AS channel,
           coalesce(decline_reason, 'UNSTATED') AS decline_reason, t.status, card_id
    FROM card_transactions t LEFT JOIN cards USING (card_id) LEFT JOIN card_types USING (card_type_id)
    WHERE transaction_type IN ('PURCHASE', 'CASH_WITHDRAWAL', 'CASH_ADVANCE')
), segments AS (
    SELECT report_month, product_class, channel, count(*) AS attempts FROM attempts GROUP BY ALL
)
SELECT report_month, product_class, channel, decline_reason, count(*) AS declined_count,
       count(DISTINCT card_id) AS card_count, max(attempts) AS attempt_count, count(*) / max(attempts) AS decline_rate
FROM attempts JOIN segments USING (report_month, product_class, channel)
WHERE status = 'DECLINED'
GROUP BY ALL
