-- What month_end_card_base must return, in DuckDB SQL. The tests compare the two.
WITH standing AS (
    SELECT card_id, month::DATE AS report_month, last(new_status ORDER BY changed_at, history_id) AS status
    FROM generate_series(DATE '2018-12-01', DATE '2024-01-01', INTERVAL 1 MONTH) AS months(month)
    JOIN card_status_history ON changed_at < month + INTERVAL 1 MONTH
    GROUP BY ALL
), compared AS (
    SELECT *, lag(status) OVER (PARTITION BY card_id ORDER BY report_month) AS status_before FROM standing
)
SELECT report_month, coalesce(card_types.product_class, 'UNKNOWN') AS product_class, compared.status,
       count(*) AS card_count, count(*) FILTER (compared.status IS DISTINCT FROM status_before) AS entered_count
FROM compared LEFT JOIN cards USING (card_id) LEFT JOIN card_types USING (card_type_id)
WHERE report_month >= DATE '2019-01-01'
GROUP BY ALL
