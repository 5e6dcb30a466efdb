WITH uses AS (
    SELECT card_id, date_trunc('month', authorized_at)::DATE AS report_month,
           round(amount::DECIMAL(25, 2) * if(billing_currency = 'BRL', 1, (
               SELECT max_by(brl_per_unit, (rate_date, rate_id)) FROM exchange_rates
               WHERE currency = billing_currency AND brl_per_unit > 0 AND rate_date <= authorized_at::DATE)), 2) AS spend
    FROM card_transactions
    WHERE status IN ('POSTED', 'DISPUTED') AND amount > 0
      AND transaction_type IN ('PURCHASE', 'CASH_WITHDRAWAL', 'CASH_ADVANCE')
), monthly AS (
    SELECT card_id, report_month, sum(spend) AS spend, count(*) - count(spend) AS unconverted FROM uses GROUP BY ALL
), months AS (
    SELECT range::DATE AS report_month FROM range(DATE '2023-08-01', DATE '2024-02-01', INTERVAL 1 MONTH)
)
SELECT date_trunc('month', issued_at)::DATE AS issue_month, coalesce(product_class, 'UNKNOWN') AS product_class,
       m.report_month, count(*) AS card_count,
       count(*) FILTER (activated_at < m.report_month + INTERVAL 1 MONTH) AS activated_count,
       count(own.card_id) AS using_count, count(earlier.card_id) AS retained_count,
       coalesce(sum(own.spend), 0) AS spend_brl, coalesce(sum(own.unconverted), 0)::BIGINT AS unconverted_count
FROM cards c LEFT JOIN card_types USING (card_type_id)
JOIN months m ON m.report_month >= date_trunc('month', issued_at)
LEFT JOIN monthly own ON own.card_id = c.card_id AND own.report_month = m.report_month
LEFT JOIN monthly earlier ON earlier.card_id = own.card_id AND earlier.report_month = m.report_month - INTERVAL 1 MONTH
GROUP BY ALL
