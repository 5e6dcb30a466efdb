-- What limit_breaches must return, in DuckDB SQL. The tests compare the two.
WITH spend AS (
    SELECT *, transaction_type = 'PURCHASE' AS is_purchase,
           authorized_at::DATE AS day, date_trunc('month', authorized_at)::DATE AS month
    FROM card_transactions JOIN card_limits USING (card_id)
    WHERE status IN ('AUTHORIZED', 'POSTED') AND amount > 0
      AND transaction_type IN ('PURCHASE', 'CASH_WITHDRAWAL', 'CASH_ADVANCE')
), summed(card_id, authorized_at, amount, limit_name, limit_amount, period_start) AS (
    SELECT card_id, authorized_at, amount, 'monthly_purchase_limit', monthly_purchase_limit, month
        FROM spend WHERE is_purchase
    UNION ALL SELECT card_id, authorized_at, amount, 'daily_withdrawal_limit', daily_withdrawal_limit, day
        FROM spend WHERE NOT is_purchase
    UNION ALL SELECT card_id, authorized_at, amount, 'monthly_withdrawal_limit', monthly_withdrawal_limit, month
        FROM spend WHERE NOT is_purchase
    UNION ALL SELECT card_id, authorized_at, amount, 'international_daily_limit', international_daily_limit, day
        FROM spend WHERE is_international
), tested AS (
    SELECT card_id, limit_name, period_start, limit_amount, authorized_at,
           sum(amount) OVER (PARTITION BY card_id, limit_name, period_start ORDER BY authorized_at) AS figure
    FROM summed
    UNION ALL
    SELECT card_id, 'contactless_limit', day, contactless_limit, authorized_at, amount
    FROM spend WHERE is_purchase AND is_contactless
)
SELECT card_id, limit_name, period_start, limit_amount, max(figure)::DECIMAL(25, 2) AS observed_amount,
       min(authorized_at) AS first_breach_at
FROM tested
WHERE figure > limit_amount
GROUP BY ALL
