-- What credit_exposure_rollup must return, in DuckDB SQL. The tests compare the two.
WITH credit AS (
    SELECT card_accounts.*, customer_id, tier AS product_tier,
           CASE WHEN credit_score BETWEEN 0 AND 499 THEN 'LOW' WHEN credit_score BETWEEN 500 AND 749 THEN 'MID'
                WHEN credit_score BETWEEN 750 AND 1000 THEN 'HIGH' ELSE 'UNKNOWN' END AS band
    FROM card_accounts JOIN cards USING (card_id) JOIN card_types USING (card_type_id)
    LEFT JOIN customers USING (customer_id)
    WHERE product_class = 'CREDIT'
)
SELECT (grouping(product_tier) + grouping(band))::INT AS rollup_level, currency,
       coalesce(product_tier, 'ALL') AS tier, coalesce(band, 'ALL') AS score_band,
       count(*) AS account_count,
       count(DISTINCT customer_id) AS customer_count,
       count(*) FILTER (available_balance < 0) AS overdrawn_count,
       sum(credit_limit)::DECIMAL(25, 2) AS total_limit,
       sum(balance)::DECIMAL(25, 2) AS total_balance,
       sum(pending_amount)::DECIMAL(25, 2) AS total_pending,
       CASE WHEN total_limit > 0 THEN total_balance::DOUBLE / total_limit::DOUBLE END AS utilization
FROM credit
GROUP BY currency, ROLLUP (product_tier, band)
