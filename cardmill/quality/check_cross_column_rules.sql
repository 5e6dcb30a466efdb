-- What check_cross_column_rules must return, in DuckDB SQL. The tests compare the two.
WITH pairs(table_name, card_id, rule_name, left_value, right_value) AS (
    SELECT 'card_limits', card_id, 'DAILY_PURCHASE_OVER_MONTHLY', daily_purchase_limit, monthly_purchase_limit
    FROM card_limits
    UNION ALL
    SELECT 'card_limits', card_id, 'DAILY_WITHDRAWAL_OVER_MONTHLY', daily_withdrawal_limit, monthly_withdrawal_limit
    FROM card_limits
    UNION ALL
    SELECT 'card_limits', card_id, 'SINGLE_OVER_DAILY', single_transaction_limit, daily_purchase_limit FROM card_limits
    UNION ALL
    SELECT 'card_accounts', card_id, 'AVAILABLE_OVER_LIMIT', available_balance, credit_limit FROM card_accounts
)
SELECT * FROM pairs WHERE left_value > right_value
