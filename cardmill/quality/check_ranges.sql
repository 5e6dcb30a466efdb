-- What check_ranges must return, in DuckDB SQL. The tests compare the two.
WITH cells(table_name, record_id, column_name, number, low, high) AS (
    SELECT 'customers', customer_id, 'credit_score', credit_score, 0, 1000 FROM customers
    UNION ALL SELECT 'card_types', card_type_id::VARCHAR, 'minimum_credit_score', minimum_credit_score, 0, 1000
        FROM card_types
    UNION ALL SELECT 'cards', card_id, 'expiry_month', expiry_month, 1, 12 FROM cards
    UNION ALL SELECT 'cards', card_id, 'expiry_year', expiry_year, 2020, NULL FROM cards
    UNION ALL SELECT 'card_transactions', transaction_id, 'installments', installments, 1, 24 FROM card_transactions
    UNION ALL SELECT 'card_accounts', card_id, 'credit_limit', credit_limit, 0, NULL FROM card_accounts
    UNION ALL SELECT 'card_accounts', card_id, 'pending_amount', pending_amount, 0, NULL FROM card_accounts
)
SELECT table_name, record_id, column_name, number::DECIMAL(15, 2) AS bad_value
FROM cells
WHERE number < low OR number > high
