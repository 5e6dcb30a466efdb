-- What check_orphans must return, in DuckDB SQL. The tests compare the two.
WITH links(table_name, record_id, column_name, parent_table, missing_key) AS (
    SELECT 'cards', card_id, 'customer_id', 'customers', customer_id FROM cards
    UNION ALL SELECT 'cards', card_id, 'card_type_id', 'card_types', card_type_id::VARCHAR FROM cards
    UNION ALL SELECT 'card_accounts', card_id, 'card_id', 'cards', card_id FROM card_accounts
    UNION ALL SELECT 'card_limits', card_id, 'card_id', 'cards', card_id FROM card_limits
    UNION ALL SELECT 'card_status_history', history_id::VARCHAR, 'card_id', 'cards', card_id FROM card_status_history
    UNION ALL SELECT 'card_transactions', transaction_id, 'card_id', 'cards', card_id FROM card_transactions
    UNION ALL SELECT 'card_transactions', transaction_id, 'account_id', 'card_accounts', account_id
        FROM card_transactions
    UNION ALL SELECT 'card_designs', design_id, 'card_id', 'cards', card_id FROM card_designs
    UNION ALL SELECT 'card_designs', design_id, 'template_id', 'design_templates', template_id FROM card_designs
), parents(parent_table, missing_key) AS (
    SELECT 'customers', customer_id FROM customers
    UNION ALL SELECT 'card_types', card_type_id::VARCHAR FROM card_types
    UNION ALL SELECT 'cards', card_id FROM cards
    UNION ALL SELECT 'card_accounts', account_id FROM card_accounts
    UNION ALL SELECT 'design_templates', template_id FROM design_templates
)
SELECT * FROM links ANTI JOIN parents USING (parent_table, missing_key)
