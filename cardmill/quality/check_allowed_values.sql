-- What check_allowed_values must return, in DuckDB SQL. The tests compare the two.
WITH address_rows AS (
    SELECT customer_id, generate_subscripts(addresses, 1) AS n, unnest(addresses) AS a FROM customers
), asset_rows AS (
    SELECT template_id, generate_subscripts(assets, 1) AS n, unnest(assets) AS a FROM design_templates
), cells(table_name, record_id, element, column_name, bad_value, allowed) AS (
    SELECT 'customers', customer_id, 0, 'gender', gender, 'M F X' FROM customers
    UNION ALL SELECT 'customers', customer_id, 0, 'income_range', income_range,
        'BELOW_1K 1K_3K 3K_5K 5K_10K 10K_20K ABOVE_20K' FROM customers
    UNION ALL SELECT 'customers', customer_id, 0, 'kyc_status', kyc_status,
        'PENDING IN_REVIEW APPROVED REJECTED' FROM customers
    UNION ALL SELECT 'customers', customer_id, 0, 'status', status, 'ACTIVE SUSPENDED CLOSED BLOCKED' FROM customers
    UNION ALL SELECT 'customers', customer_id, n, 'address_type', a.address_type,
        'RESIDENTIAL BILLING COMMERCIAL OTHER' FROM address_rows
    UNION ALL SELECT 'card_types', card_type_id::VARCHAR, 0, 'product_class', product_class,
        'CREDIT DEBIT PREPAID' FROM card_types
    UNION ALL SELECT 'card_types', card_type_id::VARCHAR, 0, 'network', network,
        'VISA MASTERCARD ELO AMEX HIPERCARD' FROM card_types
    UNION ALL SELECT 'card_types', card_type_id::VARCHAR, 0, 'tier', tier,
        'STANDARD GOLD PLATINUM BLACK INFINITE' FROM card_types
    UNION ALL SELECT 'cards', card_id, 0, 'card_format', card_format, 'PHYSICAL VIRTUAL BOTH' FROM cards
    UNION ALL SELECT 'cards', card_id, 0, 'status', status,
        'PENDING_ACTIVATION ACTIVE BLOCKED_TEMPORARY BLOCKED_FRAUD EXPIRED CANCELLED LOST STOLEN' FROM cards
    UNION ALL SELECT 'card_limits', card_id, 0, 'set_by', set_by, 'SYSTEM CUSTOMER RISK_ANALYST' FROM card_limits
    UNION ALL SELECT 'card_status_history', history_id::VARCHAR, 0, 'initiated_by', initiated_by,
        'CUSTOMER SYSTEM RISK_ANALYST FRAUD_ENGINE SUPPORT' FROM card_status_history
    UNION ALL SELECT 'card_status_history', history_id::VARCHAR, 0, 'channel', channel,
        'APP WEB IVR BRANCH API BATCH' FROM card_status_history
    UNION ALL SELECT 'card_transactions', transaction_id, 0, 'transaction_type', transaction_type,
        'PURCHASE REFUND CASH_WITHDRAWAL BALANCE_LOAD FEE REVERSAL CHARGEBACK INTEREST CASH_ADVANCE'
        FROM card_transactions
    UNION ALL SELECT 'card_transactions', transaction_id, 0, 'status', status,
        'AUTHORIZED POSTED REVERSED DECLINED CANCELLED DISPUTED' FROM card_transactions
    UNION ALL SELECT 'design_templates', template_id, 0, 'category', category,
        'CLASSIC NATURE SPORTS ART GRADIENT PATTERN CUSTOM LIMITED_EDITION' FROM design_templates
    UNION ALL SELECT 'design_templates', template_id, n, 'asset_type', a.asset_type,
        'BACKGROUND LOGO ICON OVERLAY TEXTURE SIGNATURE_STRIP CHIP_AREA HOLOGRAM' FROM asset_rows
    UNION ALL SELECT 'design_templates', template_id, n, 'file_format', a.file_format,
        'PNG SVG JPEG WEBP PDF' FROM asset_rows
    UNION ALL SELECT 'design_templates', template_id, n, 'color_profile', a.color_profile,
        'sRGB CMYK P3' FROM asset_rows
    UNION ALL SELECT 'card_designs', design_id, 0, 'approval_status', approval_status,
        'PENDING APPROVED REJECTED CANCELLED' FROM card_designs
)
SELECT table_name, record_id, element::INT AS element, column_name, bad_value
FROM cells
WHERE NOT list_contains(string_split(allowed, ' '), bad_value)
