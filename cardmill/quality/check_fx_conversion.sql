-- What check_fx_conversion must return, in DuckDB SQL. The tests compare the two.
SELECT transaction_id, original_currency, billing_currency, amount,
       round(original_amount::DECIMAL(25, 2) * exchange_rate, 2)::DECIMAL(25, 2) AS expected_amount,
       (amount - expected_amount)::DECIMAL(25, 2) AS difference,
       CASE WHEN expected_amount IS NULL OR original_currency IS NULL THEN 'INCOMPLETE'
            WHEN difference BETWEEN -0.01 AND 0.01 THEN 'OK' ELSE 'MISMATCH' END AS verdict
FROM card_transactions
WHERE is_international OR original_amount IS NOT NULL OR original_currency IS NOT NULL OR exchange_rate IS NOT NULL
