-- What product_eligibility must return, in DuckDB SQL. The tests compare the two.
WITH floors(income_range, income) AS (
    VALUES ('BELOW_1K', 0), ('1K_3K', 1000), ('3K_5K', 3000), ('5K_10K', 5000), ('10K_20K', 10000), ('ABOVE_20K', 20000)
)
SELECT customer_id, card_type_id, type_name, product_class, annual_fee
FROM customers c
LEFT JOIN floors USING (income_range)
JOIN card_types p ON (minimum_income IS NULL OR income >= minimum_income)
                 AND (minimum_credit_score IS NULL OR credit_score >= minimum_credit_score)
WHERE kyc_status = 'APPROVED' AND status = 'ACTIVE' AND is_active AND NOT EXISTS (
    FROM cards k
    WHERE k.customer_id = c.customer_id AND k.card_type_id = p.card_type_id AND k.status NOT IN ('CANCELLED', 'EXPIRED')
)
