-- What customer_portfolio must return, in DuckDB SQL. The tests compare the two.
SELECT customer_id, first_name || ' ' || last_name AS full_name, email, kyc_status,
       customers.status AS customer_status, credit_score, income_range,
       count(card_id) AS total_cards,
       count(*) FILTER (cards.status = 'ACTIVE' AND product_class = 'CREDIT') AS active_credit_cards,
       count(*) FILTER (cards.status = 'ACTIVE' AND product_class = 'DEBIT') AS active_debit_cards,
       count(*) FILTER (cards.status = 'ACTIVE' AND product_class = 'PREPAID') AS active_prepaid_cards,
       coalesce(sum(credit_limit) FILTER (product_class = 'CREDIT'), 0)::DECIMAL(25, 2) AS total_credit_limit,
       coalesce(sum(balance) FILTER (product_class = 'CREDIT'), 0)::DECIMAL(25, 2) AS total_credit_utilized,
       coalesce(sum(available_balance) FILTER (product_class = 'CREDIT'), 0)::DECIMAL(25, 2) AS total_credit_available,
       coalesce(sum(balance) FILTER (product_class = 'PREPAID'), 0)::DECIMAL(25, 2) AS total_prepaid_balance,
       max(last_used_at) AS last_card_used_at, onboarded_at, last_login_at
FROM customers
LEFT JOIN cards USING (customer_id) LEFT JOIN card_types USING (card_type_id) LEFT JOIN card_accounts USING (card_id)
GROUP BY ALL
