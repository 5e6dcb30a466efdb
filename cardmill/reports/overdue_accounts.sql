-- What overdue_accounts must return, in DuckDB SQL. The tests compare the two.
SELECT card_id, customer_id, currency, due_date, statement_balance,
       coalesce(CASE WHEN last_payment_date::DATE >= last_statement_date THEN last_payment_amount END, 0)
           AS paid_amount,
       minimum_payment - paid_amount AS overdue_amount,
       (DATE '2024-01-15' - due_date)::INT AS days_overdue,
       ['1-30', '31-60', '61-90', '91+'][least((days_overdue + 29) // 30, 4)] AS age_band
FROM card_accounts JOIN cards USING (card_id) JOIN card_types USING (card_type_id)
WHERE product_class = 'CREDIT' AND days_overdue > 0 AND overdue_amount > 0
