-- What installment_schedule must return, in DuckDB SQL. The tests compare the two.
WITH payments AS (
    SELECT *, (amount::DECIMAL(25, 2) * 100)::BIGINT AS cents,
           unnest(generate_series(1, installments))::INT AS installment_number
    FROM card_transactions
    WHERE transaction_type = 'PURCHASE' AND status = 'POSTED' AND amount > 0 AND installments BETWEEN 2 AND 24
), priced AS (
    SELECT *, ((cents // installments + if(installment_number = 1, cents % installments, 0)) * 0.01) AS due
    FROM payments
)
SELECT transaction_id, installment_number, card_id, billing_currency,
       (date_trunc('month', authorized_at) + to_months(installment_number))::DATE AS due_month,
       due::DECIMAL(15, 2) AS installment_amount,
       (amount - sum(due) OVER (PARTITION BY transaction_id ORDER BY installment_number))::DECIMAL(15, 2)
           AS remaining_amount
FROM priced
