WITH judged AS (
    SELECT r.*, a.* EXCLUDE (card_id),
           CASE WHEN r.status <> 'SETTLED' THEN 'NOT_SETTLED' WHEN amount <= 0 THEN 'AMOUNT_NOT_POSITIVE'
                WHEN a.card_id IS NULL THEN 'ACCOUNT_NOT_FOUND'
                WHEN product_class IS DISTINCT FROM 'CREDIT' THEN 'NOT_CREDIT' ELSE 'BOOKED' END AS outcome
    FROM account_repayments r LEFT JOIN card_accounts a ON a.card_id = r.card_id
    LEFT JOIN cards c ON c.card_id = r.card_id LEFT JOIN card_types USING (card_type_id)
    WHERE booked_at IS NULL
), booked AS (
    SELECT repayment_id, balance - sum(amount) OVER so_far AS balance,
           least(credit_limit, available_balance + sum(amount) OVER so_far) AS available_balance,
           if(last_payment_date > paid_at, last_payment_date, paid_at) AS last_payment_date,
           if(last_payment_date > paid_at, last_payment_amount, amount) AS last_payment_amount
    FROM judged WHERE outcome = 'BOOKED' WINDOW so_far AS (PARTITION BY card_id ORDER BY paid_at, repayment_id)
)
SELECT repayment_id, card_id, amount, outcome, booked.* EXCLUDE (repayment_id)
FROM judged LEFT JOIN booked USING (repayment_id)
