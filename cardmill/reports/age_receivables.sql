WITH billed AS (
    SELECT transaction_id, card_id, amount, coalesce(posted_at, authorized_at) AS moment
    FROM card_transactions t JOIN cards USING (card_id) JOIN card_types USING (card_type_id)
    WHERE product_class = 'CREDIT' AND t.status IN ('POSTED', 'DISPUTED')
), charges AS (
    SELECT *, sum(amount) OVER (PARTITION BY card_id ORDER BY moment, transaction_id) AS owed FROM billed WHERE amount > 0
), credits AS (
    SELECT card_id, moment AS credited_at, sum(amount) OVER (PARTITION BY card_id ORDER BY moment) AS paid
    FROM (SELECT card_id, -amount AS amount, moment FROM billed WHERE amount < 0
          UNION ALL SELECT card_id, amount, paid_at FROM account_repayments WHERE status = 'SETTLED' AND amount > 0)
)
SELECT transaction_id, card_id, amount, moment AS charged_at,
       greatest(least(amount, owed - coalesce(max(paid), 0)), 0) AS unpaid_amount,
       if(unpaid_amount = 0, greatest(moment, min(credited_at) FILTER (paid >= owed)), NULL) AS paid_off_at,
       if(unpaid_amount > 0, DATE '2024-02-01' - moment::DATE, NULL)::INT AS age_days
FROM charges LEFT JOIN credits USING (card_id)
GROUP BY transaction_id, card_id, amount, moment, owed
