-- What monthly_statements must return, in DuckDB SQL. The tests compare the two.
WITH lines AS (
    SELECT *, CASE WHEN transaction_type = 'PURCHASE' THEN 'purchase'
                   WHEN transaction_type IN ('CASH_WITHDRAWAL', 'CASH_ADVANCE') THEN 'cash'
                   WHEN transaction_type IN ('FEE', 'INTEREST') THEN 'fee' ELSE 'other' END AS section
    FROM card_transactions
    WHERE status IN ('POSTED', 'DISPUTED')
), totals AS (
    SELECT card_id, billing_currency, date_trunc('month', authorized_at)::DATE AS statement_month, customer_id,
           count(*) AS line_count,
           sum(if(section = 'purchase', amount, 0))::DECIMAL(25, 2) AS purchase_amount,
           sum(if(section = 'cash', amount, 0))::DECIMAL(25, 2) AS cash_amount,
           sum(if(section = 'fee', amount, 0))::DECIMAL(25, 2) AS fee_amount,
           sum(if(section = 'other', amount, 0))::DECIMAL(25, 2) AS other_amount,
           sum(amount)::DECIMAL(25, 2) AS total_amount
    FROM lines JOIN cards USING (card_id)
    GROUP BY ALL
), addressees AS (
    SELECT customer_id,
           list_concat([a FOR a IN addresses IF a.is_billing], [a FOR a IN addresses IF a.is_primary])[1] AS address
    FROM customers
)
SELECT totals.*,
       (sum(total_amount) OVER (PARTITION BY card_id, billing_currency ORDER BY statement_month))::DECIMAL(25, 2)
           AS running_total,
       address.address_id AS billing_address_id, address.zip_code AS billing_zip_code
FROM totals LEFT JOIN addressees USING (customer_id)
