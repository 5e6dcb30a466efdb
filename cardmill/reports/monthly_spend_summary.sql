-- What monthly_spend_summary must return, in DuckDB SQL. The tests compare the two.
SELECT card_id, customer_id, masked_pan, right(masked_pan, 4) AS last_four_digits, product_class, network,
       date_trunc('month', authorized_at)::DATE AS statement_month,
       transaction_type, merchant_category_code, billing_currency,
       count(*) AS transaction_count,
       sum(amount)::DECIMAL(25, 2) AS total_amount,
       -- Rounded half away from zero in integer arithmetic, because avg() would give a double.
       ((sign(sum(amount)) * (((abs(sum(amount)) * 2000000)::HUGEINT + count(*)) // (2 * count(*))))::DECIMAL(30, 0)
           * 0.000001)::DECIMAL(19, 6) AS avg_amount,
       max(amount) AS max_single_transaction,
       min(authorized_at) AS first_transaction_at,
       max(authorized_at) AS last_transaction_at,
       count(*) FILTER (t.is_online) AS online_count,
       count(*) FILTER (t.is_international) AS international_count,
       count(*) FILTER (t.is_contactless) AS contactless_count,
       count(*) FILTER (t.status = 'REVERSED') AS reversal_count,
       count(*) FILTER (t.status = 'DISPUTED') AS dispute_count
FROM card_transactions t JOIN cards USING (card_id) JOIN card_types USING (card_type_id)
WHERE t.status IN ('POSTED', 'REVERSED', 'DISPUTED')
GROUP BY ALL
