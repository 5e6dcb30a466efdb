-- What refresh_monthly_spend must return, in DuckDB SQL. The tests compare the two.
SELECT card_id, date_trunc('month', authorized_at)::DATE AS statement_month,
       transaction_type, merchant_category_code, billing_currency,
       CASE WHEN min(t.created_at) >= TIMESTAMP '2023-12-04' THEN 'INSERTED'
            WHEN max(t.created_at) >= TIMESTAMP '2023-12-04' THEN 'UPDATED' ELSE 'UNCHANGED' END AS merge_action,
       count(*) FILTER (t.created_at >= TIMESTAMP '2023-12-04') AS added_count,
       count(*) AS transaction_count,
       sum(amount)::DECIMAL(25, 2) AS total_amount,
       -- Rounded half away from zero in integer arithmetic, because avg() would give a double.
       ((sign(sum(amount)) * (((abs(sum(amount)) * 2000000)::HUGEINT + count(*)) // (2 * count(*))))::DECIMAL(30, 0)
           * 0.000001)::DECIMAL(19, 6) AS avg_amount,
       max(amount) AS max_single_transaction,
       min(authorized_at) AS first_transaction_at,
       max(authorized_at) AS last_transaction_at
FROM card_transactions t JOIN cards USING (card_id) JOIN card_types USING (card_type_id)
WHERE t.status IN ('POSTED', 'REVERSED', 'DISPUTED')
GROUP BY ALL
