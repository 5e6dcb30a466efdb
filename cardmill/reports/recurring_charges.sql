-- What recurring_charges must return, in DuckDB SQL. The tests compare the two.
WITH series AS (
    SELECT card_id, merchant_id, amount, list_sort(list(DISTINCT authorized_at::DATE)) AS dates
    FROM card_transactions
    WHERE transaction_type = 'PURCHASE' AND status IN ('AUTHORIZED', 'POSTED', 'DISPUTED')
      AND amount > 0 AND merchant_id IS NOT NULL
    GROUP BY ALL
)
SELECT card_id, merchant_id, amount, len(dates)::INT AS charge_count, dates[1] AS first_date, dates[-1] AS last_date,
       status AS card_status
FROM series LEFT JOIN cards USING (card_id)
WHERE len(dates) >= 3 AND list_bool_and([dates[i + 1] - dates[i] BETWEEN 27 AND 34 FOR i IN range(1, len(dates))])
