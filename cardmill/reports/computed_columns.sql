-- What computed_columns must return, in DuckDB SQL. The tests compare the two.
SELECT card_id, customer_id, right(masked_pan, 4) AS last_four_digits,
       CASE WHEN expiry_month BETWEEN 1 AND 12 AND expiry_year BETWEEN 1753 AND 9999
            THEN make_timestamp(expiry_year, expiry_month, 1, 0, 0, 0) END AS expires_at,
       first_name || ' ' || last_name AS full_name
FROM cards LEFT JOIN customers USING (customer_id)
