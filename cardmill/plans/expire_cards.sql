-- What expire_cards must return, in DuckDB SQL. The tests compare the two.
SELECT card_id,
       CASE WHEN expiry_month BETWEEN 1 AND 12 AND expiry_year BETWEEN 1753 AND 9999
            THEN make_timestamp(expiry_year, expiry_month, 1, 0, 0, 0) END AS expires_at,
       status AS previous_status,
       if(status = 'ACTIVE', 'EXPIRED', status) AS new_status,
       if(status = 'ACTIVE', 'APPLIED', 'REJECTED') AS outcome,
       if(status = 'ACTIVE', TIMESTAMP '2024-02-01', updated_at) AS updated_at
FROM cards
WHERE expires_at <= TIMESTAMP '2024-02-01' AND status NOT IN ('EXPIRED', 'CANCELLED')
