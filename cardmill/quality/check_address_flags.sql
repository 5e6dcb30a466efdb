-- What check_address_flags must return, in DuckDB SQL. The tests compare the two.
SELECT customer_id,
       coalesce(len(addresses), 0)::INT AS address_count,
       coalesce(len([a FOR a IN addresses IF a.is_primary]), 0)::INT AS primary_count,
       coalesce(len([a FOR a IN addresses IF a.is_billing]), 0)::INT AS billing_count
FROM customers
WHERE primary_count <> 1 OR billing_count <> 1
