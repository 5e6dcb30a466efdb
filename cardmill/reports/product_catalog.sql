-- What product_catalog must return, in DuckDB SQL. The tests compare the two.
SELECT card_type_id, type_name, product_class, network, tier, annual_fee, minimum_income, minimum_credit_score,
       is_active,
       from_json(try_cast(benefits AS JSON), '["VARCHAR"]') AS benefits,
       (SELECT count(*) FROM cards WHERE card_type_id = p.card_type_id) AS card_count,
       (SELECT count(*) FROM cards WHERE card_type_id = p.card_type_id AND status = 'ACTIVE') AS active_card_count
FROM card_types p
