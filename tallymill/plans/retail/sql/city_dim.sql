SELECT n_nationkey AS city_id, n_name AS city_name, r_name AS state
FROM nation LEFT JOIN region ON r_regionkey = n_regionkey
