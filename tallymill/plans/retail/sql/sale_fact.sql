SELECT strftime(l_shipdate, '%Y%m')::INT AS time_id, c_nationkey AS city_id, c_custkey AS customer_id,
       l_partkey AS product_id, sum(l_quantity) AS units_sold, sum(l_extendedprice) AS total_amount_sold
FROM lineitem
JOIN orders ON o_orderkey = l_orderkey
JOIN customer ON c_custkey = o_custkey
WHERE l_shipdate IS NOT NULL
GROUP BY ALL
