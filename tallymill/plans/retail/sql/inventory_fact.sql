SELECT strftime(l_shipdate, '%Y%m')::INT AS time_id, l_suppkey AS store_id, l_partkey AS product_id,
       sum(l_quantity) AS quantity
FROM lineitem
WHERE l_shipdate IS NOT NULL
GROUP BY ALL
