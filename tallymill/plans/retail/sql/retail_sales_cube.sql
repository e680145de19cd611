SELECT grouping(year, city_id, size)::INT AS level, year, city_id, size, count(DISTINCT customer_id) AS customers,
       sum(units_sold) AS units_sold, sum(total_amount_sold) AS total_amount_sold
FROM ${all_order}
LEFT JOIN ${product_dim} USING (product_id)
GROUP BY CUBE (year, city_id, size)
HAVING count(*) > 0
