SELECT time_id, city_id, product_id, ifnull(stock.units, 0) AS stocked, ifnull(sales.units, 0) AS sold,
       sold > stocked AS is_short
FROM (SELECT time_id, city_id, product_id, sum(quantity) AS units
      FROM ${inventory_fact} JOIN ${store_dim} USING (store_id)
      GROUP BY ALL) stock
FULL JOIN (SELECT time_id, city_id, product_id, sum(units_sold) AS units FROM ${sale_fact} GROUP BY ALL) sales
    USING (time_id, city_id, product_id)
WHERE city_id IS NOT NULL AND product_id IS NOT NULL
