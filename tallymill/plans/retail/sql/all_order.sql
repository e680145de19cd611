SELECT customer_id, city_id, product_id, units_sold, total_amount_sold, time_id, time_id // 100 AS year,
       (time_id % 100 + 2) // 3 AS quarter, time_id % 100 AS month
FROM ${sale_fact}
