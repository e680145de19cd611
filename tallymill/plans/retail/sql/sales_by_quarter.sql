SELECT quarter, year, sum(units_sold) AS units_sold, sum(total_amount_sold) AS total_amount_sold
FROM ${all_order}
GROUP BY ALL
