SELECT 'quantity_sale_year_fact' AS table_name, count(*) AS row_count, sum(units_sold) AS units_sold,
       sum(total_amount_sold) AS total_amount_sold
FROM ${sales_by_year}
UNION ALL
SELECT 'quantity_sale_quarter_fact', count(*), sum(units_sold), sum(total_amount_sold) FROM ${sales_by_quarter}
UNION ALL
SELECT 'all_order', count(*), sum(units_sold), sum(total_amount_sold) FROM ${all_order}
