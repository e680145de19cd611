SELECT CASE grouping(billing_cycle, sale_team, sale_name)
           WHEN 0 THEN 'sale' WHEN 1 THEN 'team' WHEN 3 THEN 'cycle' ELSE 'all' END AS level,
       billing_cycle, sale_team, sale_name, count(DISTINCT email) AS customers,
       sum(total)::DECIMAL(28, 4) AS total, sum(total_paid)::DECIMAL(28, 4) AS total_paid,
       sum(total_open)::DECIMAL(28, 4) AS total_open, sum(discount)::DECIMAL(28, 4) AS discount
FROM ${report_revenue}
GROUP BY ROLLUP (billing_cycle, sale_team, sale_name)
HAVING count(*) > 0
