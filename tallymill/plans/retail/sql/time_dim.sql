SELECT strftime(start, '%Y%m')::INT AS time_id, strftime(start, '%Y-%m') AS month_name,
       month(start)::INT AS month, quarter(start)::INT AS quarter, year(start)::INT AS year
FROM (SELECT unnest(generate_series(date_trunc('month', min(l_shipdate)), max(l_shipdate), INTERVAL 1 MONTH)) AS start
      FROM lineitem)
