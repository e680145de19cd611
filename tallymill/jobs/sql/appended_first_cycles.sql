SELECT *
FROM (SELECT *, 1 AS run_number
      FROM (WITH invoices AS (FROM main.invoices WHERE _updated <= '2024-03-31 19:00:00') FROM ${dim_first_cycle})
      UNION ALL
      SELECT *, 2 FROM ${dim_first_cycle})
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY run_number) = 1
