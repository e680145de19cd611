WITH held AS (
    WITH invoices AS (FROM main.invoices WHERE _updated <= '2024-05-31 19:00:00'),
    bills AS (FROM main.bills WHERE _updated <= '2024-05-31 19:00:00'),
    bill_lines AS (FROM main.bill_lines WHERE _updated <= '2024-05-31 19:00:00')
    FROM ${fact_usages}
), fresh AS ${fact_usages}
SELECT billing_cycle, account_id, service_type, if(count(*) = 2, 'updated', min(side)) AS change,
       min(total) FILTER (side = 'deleted') AS total_before, min(total) FILTER (side = 'inserted') AS total_after
FROM (SELECT *, 'deleted' AS side FROM (FROM held EXCEPT FROM fresh)
      UNION ALL
      SELECT *, 'inserted' FROM (FROM fresh EXCEPT FROM held))
GROUP BY billing_cycle, account_id, service_type
