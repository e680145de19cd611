SELECT ['cycle_service', 'cycle', 'service', 'all'][grouping(billing_cycle, service_name) + 1] AS level,
       billing_cycle, service_name, count(*) AS bill_count, count(DISTINCT account_id) AS active_accounts
FROM ${usage_bills}
WHERE billing_cycle IS NOT NULL AND service_name IS NOT NULL AND account_id IS NOT NULL
GROUP BY CUBE (billing_cycle, service_name)
HAVING count(*) > 0
