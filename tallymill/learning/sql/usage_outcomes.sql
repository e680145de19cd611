SELECT account_id, service_name,
       ifnull(sum(total) FILTER (billing_cycle = '01-05-2024'), 0)::DECIMAL(28, 4) AS last_total,
       ifnull(sum(total) FILTER (billing_cycle = '01-06-2024'), 0)::DECIMAL(28, 4) AS actual
FROM ${usage_bills}
WHERE account_id IS NOT NULL AND service_name IS NOT NULL
GROUP BY account_id, service_name
HAVING bool_or(billing_cycle = '01-05-2024')
