SELECT billing_cycle, service_type, (row_number() OVER (service ORDER BY total DESC, account_id))::INT AS position,
       account_id, total, total::DOUBLE / sum(total) OVER service AS share
FROM ${dated_usages}
JOIN ${sales_accounts} USING (account_id)
WHERE service_type IS NOT NULL AND total > 0
WINDOW service AS (PARTITION BY billing_cycle, service_type)
QUALIFY position <= 10
