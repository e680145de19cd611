SELECT account_id, month_start, sum(total) AS revenue
FROM ${dated_usages}
JOIN ${sales_accounts} USING (account_id)
GROUP BY ALL
HAVING revenue > 0
