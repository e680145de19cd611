SELECT month, sale_team, sale AS sale_name, count(DISTINCT account_id) AS account_count,
       sum(total)::DECIMAL(28, 4) AS total
FROM (SELECT *, last_day(month_start) + INTERVAL 17 HOUR AS closed_at FROM ${dated_usages})
JOIN ${sales_accounts} account USING (account_id)
LEFT JOIN ${customer_history} owner
       ON owner.email = account.email AND valid_from <= closed_at AND coalesce(valid_to, 'infinity') > closed_at
GROUP BY ALL
