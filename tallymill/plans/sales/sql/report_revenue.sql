SELECT email, payment_type, '' AS type, usage.* EXCLUDE (account_id), first_cycle,
       sale AS sale_name, customer_type, sale_team, is_test
FROM ${fact_usages} usage
JOIN ${sales_accounts} USING (account_id)
LEFT JOIN ${dim_first_cycle} USING (account_id)
LEFT JOIN ${dim_customer} USING (email)
