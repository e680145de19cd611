SELECT email, payment_type, '' AS type, billing_cycle, month, due_date, balance, topup, this_month_debt,
       other_month_debt, sale AS sale_name, sale_team, primary_balance, promotion_balance
FROM ${fact_payment_requests}
JOIN ${sales_accounts} USING (account_id)
LEFT JOIN ${dim_customer} USING (email)
