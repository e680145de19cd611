SELECT email, billing_cycle, month, due_date, balance, topup, this_month_debt, other_month_debt, primary_balance
FROM ${fact_payment_requests}
JOIN ${sales_accounts} USING (account_id)
