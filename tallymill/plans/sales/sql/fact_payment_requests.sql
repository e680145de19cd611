SELECT account.id AS account_id, billing_cycle, month, request.due_date + INTERVAL 7 HOUR AS due_date,
       balance, primary_balance, promotion_balance, topup, this_month_debt, other_month_debt
FROM ${current_payment_requests} request
JOIN ${current_accounts} account USING (tenant_id)
WHERE _sdc_deleted_at IS NULL
  AND (NOT EXISTS (FROM whitelist_users entry WHERE entry.email = account.email)
       OR request.due_date + INTERVAL 7 HOUR
          < (SELECT min(date) FROM whitelist_users entry WHERE entry.email = account.email))
