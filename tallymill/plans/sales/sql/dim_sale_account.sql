SELECT id, email, tenant_id, payment_type, first_cycle, is_test
FROM ${current_accounts}
LEFT JOIN ${dim_first_cycle} ON account_id = id
