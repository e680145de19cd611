SELECT account_id, * EXCLUDE (account_id, subtotal, total) RENAME (_created AS created_at, _updated AS updated_at)
FROM ${current_invoices}
WHERE status IN ('open', 'paid')
