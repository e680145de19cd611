SELECT id AS account_id, email, payment_type FROM ${current_accounts} WHERE NOT coalesce(is_test, false)
