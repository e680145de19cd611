SELECT id, method, notes FROM ${current_payments}
