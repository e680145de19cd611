SELECT balance_adjustment_id, billing_cycle, email, service_type, invoice_id, created_at, total_amount AS total
FROM ${report_decrease_balance_adjustments}
