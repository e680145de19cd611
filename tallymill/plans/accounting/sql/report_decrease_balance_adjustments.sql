SELECT charge.id AS balance_adjustment_id, email, month, charge.created_at, service_type, billing_cycle,
       amount AS total_amount, primary_amount, promotion_amount, invoice.id AS invoice_id
FROM ${booked_adjustments} charge
LEFT JOIN ${dim_invoices} invoice ON invoice.id = charge.invoice_id
WHERE type = 'decrease'
