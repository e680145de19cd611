SELECT invoice.id AS invoice_id, invoice.account_id, count(charge.id) AS charge_count,
       ifnull(total, 0) AS invoice_total, ifnull(sum(amount), 0)::DECIMAL(28, 4) AS charged,
       (invoice_total - charged)::DECIMAL(28, 4) AS difference
FROM ${current_invoices} invoice
LEFT JOIN ${current_balance_adjustments} charge ON charge.invoice_id = invoice.id AND type = 'decrease'
WHERE status = 'paid' AND NOT coalesce(is_trial, false)
GROUP BY invoice.id, invoice.account_id, total
HAVING abs(difference) > 0.1
