WITH fresh AS ${v4_invoice_rollup}
SELECT *, NULL::TIMESTAMP AS _sdc_deleted_at FROM fresh
UNION ALL BY NAME
SELECT billing_cycle, account_id, service_type, invoice_id, TIMESTAMP '2024-07-31 19:00:00' AS _sdc_deleted_at
FROM ${v4_invoices_in_march}
SEMI JOIN ${billing_cycles} USING (billing_cycle)
ANTI JOIN fresh USING (billing_cycle, account_id, service_type, invoice_id)
