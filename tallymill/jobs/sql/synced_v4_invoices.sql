WITH held AS ${v4_invoices_in_march}
SELECT fresh.*,
       CASE WHEN held.invoice_id IS NULL THEN 'inserted'
            WHEN held IS DISTINCT FROM fresh THEN 'updated'
            ELSE 'unchanged' END AS action
FROM ${v4_invoice_rollup} fresh
LEFT JOIN held USING (billing_cycle, account_id, service_type, invoice_id)
UNION ALL
SELECT *, 'unchanged' FROM held ANTI JOIN ${billing_cycles} USING (billing_cycle)
