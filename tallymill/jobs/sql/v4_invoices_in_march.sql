WITH invoices AS (FROM main.invoices WHERE _updated <= '2024-03-31 19:00:00')
FROM ${v4_invoice_rollup}
