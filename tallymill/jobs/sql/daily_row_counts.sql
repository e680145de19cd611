SELECT 'v4_invoices' AS table_name, count(*) AS row_count FROM ${v4_invoice_rollup}
UNION ALL SELECT 'snapshot_customers', count(*) FROM ${customer_history}
UNION ALL SELECT 'dim_customer', count(*) FROM ${dim_customer}
UNION ALL SELECT 'dim_first_cycle', count(*) FROM ${dim_first_cycle}
UNION ALL SELECT 'dim_sale_account', count(*) FROM ${dim_sale_account}
UNION ALL SELECT 'dim_accounts', count(*) FROM ${dim_accounts}
UNION ALL SELECT 'dim_payments', count(*) FROM ${dim_payments}
UNION ALL SELECT 'dim_invoices', count(*) FROM ${dim_invoices}
UNION ALL SELECT 'fact_usages', count(*) FROM ${fact_usages}
UNION ALL SELECT 'fact_growth', count(*) FROM ${fact_growth}
UNION ALL SELECT 'fact_payment_requests', count(*) FROM ${fact_payment_requests}
UNION ALL SELECT 'fact_balance_adjustments', count(*) FROM ${fact_balance_adjustments}
UNION ALL SELECT 'report_revenue', count(*) FROM ${report_revenue}
UNION ALL SELECT 'report_churn_customers', count(*) FROM ${report_churn_customers}
UNION ALL SELECT 'report_overdue_payment_request', count(*) FROM ${report_overdue_payment_request}
UNION ALL SELECT 'report_increase_balance_adjustments', count(*) FROM ${report_increase_balance_adjustments}
UNION ALL SELECT 'report_decrease_balance_adjustments', count(*) FROM ${report_decrease_balance_adjustments}
UNION ALL SELECT 'report_customer_usages', count(*) FROM ${report_customer_usages}
UNION ALL SELECT 'report_monthly_customer_usages', count(*) FROM ${report_monthly_customer_usages}
