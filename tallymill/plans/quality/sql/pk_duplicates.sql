WITH keys (check_name, key_1, key_2) AS (
    SELECT 'order_item', l_orderkey::VARCHAR, l_partkey::VARCHAR FROM lineitem WHERE l_partkey IS NOT NULL
    UNION ALL
    SELECT 'invoice_link', invoice_line_id::VARCHAR, invoice_id::VARCHAR
    FROM invoice_invoice_line WHERE invoice_id IS NOT NULL
    UNION ALL
    SELECT 'account_email', email, NULL FROM ${current_accounts}
    UNION ALL
    SELECT 'account_tenant', tenant_id, NULL FROM ${current_accounts}
    UNION ALL
    SELECT 'customer_email', email, NULL
    FROM crm_customers
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC) = 1
)
SELECT *, count(*) AS row_count FROM keys WHERE key_1 IS NOT NULL GROUP BY ALL HAVING row_count > 1
