WITH orphans (reference, missing_key) AS (
    SELECT 'customer.c_nationkey', c_nationkey::BIGINT FROM customer ANTI JOIN nation ON n_nationkey = c_nationkey
    UNION ALL
    SELECT 'supplier.s_nationkey', s_nationkey FROM supplier ANTI JOIN nation ON n_nationkey = s_nationkey
    UNION ALL
    SELECT 'orders.o_custkey', o_custkey FROM orders ANTI JOIN customer ON c_custkey = o_custkey
    UNION ALL
    SELECT 'lineitem.l_orderkey', l_orderkey FROM lineitem ANTI JOIN orders ON o_orderkey = l_orderkey
    UNION ALL
    SELECT 'lineitem.l_partkey', l_partkey FROM lineitem ANTI JOIN part ON p_partkey = l_partkey
    UNION ALL
    SELECT 'lineitem.l_suppkey', l_suppkey FROM lineitem ANTI JOIN supplier ON s_suppkey = l_suppkey
    UNION ALL
    SELECT 'invoices.account_id', account_id
    FROM ${current_invoices} ANTI JOIN accounts ON accounts.id = account_id
    UNION ALL
    SELECT 'bills.account_id', account_id FROM ${current_bills} ANTI JOIN accounts ON accounts.id = account_id
    UNION ALL
    SELECT 'bill_lines.bill_id', bill_id FROM ${current_bill_lines} ANTI JOIN bills ON bills.id = bill_id
    UNION ALL
    SELECT 'balance_adjustments.account_id', account_id
    FROM ${current_balance_adjustments} ANTI JOIN accounts ON accounts.id = account_id
    UNION ALL
    SELECT 'balance_adjustments.invoice_id', invoice_id
    FROM ${current_balance_adjustments} ANTI JOIN invoices ON invoices.id = invoice_id
    UNION ALL
    SELECT 'balance_adjustments.payment_id', payment_id
    FROM ${current_balance_adjustments} ANTI JOIN payments ON payments.id = payment_id
    UNION ALL
    SELECT 'invoice_invoice_line.invoice_id', invoice_id
    FROM invoice_invoice_line ANTI JOIN invoices ON id = invoice_id
    UNION ALL
    SELECT 'invoice_invoice_line.invoice_line_id', invoice_line_id
    FROM invoice_invoice_line ANTI JOIN invoice_lines ON id = invoice_line_id
)
SELECT *, count(*) AS child_rows FROM orphans WHERE missing_key IS NOT NULL GROUP BY ALL
