WITH versions AS (
    SELECT 'accounts' AS stream, id, _updated FROM accounts
    UNION SELECT 'payments', id, _updated FROM payments
    UNION SELECT 'balance_adjustments', id, _updated FROM balance_adjustments
    UNION SELECT 'invoices', id, _updated FROM invoices
    UNION SELECT 'bills', id, _updated FROM bills
    UNION SELECT 'bill_lines', id, _updated FROM bill_lines
), runs AS (
    SELECT unnest(['accounts', 'payments', 'balance_adjustments', 'invoices', 'bills', 'bill_lines']) AS stream, *
    FROM (VALUES (TIMESTAMP '2024-04-30 19:00:00', NULL),
                 (TIMESTAMP '2024-05-31 19:00:00', TIMESTAMP '2024-04-30 19:00:00'),
                 (TIMESTAMP '2024-07-31 19:00:00', TIMESTAMP '2024-05-31 19:00:00')) times (run_at, run_before)
), records AS (
    SELECT runs.stream, run_at, id, max(_updated) AS shown, max(_updated) FILTER (_updated <= run_before) AS held,
           max(held) OVER (PARTITION BY runs.stream, run_at) AS old_bookmark
    FROM runs
    LEFT JOIN versions ON versions.stream = runs.stream AND _updated <= run_at
    GROUP BY runs.stream, run_at, id
)
SELECT stream, run_at, count(id) FILTER (old_bookmark IS NULL OR shown >= old_bookmark) AS rows_read,
       count(id) FILTER (held IS NULL) AS rows_inserted, count(id) FILTER (held < shown) AS rows_updated,
       count(id) AS target_rows, max(shown) AS bookmark
FROM records
GROUP BY ALL
