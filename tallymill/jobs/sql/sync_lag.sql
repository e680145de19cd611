WITH versions (stream, id, version, is_live) AS (
    SELECT 'accounts', id, _updated, true FROM accounts
    UNION ALL SELECT 'payments', id, _updated, true FROM payments
    UNION ALL SELECT 'balance_adjustments', id, _updated, true FROM balance_adjustments
    UNION ALL SELECT 'invoices', id, _updated, true FROM invoices
    UNION ALL SELECT 'bills', id, _updated, true FROM bills
    UNION ALL SELECT 'bill_lines', id, _updated, true FROM bill_lines
    UNION ALL SELECT 'payment_requests', id, _updated, _sdc_deleted_at IS NULL FROM payment_requests
), late AS (
    SELECT replace(id_column, '_id', 's') AS stream, id, _updated AS version, min(arrived_at) AS arrived_at
    FROM (UNPIVOT late_deliveries ON COLUMNS('_id$$') INTO NAME id_column VALUE id)
    GROUP BY ALL
), timed AS (
    SELECT *, greatest(version, arrived_at) <= '2024-05-31 19:00:00' AS was_synced
    FROM versions LEFT JOIN late USING (stream, id, version)
), records AS (
    SELECT stream, max(version) AS latest, max(version) FILTER (was_synced) AS synced,
           arg_max(is_live, version) AS lives, arg_max(is_live, version) FILTER (was_synced) AS lived
    FROM timed
    GROUP BY stream, id
), judged AS (
    SELECT *, latest IS DISTINCT FROM synced AND (lives OR lived) AS lags,
           ifnull(latest < max(synced) OVER (PARTITION BY stream), false) AS is_behind
    FROM records
), streams AS (
    SELECT unnest(['accounts', 'payments', 'balance_adjustments', 'invoices', 'bills', 'bill_lines',
                   'payment_requests']) AS stream
)
SELECT stream, count(*) FILTER (lives) AS source_rows,
       count(*) FILTER (lags AND NOT is_behind) AS rows_pending,
       count(*) FILTER (lags AND is_behind) AS rows_missed,
       min(latest) FILTER (lags AND is_behind) AS reset_cursor
FROM streams LEFT JOIN judged USING (stream)
GROUP BY stream
