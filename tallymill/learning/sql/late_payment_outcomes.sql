SELECT id AS invoice_id,
       NOT EXISTS (FROM invoices version
                   WHERE version.id = issued.id AND version.status = 'paid'
                     AND version._updated <= created_at + INTERVAL 20 DAY) AS late
FROM ${dim_invoices} issued
WHERE is_trial IS NOT TRUE AND strftime(created_at, '%Y-%m') = '2024-04'
