WITH cycles AS (
    SELECT try_strptime(billing_cycle, '%d-%m-%Y') AS start
    FROM ${current_invoices}
    WHERE regexp_full_match(billing_cycle, '01-(0[1-9]|1[0-2])-[0-9]{4}')
)
SELECT strftime(start, '01-%m-%Y') AS billing_cycle_key, strftime(start, '%Y-%m') AS month,
       strftime(start - INTERVAL 1 MONTH, '%Y-%m') AS previous_month,
       strftime(start + INTERVAL 1 MONTH, '%Y-%m') AS next_month
FROM (SELECT unnest(generate_series(min(start), max(start), INTERVAL 1 MONTH)) AS start FROM cycles)
