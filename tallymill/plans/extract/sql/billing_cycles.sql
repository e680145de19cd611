SELECT billing_cycle, try_strptime(billing_cycle, '%d-%m-%Y')::DATE AS cycle_start,
       count(*) AS invoice_count
FROM ${v4_invoice_headers}
GROUP BY billing_cycle
