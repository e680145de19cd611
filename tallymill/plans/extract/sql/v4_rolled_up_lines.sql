SELECT header.billing_cycle, header.account_id, line.product_name AS service_type,
       header.id AS invoice_id, header.status, header.is_trial,
       sum(line.subtotal)::DECIMAL(28, 4) AS subtotal, sum(line.total)::DECIMAL(28, 4) AS total
FROM ${v4_invoice_headers} header
JOIN invoice_invoice_line link ON link.invoice_id = header.id
JOIN invoice_lines line ON line.id = link.invoice_line_id
GROUP BY ALL
