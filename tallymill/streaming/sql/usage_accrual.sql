SELECT billing_cycle, account_id, service_name, count(*) AS line_count,
       sum(line.subtotal)::DECIMAL(28, 4) AS subtotal, sum(line.total)::DECIMAL(28, 4) AS total
FROM ${current_bill_lines} line
JOIN ${usage_bills} bill ON bill.id = line.bill_id
GROUP BY ALL
