SELECT bill.id AS bill_id, account_id, billing_cycle, count(line.id) AS line_count,
       ifnull(bill.total, 0) AS bill_total, ifnull(sum(line.total), 0)::DECIMAL(28, 4) AS lines_total,
       (bill_total - lines_total)::DECIMAL(28, 4) AS difference
FROM ${current_bills} bill
LEFT JOIN ${current_bill_lines} line ON line.bill_id = bill.id
WHERE status = 'closed'
GROUP BY bill.id, account_id, billing_cycle, bill.total
HAVING abs(difference) > 0.1
