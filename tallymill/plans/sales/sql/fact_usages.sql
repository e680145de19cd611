WITH issued AS (
    SELECT billing_cycle, account_id, service_type, is_old, sum(subtotal) AS gross, sum(total) AS net,
           sum(if(status = 'open', total, 0)) AS unpaid, sum(if(status = 'paid', total, 0)) AS settled
    FROM (SELECT *, true AS is_old FROM ${current_invoices} WHERE starts_with(coalesce(billing_version, '3'), '3')
          UNION ALL BY NAME
          SELECT *, false AS is_old FROM ${v4_invoice_rollup})
    WHERE status IN ('open', 'paid') AND NOT coalesce(is_trial, false)
    GROUP BY ALL
), metered AS (
    SELECT billing_cycle, account_id, service_name AS service_type, id AS bill_id, total AS billed
    FROM ${usage_bills}
    WHERE is_metered
), rated AS (
    SELECT billing_cycle, account_id, service_type, sum(subtotal) AS gross, sum(total) AS net
    FROM metered JOIN ${current_bill_lines} USING (bill_id)
    GROUP BY ALL
), generations AS (
    SELECT billing_cycle, account_id, service_type, 0 AS uninvoiced, unpaid, settled, gross, net
    FROM issued
    WHERE is_old
    UNION ALL
    SELECT billing_cycle, account_id, service_type, billed - ifnull(unpaid, 0), ifnull(unpaid, 0),
           ifnull(settled, 0), ifnull(rated.gross, 0), ifnull(rated.net, 0)
    FROM (SELECT billing_cycle, account_id, service_type, sum(billed) AS billed FROM metered GROUP BY ALL)
    LEFT JOIN rated USING (billing_cycle, account_id, service_type)
    LEFT JOIN (FROM issued WHERE NOT is_old) USING (billing_cycle, account_id, service_type)
)
SELECT billing_cycle, account_id, service_type, sum(uninvoiced)::DECIMAL(28, 4) AS usage_open,
       sum(unpaid)::DECIMAL(28, 4) AS total_open, sum(settled)::DECIMAL(28, 4) AS total_paid,
       sum(gross)::DECIMAL(28, 4) AS subtotal, sum(net)::DECIMAL(28, 4) AS total,
       sum(gross - net)::DECIMAL(28, 4) AS discount
FROM generations
GROUP BY ALL
