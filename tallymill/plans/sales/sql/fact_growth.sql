WITH paired AS (
    SELECT *, lag({total: total, subtotal: subtotal}) OVER (PARTITION BY account_id, service_type ORDER BY month) AS earlier
    FROM ${dated_usages}
)
SELECT account_id, service_type, billing_cycle, month AS billing_month,
       total AS total_in_cycle, if(earlier IS NULL, 0, earlier.total) AS previous_total,
       (total - previous_total)::DECIMAL(28, 4) AS growth_amount_total,
       subtotal AS subtotal_in_cycle, if(earlier IS NULL, 0, earlier.subtotal) AS previous_subtotal,
       (subtotal - previous_subtotal)::DECIMAL(28, 4) AS growth_amount_subtotal
FROM paired
