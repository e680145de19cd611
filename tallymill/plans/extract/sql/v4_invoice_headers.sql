SELECT *
FROM ${current_invoices}
WHERE billing_version LIKE '4%'
  AND regexp_full_match(billing_cycle, '01-(0[1-9]|1[0-2])-[0-9]{4}')
  AND billing_cycle[7:10] || billing_cycle[4:5] >= '202302'
