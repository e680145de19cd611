SELECT *, billing_cycle[7:10] || '-' || billing_cycle[4:5] AS month,
       try_strptime(billing_cycle, '%d-%m-%Y') AS month_start
FROM ${fact_usages}
WHERE regexp_full_match(billing_cycle, '01-(0[1-9]|1[0-2])-[0-9]{4}')
