WITH members AS (
    SELECT account_id, try_strptime(first_cycle, '%d-%m-%Y') AS cohort,
           count(*) OVER (PARTITION BY first_cycle) AS cohort_size
    FROM ${dim_first_cycle}
    JOIN ${sales_accounts} USING (account_id)
    WHERE regexp_full_match(first_cycle, '01-(0[1-9]|1[0-2])-[0-9]{4}')
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, datediff('month', cohort, month_start)::INT AS months_since,
       cohort_size, count(*) AS active_accounts, sum(revenue)::DECIMAL(28, 4) AS total,
       count(*) / cohort_size AS retention
FROM members
JOIN ${active_account_months} USING (account_id)
WHERE month_start >= cohort
GROUP BY cohort_month, months_since, cohort_size
