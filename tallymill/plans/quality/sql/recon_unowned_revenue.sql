WITH crm AS (
    SELECT email, sale, nullif(lower(trim(regexp_replace(email, '\s+', ' ', 'g'), ' ')), '') AS spelling
    FROM ${dim_customer}
), earners AS (
    SELECT account_id, email, sum(total)::DECIMAL(28, 4) AS total,
           lower(trim(regexp_replace(email, '\s+', ' ', 'g'), ' ')) AS spelling
    FROM ${fact_usages}
    JOIN ${sales_accounts} USING (account_id)
    GROUP BY account_id, email
)
SELECT account_id, earners.email,
       CASE WHEN ifnull(earners.email, '') = '' THEN 'no_email'
            WHEN crm.email IS NOT NULL THEN 'no_salesperson'
            WHEN alike.email IS NOT NULL THEN 'email_differs'
            ELSE 'not_in_crm' END AS reason,
       coalesce(crm.email, alike.email) AS crm_email, total
FROM earners
LEFT JOIN crm ON crm.email = earners.email
LEFT JOIN (SELECT spelling, min(email) AS email FROM crm GROUP BY spelling) alike
       ON alike.spelling = earners.spelling
WHERE sale IS NULL
