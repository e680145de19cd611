WITH known AS (
    WITH invoices AS (FROM main.invoices WHERE _updated < '2024-03-31 17:00:00') FROM ${dim_invoices}
), stayed AS (
    SELECT account_id
    FROM ${dim_invoices}
    WHERE is_trial IS NOT TRUE AND billing_cycle IN ('01-04-2024', '01-05-2024', '01-06-2024')
)
SELECT DISTINCT account_id, NOT EXISTS (FROM stayed WHERE stayed.account_id = known.account_id) AS churned
FROM known
WHERE is_trial IS NOT TRUE AND billing_cycle = '01-03-2024' AND account_id IS NOT NULL
