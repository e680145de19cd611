WITH invoices AS (FROM main.invoices WHERE _updated < '2024-05-31 17:00:00'),
accounts AS (FROM main.accounts WHERE _updated < '2024-05-31 17:00:00'),
owed AS (
    SELECT account_id, total, DATE '2024-05-31' - (_created + INTERVAL 7 HOUR)::DATE AS age
    FROM ${current_invoices}
    WHERE status = 'open' AND NOT coalesce(is_trial, false) AND _created < '2024-05-31 17:00:00'
)
SELECT account_id, email, count(*) AS invoice_count,
       ifnull(sum(total) FILTER (age BETWEEN 0 AND 30), 0)::DECIMAL(28, 4) AS days_0_30,
       ifnull(sum(total) FILTER (age BETWEEN 31 AND 60), 0)::DECIMAL(28, 4) AS days_31_60,
       ifnull(sum(total) FILTER (age BETWEEN 61 AND 90), 0)::DECIMAL(28, 4) AS days_61_90,
       ifnull(sum(total) FILTER (age >= 91), 0)::DECIMAL(28, 4) AS days_over_90
FROM owed
JOIN ${current_accounts} ON id = account_id
WHERE NOT is_test
GROUP BY account_id, email
