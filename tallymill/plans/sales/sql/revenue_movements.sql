WITH active AS ${active_account_months}
SELECT strftime(month_start, '%Y-%m') AS month,
       CASE WHEN revenue IS NULL THEN 'lost'
            WHEN month_start = first_active THEN 'new'
            WHEN last_revenue IS NULL THEN 'returned'
            WHEN revenue > last_revenue THEN 'grown'
            WHEN revenue < last_revenue THEN 'shrunk'
            ELSE 'flat' END AS movement,
       count(*) AS account_count, sum(ifnull(revenue, 0) - ifnull(last_revenue, 0))::DECIMAL(28, 4) AS change
FROM active
FULL JOIN (SELECT account_id, month_start + INTERVAL 1 MONTH AS month_start, revenue AS last_revenue FROM active)
    USING (account_id, month_start)
JOIN (SELECT account_id, min(month_start) AS first_active FROM active GROUP BY ALL) USING (account_id)
WHERE month BETWEEN '2022-07' AND '2024-06'
GROUP BY ALL
