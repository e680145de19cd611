WITH sides AS (
    SELECT report_key, month, run_at IS NOT NULL AS is_stored,
           [primary_amount_increased, promotion_amount_increased,
            -primary_amount_decreased, -promotion_amount_decreased] AS movements
    FROM (FROM ${monthly_balance_report} UNION ALL BY NAME FROM ${report_customer_balances})
)
SELECT report_key, month,
       CASE WHEN count(*) = 2 THEN 'changed' WHEN bool_or(is_stored) THEN 'stale' ELSE 'missing' END AS change,
       (min(list_sum(movements)) FILTER (is_stored))::DECIMAL(28, 4) AS stored_net,
       (min(list_sum(movements)) FILTER (NOT is_stored))::DECIMAL(28, 4) AS rebuilt_net
FROM sides
GROUP BY report_key, month
HAVING count(DISTINCT movements) = count(*)
