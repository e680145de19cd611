SELECT month, if(balance_type = 'primary', 'primary', 'promotion') AS bucket, list(amount ORDER BY amount) AS amounts
FROM ${fact_balance_adjustments}
WHERE type = 'decrease' AND amount IS NOT NULL AND month IS NOT NULL
GROUP BY ALL
