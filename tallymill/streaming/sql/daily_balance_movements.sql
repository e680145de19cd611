SELECT account_id, date_id, count(*) AS adjustments,
       ifnull(sum(amount) FILTER (type = 'increase'), 0)::DECIMAL(28, 4) AS increased,
       ifnull(sum(amount) FILTER (type = 'decrease'), 0)::DECIMAL(28, 4) AS decreased
FROM ${fact_balance_adjustments}
WHERE type IN ('increase', 'decrease') AND account_id IS NOT NULL AND date_id IS NOT NULL
GROUP BY account_id, date_id
