WITH snapshots AS ${month_end_balances},
moved AS (
    SELECT account_id, email, month, strftime(min(created_at) - INTERVAL 1 MONTH, '%Y-%m') AS month_before,
           ifnull(sum(primary_amount) FILTER (type = 'increase'), 0)::DECIMAL(28, 4) AS primary_in,
           ifnull(sum(promotion_amount) FILTER (type = 'increase'), 0)::DECIMAL(28, 4) AS promotion_in,
           ifnull(sum(primary_amount) FILTER (type = 'decrease'), 0)::DECIMAL(28, 4) AS primary_out,
           ifnull(sum(promotion_amount) FILTER (type = 'decrease'), 0)::DECIMAL(28, 4) AS promotion_out
    FROM ${booked_adjustments}
    WHERE type IN ('increase', 'decrease')
      AND month > ANY (SELECT DISTINCT month FROM snapshots) AND month <= ANY (SELECT DISTINCT month FROM snapshots)
    GROUP BY account_id, email, month
)
SELECT moved.account_id || moved.month AS report_key, email, moved.month,
       ifnull(opening.primary_balance, 0) AS primary_balance_start,
       ifnull(opening.promotion_balance, 0) AS promotion_balance_start,
       primary_in AS primary_amount_increased, promotion_in AS promotion_amount_increased,
       primary_out AS primary_amount_decreased, promotion_out AS promotion_amount_decreased,
       ifnull(closing.primary_balance, 0) AS primary_balance_end,
       ifnull(closing.promotion_balance, 0) AS promotion_balance_end,
       (primary_balance_start + primary_in - primary_out)::DECIMAL(28, 4) AS primary_balance_recalculated,
       (promotion_balance_start + promotion_in - promotion_out)::DECIMAL(28, 4) AS promotion_balance_recalculated
FROM moved
LEFT JOIN snapshots opening ON opening.account_id = moved.account_id AND opening.month = month_before
LEFT JOIN snapshots closing ON closing.account_id = moved.account_id AND closing.month = moved.month
