SELECT billing_cycle, email, sum(total_amount)::DECIMAL(28, 4) AS total,
       sum(promotion_amount)::DECIMAL(28, 4) AS promotion_amount,
       sum(primary_amount)::DECIMAL(28, 4) AS primary_amount
FROM ${report_decrease_balance_adjustments}
GROUP BY ALL
