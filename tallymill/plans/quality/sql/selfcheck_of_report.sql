-- The check of the surrounding statement's "report".
SELECT report_key, email, month,
       (primary_balance_recalculated - primary_balance_end)::DECIMAL(28, 4) AS primary_difference,
       (promotion_balance_recalculated - promotion_balance_end)::DECIMAL(28, 4) AS promotion_difference
FROM report
WHERE greatest(abs(primary_difference), abs(promotion_difference)) > 0.1
