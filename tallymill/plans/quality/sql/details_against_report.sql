-- The check of the surrounding statement's "report".
WITH summary AS (
    SELECT month, email,
           primary_amount_increased AS summary_primary_increased,
           promotion_amount_increased AS summary_promotion_increased,
           primary_amount_decreased AS summary_primary_decreased,
           promotion_amount_decreased AS summary_promotion_decreased
    FROM report
    QUALIFY row_number() OVER (PARTITION BY month, email ORDER BY report_key DESC) = 1
), compared AS (
    SELECT summary.*,
           ifnull(sum(primary_amount) FILTER (type = 'increase'), 0)::DECIMAL(28, 4) AS detail_primary_increased,
           ifnull(sum(promotion_amount) FILTER (type = 'increase'), 0)::DECIMAL(28, 4) AS detail_promotion_increased,
           ifnull(sum(primary_amount) FILTER (type = 'decrease'), 0)::DECIMAL(28, 4) AS detail_primary_decreased,
           ifnull(sum(promotion_amount) FILTER (type = 'decrease'), 0)::DECIMAL(28, 4) AS detail_promotion_decreased
    FROM summary
    LEFT JOIN ${booked_adjustments} detail
           ON detail.month = summary.month AND detail.email IS NOT DISTINCT FROM summary.email
    GROUP BY ALL
)
SELECT *,
       abs(summary_primary_increased - detail_primary_increased)::DECIMAL(28, 4) AS diff1,
       abs(summary_promotion_increased - detail_promotion_increased)::DECIMAL(28, 4) AS diff2,
       abs(summary_primary_decreased - detail_primary_decreased)::DECIMAL(28, 4) AS diff3,
       abs(summary_promotion_decreased - detail_promotion_decreased)::DECIMAL(28, 4) AS diff4
FROM compared
WHERE greatest(diff1, diff2, diff3, diff4) > 0.1
