WITH compared AS (
    SELECT coalesce(payment.id, topup.payment_id) AS payment_id, count(payment.id) AS payments,
           count(topup.id) AS topups, ifnull(max(payment.amount), 0) AS paid,
           ifnull(sum(topup.amount), 0)::DECIMAL(28, 4) AS credited
    FROM ${current_payments} payment
    FULL JOIN (FROM ${current_balance_adjustments} WHERE type = 'increase' AND payment_id IS NOT NULL) topup
           ON topup.payment_id = payment.id
    GROUP BY 1
)
SELECT payment_id,
       CASE WHEN topups = 0 THEN 'not_credited'
            WHEN payments = 0 THEN 'unknown_payment'
            WHEN abs(paid - credited) > 0.1 THEN 'amount_differs' END AS finding,
       paid, credited, (paid - credited)::DECIMAL(28, 4) AS difference
FROM compared
WHERE finding IS NOT NULL
