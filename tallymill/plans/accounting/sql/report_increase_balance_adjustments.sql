SELECT email, month, created_at, method, amount AS total_amount, primary_amount::DOUBLE AS primary_amount,
       promotion_amount::DOUBLE AS promotion_amount, notes
FROM ${booked_adjustments}
LEFT JOIN ${dim_payments} payment ON payment.id = payment_id
WHERE type = 'increase'
