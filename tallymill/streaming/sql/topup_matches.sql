SELECT payment.id AS payment_id, credit.id AS adjustment_id,
       credit._created AS credited_at, credit.id IS NOT NULL AS on_time
FROM ${current_payments} payment
LEFT JOIN ${current_balance_adjustments} credit
       ON credit.payment_id = payment.id AND type = 'increase'
      AND credit._created BETWEEN payment._created AND payment._created + INTERVAL 1 HOUR
WHERE payment._created IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY payment.id ORDER BY credit._created, credit.id) = 1
