SELECT id, account_id, invoice_id, payment_id,
       strftime(_created + INTERVAL 7 HOUR, '%Y-%m-%d') AS date_id, date_id[1:7] AS month,
       _created + INTERVAL 7 HOUR AS created_at, _updated + INTERVAL 7 HOUR AS updated_at,
       account_balance, amount, ifnull(balance_type, 'primary') AS balance_type, type
FROM ${current_balance_adjustments}
