SELECT adjustment.*, email, if(balance_type = 'primary', amount, 0) AS primary_amount,
       if(balance_type = 'primary', 0, amount) AS promotion_amount
FROM ${fact_balance_adjustments} adjustment
JOIN ${current_accounts} account ON account.id = account_id
WHERE NOT is_test
