SELECT id, account_id,
       (sum(ifnull(CASE type WHEN 'increase' THEN amount WHEN 'decrease' THEN -amount END, 0))
            OVER (PARTITION BY account_id ORDER BY _created, id))::DECIMAL(28, 4) AS ledger_balance,
       account_balance, abs(ledger_balance - account_balance) > 0.1 AS differs
FROM ${current_balance_adjustments}
WHERE account_id IS NOT NULL AND _created IS NOT NULL
