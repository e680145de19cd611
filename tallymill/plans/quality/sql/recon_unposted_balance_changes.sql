WITH runs AS (
    SELECT unnest(generate_series(min(next_month), max(next_month), INTERVAL 1 MONTH)) - INTERVAL 7 HOUR AS run_at
    FROM (SELECT date_trunc('month', _updated + INTERVAL 7 HOUR) + INTERVAL 1 MONTH AS next_month FROM balances)
), snapshots AS (
    SELECT account_id, month, (month || '-01')::DATE AS first_day,
           ifnull(primary_balance, 0) AS paid_in, ifnull(promotion_balance, 0) AS granted
    FROM ${balances_at_runs}
)
SELECT closing.account_id, email, closing.month,
       (closing.paid_in - opening.paid_in)::DECIMAL(28, 4) AS primary_change,
       (closing.granted - opening.granted)::DECIMAL(28, 4) AS promotion_change
FROM snapshots closing
JOIN snapshots opening
  ON opening.account_id = closing.account_id AND opening.first_day + INTERVAL 1 MONTH = closing.first_day
JOIN ${current_accounts} account ON account.id = closing.account_id AND NOT is_test
WHERE greatest(abs(primary_change), abs(promotion_change)) > 0.1
  AND NOT EXISTS (FROM ${fact_balance_adjustments} posted
                  WHERE posted.account_id = closing.account_id AND posted.month = closing.month
                    AND type IN ('increase', 'decrease'))
