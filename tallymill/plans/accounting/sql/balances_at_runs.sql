-- The balances that a snapshot sees at each run_at of the surrounding statement's "runs".
WITH seen AS (
    SELECT *
    FROM runs JOIN balances ON _updated < run_at
    QUALIFY row_number() OVER (PARTITION BY run_at, id ORDER BY _updated DESC) = 1
)
SELECT concat(account_id, strftime(run_at + INTERVAL 7 HOUR, '%Y-%m')) AS balance_snapshot_id, account_id,
       strftime(run_at + INTERVAL 7 HOUR - INTERVAL 1 MONTH, '%Y-%m') AS month,
       (sum(amount) FILTER (balance_type = 'primary'))::DECIMAL(28, 4) AS primary_balance,
       (sum(amount) FILTER (balance_type <> 'primary'))::DECIMAL(28, 4) AS promotion_balance,
       run_at AS valid_from
FROM seen
GROUP BY run_at, account_id
