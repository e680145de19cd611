WITH runs AS (
    SELECT unnest(['2024-01-31 17:00:00', '2024-02-05 03:00:00', '2024-02-20 03:00:00',
                   '2024-02-29 17:00:00']::TIMESTAMP[]) AS run_at
), openings AS (
    FROM ${balances_at_runs}
    QUALIFY [primary_balance, promotion_balance] IS DISTINCT FROM
            lag([primary_balance, promotion_balance]) OVER (PARTITION BY balance_snapshot_id ORDER BY valid_from)
)
SELECT *, lead(valid_from) OVER (PARTITION BY balance_snapshot_id ORDER BY valid_from) AS valid_to FROM openings
