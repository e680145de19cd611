WITH runs AS (
    SELECT unnest(generate_series(TIMESTAMP '2022-08-01', TIMESTAMP '2024-07-01', INTERVAL 1 MONTH))
           - INTERVAL 7 HOUR AS run_at
)
SELECT * EXCLUDE (valid_from) FROM ${balances_at_runs}
