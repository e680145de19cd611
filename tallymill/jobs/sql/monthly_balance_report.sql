WITH april AS (
    WITH accounts AS (FROM main.accounts WHERE _updated <= '2024-04-30 23:00:00'),
    balance_adjustments AS (FROM main.balance_adjustments WHERE _updated <= '2024-04-30 23:00:00')
    SELECT *, TIMESTAMP '2024-04-30 23:00:00' AS run_at FROM ${report_customer_balances} WHERE month <= '2024-04'
), may AS (
    WITH accounts AS (FROM main.accounts WHERE _updated <= '2024-05-31 23:00:00'),
    balance_adjustments AS (FROM main.balance_adjustments WHERE _updated <= '2024-05-31 23:00:00')
    SELECT *, TIMESTAMP '2024-05-31 23:00:00' AS run_at
    FROM ${report_customer_balances}
    WHERE month BETWEEN (SELECT ifnull(max(month), '') FROM april) AND '2024-05'
), june AS (
    WITH accounts AS (FROM main.accounts WHERE _updated <= '2024-06-30 23:00:00'),
    balance_adjustments AS (FROM main.balance_adjustments WHERE _updated <= '2024-06-30 23:00:00')
    SELECT *, TIMESTAMP '2024-06-30 23:00:00' AS run_at
    FROM ${report_customer_balances}
    WHERE month BETWEEN (SELECT ifnull(max(month), '') FROM (FROM april UNION ALL FROM may)) AND '2024-06'
)
SELECT *
FROM (FROM april UNION ALL FROM may UNION ALL FROM june)
QUALIFY row_number() OVER (PARTITION BY report_key ORDER BY run_at DESC) = 1
