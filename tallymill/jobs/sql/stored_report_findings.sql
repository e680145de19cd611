WITH report AS ${monthly_balance_report}
FROM (
    WITH accounts AS (FROM main.accounts WHERE _updated <= '2024-06-30 23:00:00'),
    balance_adjustments AS (FROM main.balance_adjustments WHERE _updated <= '2024-06-30 23:00:00')
    FROM ${findings_in_report}
)
