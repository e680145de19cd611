WITH report AS ${report_customer_balances}
SELECT * EXCLUDE (month) FROM ${findings_in_report} WHERE month = '2024-01'
