WITH report AS ${report_customer_balances}
FROM ${details_against_report}
