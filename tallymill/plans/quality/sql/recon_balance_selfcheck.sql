WITH report AS ${report_customer_balances}
FROM ${selfcheck_of_report}
