"""Registry of CLI commands, by group and name.

A command is a function that takes the Spark session followed by named parameters, which become its
CLI options unless they are keyword-only.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallymill.clock import parse_instant
from tallymill.jobs import accountant, publication, rebuild, replication, retail, sync
from tallymill.jobs import balances as wallets
from tallymill.jobs import closing as month_ends
from tallymill.jobs.cursors import reset_cursors, run_cursor_reset
from tallymill.jobs.customers import run_customer_snapshot
from tallymill.jobs.daily import run_daily_revenue, run_source_sync
from tallymill.jobs.first_cycles import replay_first_cycles
from tallymill.jobs.reconciliation import run_month_end_reconciliation
from tallymill.jobs.seeds import run_seed_load
from tallymill.jobs.sync_audit import replay_sync_audit, run_sync_audit
from tallymill.jobs.undeclared import run_undeclared_sync
from tallymill.jobs.usage_refresh import replay_usage_refresh, run_usage_refresh
from tallymill.jobs.v4_sync import (
    replay_v4_changeset,
    replay_v4_invoice_sync,
    run_v4_invoice_sync,
)
from tallymill.learning import churn, follow_ups, forecast, late_payment
from tallymill.plans.accounting import (
    adjustments,
    balances,
    charge_sizes,
    closing,
    dimensions,
)
from tallymill.plans.extract import payment_details, stream_catalog, v4_invoices
from tallymill.plans.quality import (
    key_checks,
    ledger_checks,
    linked_accounts,
    omissions,
    report_checks,
)
from tallymill.plans.retail import dimensions as star_dimensions
from tallymill.plans.retail import facts as star_facts
from tallymill.plans.retail import rollups, store_products
from tallymill.plans.sales import (
    accounts,
    billing_calendar,
    customers,
    payment_requests,
    reach,
    retention,
    revenue,
    usage,
)
from tallymill.sources.database import Database
from tallymill.sources.selection import BILLING_SELECTION
from tallymill.sources.warehouse import Warehouse
from tallymill.streaming.accruals import stream_usage_accrual
from tallymill.streaming.customers import stream_customer_history
from tallymill.streaming.invoices import stream_invoice_upsert
from tallymill.streaming.movements import stream_daily_balance_movements
from tallymill.streaming.payment_requests import stream_open_payment_requests
from tallymill.streaming.topups import stream_topup_matching


def sync_balances(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    run_at: datetime,
    cursor: str | None = None,
) -> DataFrame:
    """Sync wallet balances from a cursor (default: start of yesterday; empty: no override)."""
    if cursor is None:
        since = wallets.daily_cursor(run_at)
    else:
        since = parse_instant(cursor) if cursor else None
    return wallets.run_balance_sync(spark, source_dir, warehouse_dir, run_at, since)


def replicate(
    spark: SparkSession,
    source_db: str,
    warehouse_dir: str,
    destination_db: str | None = None,
    run_at: datetime | None = None,
    selection: Sequence[str] = BILLING_SELECTION,
    cursor: str | None = None,
) -> DataFrame:
    """Incrementally replicate the live billing database from saved bookmarks or a given cursor."""
    source = Database.from_settings(spark, source_db)
    destination = (
        Database.from_settings(spark, destination_db) if destination_db else None
    )
    warehouse = Warehouse(spark, warehouse_dir)
    if cursor:
        reset_cursors(warehouse, cursor, sync.BILLING_STATE)
    return replication.replicate_database(
        source, warehouse, run_at, destination, selection
    )


def export(
    spark: SparkSession, warehouse_dir: str, destination_db: str, tables: Sequence[str]
) -> None:
    """Export warehouse tables to the reporting database."""
    destination = Database.from_settings(spark, destination_db)
    replication.export_tables(Warehouse(spark, warehouse_dir), destination, tables)


def run_sql(spark: SparkSession, warehouse_dir: str, statement: str) -> DataFrame:
    """Run a Spark SQL statement with each warehouse table registered as a view of the same name."""
    Warehouse(spark, warehouse_dir).create_views()
    return spark.sql(statement)


def list_superseded(spark: SparkSession, warehouse_dir: str) -> None:
    """Print directories no longer referenced by any table, for retention cleanup between runs."""
    for table in Warehouse(spark, warehouse_dir).all_tables():
        for folder in table.superseded_folders():
            print(folder)


JOBS = {
    "daily-revenue": run_daily_revenue,
    "daily-publication": publication.run_daily_publication,
    "month-end-close": month_ends.run_month_end_close,
    "source-sync": run_source_sync,
    "billing-sync": sync.run_billing_sync,
    "undeclared-sync": run_undeclared_sync,
    "payment-request-sync": sync.run_payment_request_sync,
    "v4-invoice-sync": run_v4_invoice_sync,
    "v4-changeset": replay_v4_changeset,
    "customer-snapshot": run_customer_snapshot,
    "usage-refresh": run_usage_refresh,
    "balance-sync": sync_balances,
    "balance-snapshot": wallets.run_balance_snapshot,
    "monthly-report": accountant.run_monthly_report,
    "restatement-check": accountant.run_restatement_check,
    "reconciliation": run_month_end_reconciliation,
    "sync-audit": run_sync_audit,
    "reset-cursors": run_cursor_reset,
    "replicate": replicate,
    "seed-load": run_seed_load,
    "retail-integration": retail.run_retail_integration,
    "retail-extracts": retail.run_extract_integration,
    "retail-load": retail.run_retail_warehouse_load,
    "retail-olap": retail.run_retail_olap,
}

BACKFILLS = {
    "billing-sync": sync.replay_billing_sync,
    "payment-request-sync": sync.replay_payment_request_sync,
    "first-cycles": replay_first_cycles,
    "month-ends": wallets.run_month_end_catch_up,
    "balance-snapshots": wallets.replay_balance_snapshots,
    "monthly-reports": accountant.replay_monthly_reports,
    "month-end-closes": month_ends.replay_month_end_closes,
}

CHANGE_AUDITS = {
    "source-rows": replay_sync_audit,
    "v4-invoices": replay_v4_invoice_sync,
    "usage": replay_usage_refresh,
    "wallets": wallets.replay_balance_sync,
    "balance-report": accountant.replay_restatement_check,
    "models": rebuild.replay_model_rebuild,
}

MODELS = {
    "v4_rejected_rows": v4_invoices.publish_v4_rejected_rows,
    "payment_details": payment_details.publish_payment_details,
    "dim_billing_cycle": billing_calendar.publish_dim_billing_cycle,
    "dim_customer": customers.publish_dim_customer,
    "dim_first_cycle": accounts.publish_dim_first_cycle,
    "dim_sale_account": accounts.publish_dim_sale_account,
    "fact_usages": usage.publish_fact_usages,
    "fact_growth": usage.publish_fact_growth,
    "fact_payment_requests": payment_requests.publish_fact_payment_requests,
    "report_churn_customers": payment_requests.publish_report_churn_customers,
    "report_overdue_payment_request": payment_requests.publish_report_overdue_payment_request,
    "report_revenue": revenue.publish_report_revenue,
    "churn_follow_ups": follow_ups.publish_churn_follow_ups,
    "dim_accounts": dimensions.publish_dim_accounts,
    "dim_payments": dimensions.publish_dim_payments,
    "dim_invoices": dimensions.publish_dim_invoices,
    "fact_balance_adjustments": adjustments.publish_fact_balance_adjustments,
    "report_increase_balance_adjustments": adjustments.publish_increase_report,
    "report_decrease_balance_adjustments": adjustments.publish_decrease_report,
    "report_customer_usages": adjustments.publish_report_customer_usages,
    "report_monthly_customer_usages": adjustments.publish_report_monthly_customer_usages,
    "report_customer_balances_rebuilt": balances.publish_report_customer_balances,
    "city_dim": star_dimensions.publish_city_dim,
    "customer_dim": star_dimensions.publish_customer_dim,
    "store_dim": star_dimensions.publish_store_dim,
    "product_dim": star_dimensions.publish_product_dim,
    "time_dim": star_dimensions.publish_time_dim,
    "sale_fact": star_facts.publish_sale_fact,
    "inventory_fact": star_facts.publish_inventory_fact,
    "quantity_sale_year_fact": rollups.publish_sales_by_year,
    "quantity_sale_quarter_fact": rollups.publish_sales_by_quarter,
    "all_order": rollups.publish_all_order,
    "store_product_info": store_products.publish_store_product_info,
}

ANALYSES = {
    "billing-cycles": v4_invoices.query_billing_cycles,
    "v4-invoice-rollup": v4_invoices.query_v4_invoice_rollup,
    "selected-streams": stream_catalog.query_selected_streams_catalog,
    "revenue-by-sales-team": revenue.query_revenue_by_sales_team,
    "revenue-by-owner": revenue.query_revenue_by_owner_at_cycle,
    "top-accounts": revenue.query_top_accounts_by_service,
    "revenue-movements": retention.query_revenue_movements,
    "cohort-retention": retention.query_cohort_retention,
    "active-accounts": reach.query_approx_active_accounts,
    "month-bounds": closing.query_local_month_bounds,
    "receivables-aging": closing.query_receivables_aging,
    "charge-quantiles": charge_sizes.query_approx_charge_quantiles,
    "retail-sales-cube": rollups.query_retail_sales_cube,
    "stock-vs-sales": rollups.query_stock_vs_sales,
}

CHECKS = {
    "balance-selfcheck": report_checks.query_recon_balance_selfcheck,
    "summary-vs-detail": report_checks.query_recon_summary_vs_detail,
    "bills-vs-lines": ledger_checks.query_recon_bills_vs_lines,
    "unbilled-v4-revenue": ledger_checks.query_recon_unbilled_v4_revenue,
    "invoices-vs-charges": ledger_checks.query_recon_invoices_vs_charges,
    "payments-vs-topups": ledger_checks.query_recon_payments_vs_topups,
    "running-balance": ledger_checks.query_running_balance_check,
    "unposted-balance-changes": omissions.query_recon_unposted_balance_changes,
    "dropped-payment-requests": omissions.query_recon_dropped_payment_requests,
    "unowned-revenue": omissions.query_recon_unowned_revenue,
    "duplicate-keys": key_checks.query_pk_duplicates,
    "orphans": key_checks.query_fk_orphans,
    "digit-keys": key_checks.query_digit_keys,
    "linked-accounts": linked_accounts.query_linked_account_groups,
}

STREAMS = {
    "invoices": stream_invoice_upsert,
    "open-payment-requests": stream_open_payment_requests,
    "balance-movements": stream_daily_balance_movements,
    "usage-accrual": stream_usage_accrual,
    "topup-matching": stream_topup_matching,
    "customer-history": stream_customer_history,
}

BACKTESTS = {
    "churn": churn.backtest_churn_risk,
    "late-payment": late_payment.backtest_late_payment_risk,
    "usage": forecast.backtest_usage_forecast,
}

WAREHOUSE_TOOLS = {
    "sql": run_sql,
    "rebuild": rebuild.run_model_rebuild,
    "reconcile": month_ends.run_stored_reconciliation,
    "publish": publication.run_publication,
    "export": export,
    "superseded": list_superseded,
}

# Maps each group name to its help text and commands.
COMMAND_GROUPS = {
    "run": ("Start one run of a job.", JOBS),
    "backfill": ("Do past runs, each on the source as it was then.", BACKFILLS),
    "changes": (
        "Show, in a new warehouse, what has changed since earlier runs.",
        CHANGE_AUDITS,
    ),
    "publish": ("Rebuild one table straight from the deliveries.", MODELS),
    "query": ("Compute an analysis.", ANALYSES),
    "check": ("List the findings of a check.", CHECKS),
    "stream": ("Take the newly arrived files into a live table.", STREAMS),
    "backtest": (
        "Train a model as of a month and compare with what happened.",
        BACKTESTS,
    ),
    "warehouse": (
        "Query, rebuild, check, export and tidy the stored tables.",
        WAREHOUSE_TOOLS,
    ),
}
