"""Month-end reconciliation, run on the same CSV exports that the accountants receive."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymill.clock import add_months, first_day
from tallymill.functions.money import AMOUNT_TYPE, TOTAL_TYPE
from tallymill.periods import RECONCILED_MONTH
from tallymill.plans.accounting.adjustments import (
    derive_decrease_report,
    derive_fact_balance_adjustments,
    derive_increase_report,
)
from tallymill.plans.accounting.balances import (
    MOVEMENTS,
    derive_report_customer_balances,
)
from tallymill.plans.accounting.snapshots import BALANCES
from tallymill.plans.quality.report_checks import CHECKS, month_end_findings
from tallymill.session import map_concurrently
from tallymill.sources.catalog import Catalog
from tallymill.sources.location import Location
from tallymill.sources.scratch import materialize, scratch_folder
from tallymill.sources.text_files import read_csv, write_csv
from tallymill.sources.warehouse import Table, Warehouse

logger = logging.getLogger(__name__)

_SUMMARY_AMOUNTS = (
    *(f"{name}_start" for name in BALANCES),
    *MOVEMENTS,
    *(f"{name}_end" for name in BALANCES),
    *(f"{name}_recalculated" for name in BALANCES),
)

# Schemas of the three exports, each written as a directory of CSV files.
EXPORT_SCHEMAS = {
    "summary": "report_key string, email string, month string, "
    + ", ".join(f"{name} {TOTAL_TYPE}" for name in _SUMMARY_AMOUNTS),
    "increases": "email string, month string, created_at timestamp_ntz, method string,"
    f" total_amount {AMOUNT_TYPE}, primary_amount double, promotion_amount double, notes string",
    "decreases": "balance_adjustment_id bigint, email string, month string,"
    " created_at timestamp_ntz, service_type string, billing_cycle string,"
    f" total_amount {AMOUNT_TYPE}, primary_amount {AMOUNT_TYPE}, promotion_amount {AMOUNT_TYPE},"
    " invoice_id bigint",
}


def export_reports(
    reports: Sequence[DataFrame], export_dir: Location, split_by: str | None = None
) -> None:
    """Export the balance, increase and decrease reports, given in that order, to a new directory."""
    reports_by_name = dict(zip(EXPORT_SCHEMAS, reports, strict=True))

    def export_report(name: str) -> None:
        report_df = reports_by_name[name].select(
            StructType.fromDDL(EXPORT_SCHEMAS[name]).names
        )
        write_csv(report_df, export_dir / name, split_by=split_by)

    map_concurrently(export_dir.spark, export_report, EXPORT_SCHEMAS)


def export_month(catalog: Catalog, month: str, export_dir: Location) -> None:
    """Build the three reports for one month from raw source data and export them."""
    fact_df = derive_fact_balance_adjustments(catalog, month).filter(
        F.col("month") == month
    )
    with scratch_folder(catalog.spark) as scratch_dir:
        fact_df = materialize(fact_df, scratch_dir)
        reports = [
            derive_report_customer_balances(
                catalog, add_months(month, -1), month, fact_df
            ),
            derive_increase_report(catalog, fact_df),
            derive_decrease_report(catalog, fact_df),
        ]
        export_reports(reports, export_dir)


def reconcile_exports(export_dir: Location) -> DataFrame:
    """Read the exports back and return, by month, every discrepancy that exceeds the tolerance."""
    reports = (
        read_csv(export_dir / name, schema) for name, schema in EXPORT_SCHEMAS.items()
    )
    return month_end_findings(*reports)


def write_findings(
    table: Table, findings_df: DataFrame, export_dir: Location
) -> DataFrame:
    """Overwrite a findings table and return its rows.

    The count per check and the export path are logged and saved in the table metadata.
    """
    findings_df = table.replace(findings_df)
    counts = dict.fromkeys(CHECKS, 0) | dict(
        findings_df.groupBy("check_name").count().collect()
    )
    table.annotate({"findings": counts, "export": export_dir.path})
    logger.info("findings in %s: %s", export_dir.path, counts)
    return findings_df


def run_month_end_reconciliation(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    month: str = RECONCILED_MONTH,
) -> DataFrame:
    """Export one month's reports, reconcile the files, and save and return the findings."""
    warehouse = Warehouse(spark, warehouse_dir)
    findings_table = warehouse.table(
        f"reconciliation_findings_{first_day(month):%Y_%m}"
    )
    export_dir = warehouse.new_export(f"month_end_{month}")
    export_month(Catalog(spark, source_dir), month, export_dir)
    return write_findings(
        findings_table, reconcile_exports(export_dir).drop("month"), export_dir
    )
