"""Roll up version 4 invoices, whose lines span several services, to one row per service."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.cycles import cycle_start, parse_cycle
from tallymill.functions.money import total_of
from tallymill.operators.constraints import with_missing_fields
from tallymill.operators.joins import lookup_join, union_all
from tallymill.operators.merge import build_tombstones
from tallymill.sources.catalog import Catalog
from tallymill.sources.warehouse import publish

# The billing cycle in which version 4 of the billing system took effect.
START_CYCLE = "01-02-2023"

KEY = ("billing_cycle", "account_id", "service_type", "invoice_id")
VALUE_COLUMNS = ("status", "is_trial", "subtotal", "total")


def _filter_v4_invoices(invoices: DataFrame, start_cycle: str) -> DataFrame:
    return invoices.filter(
        F.col("billing_version").startswith("4")
        & (cycle_start("billing_cycle") >= F.lit(parse_cycle(start_cycle)))
    )


def billing_cycles(invoices: DataFrame, start_cycle: str = START_CYCLE) -> DataFrame:
    """Count version 4 invoices for each billing cycle in the extract, newest cycle first."""
    return (
        _filter_v4_invoices(invoices, start_cycle)
        .groupBy("billing_cycle")
        .agg(F.count("*").alias("invoice_count"))
        .select(
            "billing_cycle",
            cycle_start("billing_cycle").alias("cycle_start"),
            "invoice_count",
        )
        .orderBy(F.desc("cycle_start"))
    )


def roll_up_lines(
    invoices: DataFrame,
    lines: DataFrame,
    links: DataFrame,
    start_cycle: str = START_CYCLE,
) -> DataFrame:
    """Sum lines per invoice and service in one pass over all cycles, regardless of invoice status.

    The ``links`` bridge table is not deduplicated, so a duplicate link counts its line again and a
    shared line counts toward each of its invoices. ``missing_fields`` lists a row's missing key
    fields. Links are joined to headers first to drop invoices outside the extract early.
    """
    headers = _filter_v4_invoices(invoices, start_cycle).select(
        F.col("id").alias("invoice_id"),
        "billing_cycle",
        "account_id",
        "status",
        "is_trial",
    )
    lines = lines.withColumnsRenamed(
        {"id": "invoice_line_id", "product_name": "service_type"}
    )
    rollup_df = (
        lookup_join(lookup_join(links, headers, "invoice_id"), lines, "invoice_line_id")
        .groupBy(*KEY, "status", "is_trial")
        .agg(total_of("subtotal").alias("subtotal"), total_of("total").alias("total"))
    )
    return with_missing_fields(rollup_df, KEY)


def v4_invoice_rollup(rollup_df: DataFrame) -> DataFrame:
    """Return the rollup rows that have a complete key and can be loaded."""
    return rollup_df.filter(F.col("missing_fields") == "").drop("missing_fields")


def v4_rejected_rows(rollup_df: DataFrame) -> DataFrame:
    """Return the rollup rows to quarantine because a key field is missing."""
    return rollup_df.filter(F.col("missing_fields") != "")


def v4_changeset(
    target_df: DataFrame, source_df: DataFrame, cycles: list[str], run_at: datetime
) -> DataFrame:
    """Return all source rows plus a tombstone for each target key missing from the source.

    Delete detection is limited to the extracted ``cycles``, so a cycle removed from the source
    entirely (e.g. by archiving) keeps its rows in the target.
    """
    scoped_target_df = target_df.filter(F.col("billing_cycle").isin(cycles))
    return union_all(
        [source_df, build_tombstones(scoped_target_df, source_df, KEY, run_at)]
    )


def derive_rolled_up_lines(
    catalog: Catalog, start_cycle: str = START_CYCLE, invoices: DataFrame | None = None
) -> DataFrame:
    """Derive both valid and rejected rollup rows from raw data, using ``invoices`` if provided."""
    return roll_up_lines(
        catalog.current("invoices") if invoices is None else invoices,
        catalog.current("invoice_lines"),
        catalog.current("invoice_invoice_line"),
        start_cycle,
    )


def derive_v4_invoice_rollup(
    catalog: Catalog, start_cycle: str = START_CYCLE
) -> DataFrame:
    """Derive the valid rollup rows from raw data."""
    return v4_invoice_rollup(derive_rolled_up_lines(catalog, start_cycle))


def query_billing_cycles(
    spark: SparkSession, source_dir: str, start_cycle: str = START_CYCLE
) -> DataFrame:
    """List the billing cycles that have version 4 invoices."""
    return billing_cycles(Catalog(spark, source_dir).current("invoices"), start_cycle)


def query_v4_invoice_rollup(
    spark: SparkSession, source_dir: str, start_cycle: str = START_CYCLE
) -> DataFrame:
    """Extract version 4 invoices for all cycles from ``start_cycle`` onward."""
    return derive_v4_invoice_rollup(Catalog(spark, source_dir), start_cycle)


def publish_v4_rejected_rows(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the quarantine table for the version 4 extract."""
    rollup_df = derive_rolled_up_lines(Catalog(spark, source_dir))
    return publish(v4_rejected_rows(rollup_df), "v4_rejected_rows", warehouse_dir)
