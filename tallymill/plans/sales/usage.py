"""Usage and invoiced amounts per cycle, account and service, and their growth over time."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.functions.cycles import cycle_month, is_valid_cycle
from tallymill.functions.money import (
    null_safe_add,
    amount_if,
    subtract_amounts,
    zero_if_null,
    total_of,
)
from tallymill.operators.joins import union_all
from tallymill.plans.extract.v4_invoices import (
    derive_rolled_up_lines,
    v4_invoice_rollup,
)
from tallymill.plans.rules import METERED_SERVICES, is_revenue, is_usage_bill
from tallymill.sources.catalog import Catalog
from tallymill.sources.warehouse import publish

KEY = ("billing_cycle", "account_id", "service_type")
AMOUNTS = ("usage_open", "total_open", "total_paid", "subtotal", "total", "discount")
GROWTH_ORDER = ("account_id",)


def fact_usages(
    invoices: DataFrame, v4_invoices: DataFrame, bills: DataFrame, bill_lines: DataFrame
) -> DataFrame:
    """Aggregate legacy and v4 billing amounts by cycle, account and service.

    Legacy usage comes from invoices. In v4, usage comes from metered bill lines, invoices only
    supply the open and paid amounts, and ``usage_open`` is the billed total minus open invoices;
    v4 invoices without a matching bill are excluded. Null keys form their own groups.

    The three inputs are unioned and summed in one aggregation, so combining them takes a single
    shuffle of partial sums and account skew adds no cost.
    """
    unioned = union_all(
        [
            _prepare_legacy_invoices(invoices),
            _prepare_metered_bills(bills, bill_lines),
            _prepare_v4_invoices(v4_invoices),
        ]
    )
    aggregated = unioned.groupBy(*KEY).agg(
        *(F.sum(name).alias(name) for name in unioned.columns if name not in KEY)
    )
    has_legacy = F.col("old_count").isNotNull()
    has_bills = F.col("bill_count").isNotNull()
    legacy = _legacy_amounts()
    metered = _metered_amounts()
    return aggregated.filter(has_legacy | has_bills).select(
        *KEY,
        *(
            null_safe_add(
                F.when(has_legacy, legacy[name]), F.when(has_bills, metered[name])
            ).alias(name)
            for name in AMOUNTS
        ),
    )


def _total_with_status(status: str) -> Column:
    return amount_if(F.col("status") == status, "total")


def _prepare_legacy_invoices(invoices: DataFrame) -> DataFrame:
    version = F.col("billing_version")
    return invoices.filter(
        is_revenue() & (version.isNull() | version.startswith("3"))
    ).select(
        *KEY,
        F.lit(1).alias("old_count"),
        _total_with_status("open").alias("old_open"),
        _total_with_status("paid").alias("old_paid"),
        F.col("subtotal").alias("old_subtotal"),
        F.col("total").alias("old_total"),
    )


def _prepare_metered_bills(bills: DataFrame, bill_lines: DataFrame) -> DataFrame:
    line_sums = bill_lines.groupBy(F.col("bill_id").alias("id")).agg(
        total_of("subtotal").alias("line_subtotal"),
        total_of("total").alias("line_total"),
    )
    return (
        bills.filter(is_usage_bill() & F.col("service_name").isin(*METERED_SERVICES))
        .withColumnsRenamed({"service_name": "service_type", "total": "bill_total"})
        .join(line_sums, "id", "left")
        .select(
            *KEY,
            F.lit(1).alias("bill_count"),
            "bill_total",
            "line_subtotal",
            "line_total",
        )
    )


def _prepare_v4_invoices(v4_invoices: DataFrame) -> DataFrame:
    return v4_invoices.filter(is_revenue()).select(
        *KEY,
        _total_with_status("open").alias("v4_open"),
        _total_with_status("paid").alias("v4_paid"),
    )


def _legacy_amounts() -> dict[str, Column]:
    return {
        "usage_open": F.lit(0),
        "total_open": F.col("old_open"),
        "total_paid": F.col("old_paid"),
        "subtotal": F.col("old_subtotal"),
        "total": F.col("old_total"),
        "discount": subtract_amounts("old_subtotal", "old_total"),
    }


def _metered_amounts() -> dict[str, Column]:
    # Line and invoice amounts require a fully non-null key; otherwise only the bill total is kept.
    has_complete_key = (
        F.col("billing_cycle").isNotNull() & F.col("account_id").isNotNull()
    )
    total_open, total_paid, subtotal, total = (
        zero_if_null(F.when(has_complete_key, F.col(name)))
        for name in ("v4_open", "v4_paid", "line_subtotal", "line_total")
    )
    return {
        "usage_open": subtract_amounts("bill_total", total_open),
        "total_open": total_open,
        "total_paid": total_paid,
        "subtotal": subtotal,
        "total": total,
        "discount": subtract_amounts(subtotal, total),
    }


def fact_growth(usages: DataFrame, ordered: bool = False) -> DataFrame:
    """Compare each usage row with the account's most recent prior cycle for the same service.

    The first cycle is compared with 0, while a null previous amount stays null. Malformed cycles
    are dropped, so each window partition has at most one row per calendar month. With ``ordered``,
    the result is sorted by account, and one range repartition serves both the window and the sort.
    """
    partition_cols = (*GROWTH_ORDER, "service_type")
    window = Window.partitionBy(*partition_cols).orderBy("billing_month")
    growth_cols = []
    for amount in ("total", "subtotal"):
        previous = F.lag(amount, 1, 0).over(window)
        growth_cols += [
            F.col(amount).alias(f"{amount}_in_cycle"),
            previous.alias(f"previous_{amount}"),
            subtract_amounts(amount, previous).alias(f"growth_amount_{amount}"),
        ]
    usages = usages.filter(is_valid_cycle("billing_cycle")).select(
        *KEY, "total", "subtotal"
    )
    if ordered:
        usages = usages.repartitionByRange(*map(F.asc_nulls_last, partition_cols))
    growth = usages.withColumn("billing_month", cycle_month("billing_cycle")).select(
        *partition_cols, "billing_cycle", "billing_month", *growth_cols
    )
    return (
        growth.sortWithinPartitions(*map(F.asc_nulls_last, GROWTH_ORDER))
        if ordered
        else growth
    )


def derive_fact_usages(catalog: Catalog) -> DataFrame:
    """Build the usage fact table from raw source data."""
    invoices = catalog.current_shared("invoices")
    return fact_usages(
        invoices,
        v4_invoice_rollup(derive_rolled_up_lines(catalog, invoices=invoices)),
        catalog.current("bills"),
        catalog.current("bill_lines"),
    )


def publish_fact_usages(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the usage fact table."""
    return publish(
        derive_fact_usages(Catalog(spark, source_dir)), "fact_usages", warehouse_dir
    )


def publish_fact_growth(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the growth fact table, ordered by account."""
    growth = fact_growth(derive_fact_usages(Catalog(spark, source_dir)), ordered=True)
    return publish(growth, "fact_growth", warehouse_dir)
