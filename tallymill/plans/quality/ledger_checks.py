"""Ledger reconciliation: bills against invoices, and invoices and payments against balances.

Each check pre-aggregates the many side of its join to avoid skew, so a hot bill, invoice or payment
key reaches the join as a single row.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.money import (
    TOTAL_TYPE,
    exceeds_tolerance,
    subtract_amounts,
    zero_if_null,
    total_of,
)
from tallymill.operators.running import with_running_total
from tallymill.plans.extract.v4_invoices import derive_v4_invoice_rollup
from tallymill.plans.rules import (
    DECREASE,
    INCREASE,
    METERED_SERVICES,
    is_revenue,
    is_usage_bill,
)
from tallymill.plans.sales import usage
from tallymill.sources.catalog import Catalog


def recon_bills_vs_lines(bills: DataFrame, bill_lines: DataFrame) -> DataFrame:
    """Find closed bills whose total differs from their line totals; the usage fact uses both."""
    line_totals = bill_lines.groupBy("bill_id").agg(
        F.count("*").alias("line_count"), total_of("total").alias("lines_total")
    )
    return (
        bills.filter(F.col("status") == "closed")
        .withColumnRenamed("id", "bill_id")
        .join(line_totals, "bill_id", "left")
        .select(
            "bill_id",
            "account_id",
            "billing_cycle",
            zero_if_null("line_count").alias("line_count"),
            zero_if_null("total").alias("bill_total"),
            zero_if_null("lines_total").alias("lines_total"),
        )
        .withColumn("difference", subtract_amounts("bill_total", "lines_total"))
        .filter(exceeds_tolerance("difference"))
    )


def recon_unbilled_v4_revenue(v4_invoices: DataFrame, bills: DataFrame) -> DataFrame:
    """Find version 4 revenue excluded from the usage fact because it has no metered usage bill."""
    is_metered = F.col("service_type").isin(*METERED_SERVICES)
    billed_keys = (
        bills.withColumnRenamed("service_name", "service_type")
        .filter(is_usage_bill() & is_metered)
        .select(*usage.KEY)
        .distinct()
    )
    reason = F.when(is_metered, "no_bill").otherwise("not_metered")
    return (
        v4_invoices.filter(is_revenue())
        .groupBy(*usage.KEY)
        .agg(F.count("*").alias("invoice_count"), total_of("total").alias("total"))
        .join(billed_keys, list(usage.KEY), "left_anti")
        .select(*usage.KEY, reason.alias("reason"), "invoice_count", "total")
    )


def recon_invoices_vs_charges(invoices: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Find paid, non-trial invoices whose total differs from the amount charged."""
    charges = (
        adjustments.filter(F.col("type") == DECREASE)
        .groupBy("invoice_id")
        .agg(F.count("*").alias("charge_count"), total_of("amount").alias("charged"))
    )
    return (
        invoices.filter(is_revenue() & (F.col("status") == "paid"))
        .withColumnRenamed("id", "invoice_id")
        .join(charges, "invoice_id", "left")
        .select(
            "invoice_id",
            "account_id",
            zero_if_null("charge_count").alias("charge_count"),
            zero_if_null("total").alias("invoice_total"),
            zero_if_null("charged").alias("charged"),
        )
        .withColumn("difference", subtract_amounts("invoice_total", "charged"))
        .filter(exceeds_tolerance("difference"))
    )


def recon_payments_vs_topups(payments: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Find uncredited or incorrectly credited payments, and top-ups for unknown payments."""
    payment_amounts = payments.select(
        F.col("id").alias("payment_id"), zero_if_null("amount").alias("received")
    )
    topups = (
        adjustments.filter(
            (F.col("type") == INCREASE) & F.col("payment_id").isNotNull()
        )
        .groupBy("payment_id")
        .agg(zero_if_null(total_of("amount")).alias("topped_up"))
    )
    paid = zero_if_null("received")
    credited = zero_if_null("topped_up")
    finding = (
        F.when(F.col("topped_up").isNull(), "not_credited")
        .when(F.col("received").isNull(), "unknown_payment")
        .when(exceeds_tolerance(paid - credited), "amount_differs")
    )
    return (
        payment_amounts.join(topups, "payment_id", "full")
        .select(
            "payment_id",
            finding.alias("finding"),
            paid.alias("paid"),
            credited.alias("credited"),
            subtract_amounts(paid, credited).alias("difference"),
        )
        .filter(F.col("finding").isNotNull())
    )


def check_running_balances(adjustments: DataFrame) -> DataFrame:
    """Compare each adjustment's reported balance with the account's running total from zero."""
    signed_amount = F.when(F.col("type") == INCREASE, F.col("amount")).when(
        F.col("type") == DECREASE, -F.col("amount")
    )
    postings = adjustments.dropna(subset=["account_id", "_created"]).select(
        "id",
        "account_id",
        "_created",
        "account_balance",
        signed_amount.alias("signed_amount"),
    )
    ledger = with_running_total(
        postings, "account_id", ["_created", "id"], "signed_amount", "balance"
    )
    return ledger.select(
        "id",
        "account_id",
        F.col("balance").cast(TOTAL_TYPE).alias("ledger_balance"),
        "account_balance",
        exceeds_tolerance(subtract_amounts("balance", "account_balance")).alias(
            "differs"
        ),
    )


def query_recon_bills_vs_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile all closed bills against their lines."""
    catalog = Catalog(spark, source_dir)
    return recon_bills_vs_lines(catalog.current("bills"), catalog.current("bill_lines"))


def query_recon_unbilled_v4_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find all version 4 revenue without a usage bill."""
    catalog = Catalog(spark, source_dir)
    return recon_unbilled_v4_revenue(
        derive_v4_invoice_rollup(catalog), catalog.current("bills")
    )


def query_recon_invoices_vs_charges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile all paid invoices against their charges."""
    catalog = Catalog(spark, source_dir)
    return recon_invoices_vs_charges(
        catalog.current("invoices"), catalog.current("balance_adjustments")
    )


def query_recon_payments_vs_topups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile all payments and top-ups in both directions."""
    catalog = Catalog(spark, source_dir)
    return recon_payments_vs_topups(
        catalog.current("payments"), catalog.current("balance_adjustments")
    )


def query_running_balance_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate the balance reported by the source for each adjustment."""
    return check_running_balances(
        Catalog(spark, source_dir).current("balance_adjustments")
    )
