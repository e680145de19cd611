"""Predict churn for paying accounts, whose invoice totals tend to decline before they churn."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.clock import add_months, month_close_utc
from tallymill.functions.cycles import cycle_month, is_valid_cycle
from tallymill.functions.local_time import month_number, month_start
from tallymill.learning.fitting import (
    clip_to_bounds,
    fit_classifier,
    save_model,
    with_probability,
)
from tallymill.periods import CHURN_MONTH
from tallymill.plans.rules import is_revenue
from tallymill.sources.catalog import Catalog
from tallymill.sources.scratch import materialize
from tallymill.sources.warehouse import Warehouse

MODEL = "churn_risk"
FEATURES = (
    "against_usual",
    "previous_against_usual",
    "against_previous",
    "tenure",
    "size",
)

# An account has churned if it is inactive for this many consecutive months after an active one.
CHURN_INACTIVE_MONTHS = 3


def get_active_months(invoices_df: DataFrame) -> DataFrame:
    """Return the total of issued, non-trial invoices per account and ``month``."""
    return (
        invoices_df.filter(
            is_revenue()
            & is_valid_cycle("billing_cycle")
            & F.col("account_id").isNotNull()
        )
        .groupBy("account_id", cycle_month("billing_cycle").alias("month"))
        .agg(F.sum("total").cast("double").alias("total"))
    )


def build_churn_examples(invoices_df: DataFrame) -> DataFrame:
    """Build historical features and a churn ``label`` for each account's active months.

    Spend is compared on a log scale. The baseline is the average from two to six months earlier.
    """
    window = Window.partitionBy("account_id").orderBy("month_number")
    log_spend = F.when(F.col("total") > 0, F.log1p("total"))
    prev_log_spend = F.avg(log_spend).over(window.rangeBetween(-1, -1))
    baseline = F.avg(log_spend).over(window.rangeBetween(-6, -2))
    return (
        get_active_months(invoices_df)
        .withColumn("month_number", month_number(month_start("month")))
        .select(
            "account_id",
            "month",
            "total",
            clip_to_bounds(log_spend - baseline, -1.0, 0.5).alias("against_usual"),
            clip_to_bounds(prev_log_spend - baseline, -1.0, 0.5).alias(
                "previous_against_usual"
            ),
            clip_to_bounds(log_spend - prev_log_spend, -1.0, 0.5).alias(
                "against_previous"
            ),
            F.log(F.row_number().over(window)).alias("tenure"),
            F.coalesce(log_spend, prev_log_spend, baseline, F.lit(0.0)).alias("size"),
            (
                F.count("*").over(window.rangeBetween(1, CHURN_INACTIVE_MONTHS)) == 0
            ).alias("label"),
        )
    )


def train_churn_model(examples_df: DataFrame, month: str, warehouse: Warehouse) -> None:
    """Train and save the model using examples whose label is known at the close of ``month``."""
    train_df = examples_df.filter(
        F.col("month") <= add_months(month, -CHURN_INACTIVE_MONTHS)
    )
    save_model(
        fit_classifier(train_df.withColumn("weight", F.lit(1)), FEATURES),
        warehouse,
        MODEL,
    )


def score_churn(examples_df: DataFrame, month: str, warehouse: Warehouse) -> DataFrame:
    """Return the accounts active in ``month`` with the saved model's churn probability."""
    active_df = examples_df.filter(F.col("month") == month)
    return with_probability(active_df, FEATURES, warehouse, MODEL).select(
        *examples_df.columns, "score"
    )


def backtest_churn_risk(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    month: str = CHURN_MONTH,
) -> DataFrame:
    """Train and score as of the close of ``month``, then add the actual ``churned`` outcome."""
    catalog = Catalog(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    as_of_invoices_df = catalog.before(month_close_utc(month)).current("invoices")
    examples_df = materialize(build_churn_examples(as_of_invoices_df))
    train_churn_model(examples_df, month, warehouse)
    retained_df = (
        get_active_months(catalog.current("invoices"))
        .filter(
            F.col("month").between(
                add_months(month, 1), add_months(month, CHURN_INACTIVE_MONTHS)
            )
        )
        .groupBy("account_id")
        .agg(F.count("*").alias("months_stayed"))
    )
    return (
        score_churn(examples_df, month, warehouse)
        .join(retained_df, "account_id", "left")
        .select("account_id", F.col("months_stayed").isNull().alias("churned"), "score")
    )
