"""Forecast next cycle's usage per account and service.

Usage is normalized by each series' recent level, so one model serves accounts of any size.
Weighting each example by that level makes the fit minimize absolute error in currency units.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.clock import add_months
from tallymill.functions.cycles import cycle_month, is_valid_cycle
from tallymill.functions.local_time import month_number, month_start
from tallymill.functions.money import zero_if_null, total_of
from tallymill.learning.fitting import (
    clip_to_bounds,
    fit_median_regression,
    save_model,
    with_prediction,
)
from tallymill.periods import FORECAST_MONTH
from tallymill.plans.rules import is_usage_bill
from tallymill.sources.catalog import Catalog
from tallymill.sources.scratch import materialize
from tallymill.sources.warehouse import Warehouse

MODEL = "usage_forecast"
SERIES_KEYS = ("account_id", "service_name")
FEATURES = ("last_month", "last_quarter", "shortfall")


def aggregate_monthly_usage(bills_df: DataFrame) -> DataFrame:
    """Return the ``total`` of usage bills per account, service and ``month``."""
    return (
        bills_df.filter(is_usage_bill() & is_valid_cycle("billing_cycle"))
        .dropna(subset=list(SERIES_KEYS))
        .groupBy(*SERIES_KEYS, cycle_month("billing_cycle").alias("month"))
        .agg(zero_if_null(total_of("total")).alias("total"))
    )


def build_usage_examples(usage_df: DataFrame, last_month: str) -> DataFrame:
    """Build the ``level``, features and next-month ``label`` for each month through ``last_month``.

    The level is the mean positive usage over the trailing six months. Features and label are
    relative deviations from it. The label is -1 when the next month has no bill.
    """
    window = Window.partitionBy(*SERIES_KEYS).orderBy("month_number")
    positive_usage = F.when(F.col("total") > 0, F.col("total").cast("double"))
    level = F.avg(positive_usage).over(window.rangeBetween(-5, 0))

    def normalize(amount: Column) -> Column:
        return clip_to_bounds(amount / level - 1, -1.0, 2.0)

    return (
        usage_df.filter(F.col("month") <= last_month)
        .withColumn("month_number", month_number(month_start("month")))
        .select(
            *usage_df.columns,
            zero_if_null(level).alias("level"),
            normalize(positive_usage).alias("last_month"),
            normalize(F.avg(positive_usage).over(window.rangeBetween(-2, 0))).alias(
                "last_quarter"
            ),
            normalize(
                zero_if_null(F.sum(positive_usage).over(window.rangeBetween(1, 1)))
            ).alias("label"),
        )
        .withColumn("shortfall", F.least("last_month", F.lit(0.0)))
    )


def train_usage_model(
    usage_df: DataFrame, last_month: str, warehouse: Warehouse
) -> None:
    """Train and save the model using month-to-month transitions through ``last_month``."""
    train_df = build_usage_examples(usage_df, last_month).filter(
        (F.col("month") < last_month) & (F.col("level") > 0)
    )
    model = fit_median_regression(
        train_df.withColumnRenamed("level", "weight"), FEATURES
    )
    save_model(model, warehouse, MODEL)


def forecast_usage(
    usage_df: DataFrame, last_month: str, warehouse: Warehouse
) -> DataFrame:
    """Use the saved model to forecast the next month for each series billed in ``last_month``."""
    latest_df = build_usage_examples(usage_df, last_month).filter(
        F.col("month") == last_month
    )
    forecast = F.col("level") * F.greatest(1 + F.col("prediction"), F.lit(0.0))
    return with_prediction(latest_df, FEATURES, warehouse, MODEL).select(
        *SERIES_KEYS, F.col("total").alias("last_total"), forecast.alias("forecast")
    )


def backtest_usage_forecast(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    last_month: str = FORECAST_MONTH,
) -> DataFrame:
    """Train and forecast on cycles through ``last_month``, then add next month's ``actual`` usage."""
    usage_df = materialize(
        aggregate_monthly_usage(Catalog(spark, source_dir).current("bills"))
    )
    warehouse = Warehouse(spark, warehouse_dir)
    train_usage_model(usage_df, last_month, warehouse)
    actuals_df = usage_df.filter(F.col("month") == add_months(last_month, 1))
    return (
        forecast_usage(usage_df, last_month, warehouse)
        .join(actuals_df, list(SERIES_KEYS), "left")
        .select(
            *SERIES_KEYS,
            "last_total",
            zero_if_null("total").alias("actual"),
            "forecast",
        )
    )
