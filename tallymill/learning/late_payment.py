"""Predict late payment of new invoices from each account's payment history."""

from datetime import datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.clock import first_day
from tallymill.functions.local_time import utc_timestamp_lit, format_month, month_number
from tallymill.functions.money import zero_if_null
from tallymill.learning.fitting import (
    clip_to_bounds,
    fit_classifier,
    save_model,
    with_probability,
)
from tallymill.operators.joins import lookup_join
from tallymill.operators.ranking import get_latest_records
from tallymill.periods import LATE_PAYMENT_MONTH
from tallymill.plans.rules import is_revenue
from tallymill.sources.catalog import Catalog
from tallymill.sources.scratch import materialize
from tallymill.sources.warehouse import Warehouse

MODEL = "late_payment_risk"
FEATURES = ("late_odds", "term_used")

PAYMENT_TERM = timedelta(days=20)

# Additive smoothing: each account starts with two pseudo-invoices, with a 25% late rate and half
# the payment term used, so that its first few invoices can't produce an extreme score.
PRIOR = {"invoices": 2.0, "late_invoices": 0.5, "terms_used": 1.0}


def build_invoice_outcomes(versions_df: DataFrame) -> DataFrame:
    """Label each issued, dated, non-trial invoice as late or on time from its version history."""
    first_paid_df = (
        versions_df.filter(F.col("status") == "paid")
        .groupBy("id")
        .agg(F.min("_updated").alias("paid_at"))
    )
    time_to_pay = F.col("paid_at") - F.col("_created")
    term_fraction = F.coalesce(
        time_to_pay.cast("bigint") / PAYMENT_TERM.total_seconds(), F.lit(1.0)
    )
    return (
        get_latest_records(versions_df)
        .filter(is_revenue() & F.col("_created").isNotNull())
        .join(first_paid_df, "id", "left")
        .select(
            F.col("id").alias("invoice_id"),
            "account_id",
            "_created",
            F.coalesce(time_to_pay > F.lit(PAYMENT_TERM), F.lit(True)).alias("late"),
            clip_to_bounds(term_fraction, 0.0, 1.0)
            .cast("decimal(7,6)")
            .alias("share_of_term"),
        )
    )


def get_matured_invoices(versions_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return point-in-time outcomes for invoices whose payment term ended before ``as_of``."""
    outcomes_df = build_invoice_outcomes(
        versions_df.filter(F.col("_updated") < utc_timestamp_lit(as_of))
    )
    is_matured = F.col("_created") < utc_timestamp_lit(as_of - PAYMENT_TERM)
    return outcomes_df.filter(is_matured & F.col("account_id").isNotNull())


def _payment_history_columns() -> dict[str, Column]:
    return {
        "invoices": F.lit(1),
        "late_invoices": F.col("late").cast("int"),
        "terms_used": F.col("share_of_term"),
    }


def _with_features(history_df: DataFrame) -> DataFrame:
    invoice_count, late_count, terms_used = (
        zero_if_null(name) + prior for name, prior in PRIOR.items()
    )
    return history_df.withColumns(
        {
            "late_odds": F.log(late_count / (invoice_count - late_count)),
            "term_used": terms_used / invoice_count,
        }
    )


def train_late_payment_model(matured_df: DataFrame, warehouse: Warehouse) -> None:
    """Train and save a model that predicts late payment from start-of-month account history.

    Each invoice is used twice: as a label in the month it was created, and as payment history from
    the month after its term ended. Both are pre-aggregated by account and month before windowing.
    """
    months = F.array(
        month_number("_created"),
        month_number(F.col("_created") + F.lit(PAYMENT_TERM)) + 1,
    )
    is_outcome = F.col("role") == 0
    cumulative_window = Window.partitionBy("account_id").orderBy("month")
    train_df = (
        matured_df.select("*", F.posexplode(months).alias("role", "month"))
        .groupBy("account_id", "month")
        .agg(
            F.count_if(is_outcome & ~F.col("late")).alias("were_punctual"),
            F.count_if(is_outcome & F.col("late")).alias("were_late"),
            *(
                F.sum(F.when(~is_outcome, expr)).alias(name)
                for name, expr in _payment_history_columns().items()
            ),
        )
        .withColumns({name: F.sum(name).over(cumulative_window) for name in PRIOR})
        .select(
            "*",
            F.posexplode(F.array("were_punctual", "were_late")).alias(
                "label", "weight"
            ),
        )
        .filter(F.col("weight") > 0)
    )
    save_model(fit_classifier(_with_features(train_df), FEATURES), warehouse, MODEL)


def score_late_payment(
    invoices_df: DataFrame, matured_df: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Add the saved model's ``score`` to each invoice, based on its account's matured invoices."""
    agg_exprs = [
        F.sum(expr).alias(name) for name, expr in _payment_history_columns().items()
    ]
    history_df = matured_df.groupBy("account_id").agg(*agg_exprs)
    features_df = _with_features(
        lookup_join(invoices_df, history_df, "account_id", "left")
    )
    scored_df = with_probability(features_df, FEATURES, warehouse, MODEL)
    return scored_df.select(*invoices_df.columns, "score")


def backtest_late_payment_risk(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    month: str = LATE_PAYMENT_MONTH,
) -> DataFrame:
    """Score a UTC month's invoices as of its start and include the actual ``late`` outcome."""
    versions_df = Catalog(spark, source_dir).delivered("invoices")
    warehouse = Warehouse(spark, warehouse_dir)
    as_of = datetime.combine(first_day(month), time())
    matured_df = materialize(get_matured_invoices(versions_df, as_of))
    train_late_payment_model(matured_df, warehouse)
    test_df = build_invoice_outcomes(versions_df).filter(
        format_month("_created") == month
    )
    return score_late_payment(test_df, matured_df, warehouse).select(
        "invoice_id", "late", "score"
    )
