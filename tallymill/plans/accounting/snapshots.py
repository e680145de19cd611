"""Point-in-time snapshots of each account's wallet balances, mainly at month end."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.clock import month_close_utc, first_day, last_closed_month
from tallymill.functions.keys import account_month_key
from tallymill.functions.local_time import (
    utc_timestamp_lit,
    local_date,
    format_month,
    month_range,
    month_start,
    shift_month,
    to_utc,
)
from tallymill.functions.money import total_of
from tallymill.operators.ranking import get_latest_records
from tallymill.plans.rules import PRIMARY

KEY = "balance_snapshot_id"
BALANCES = ("primary_balance", "promotion_balance")


def balance_snapshot(wallets: DataFrame, run_at: datetime) -> DataFrame:
    """Snapshot account balances from current wallet rows, labeled with the last closed month."""
    closed_month_start = F.lit(first_day(last_closed_month(run_at)))
    return _aggregate_account_balances(
        wallets.withColumn("first_day", closed_month_start), utc_timestamp_lit(run_at)
    )


def build_month_end_snapshots(
    versions: DataFrame, first_month: str, last_month: str
) -> DataFrame:
    """Build the balance snapshots as of each month's close in a single pass.

    Only a wallet's latest version in each month affects a snapshot. Versions are deduplicated to at
    most one row per wallet and month, then forward-filled until the wallet's next change.
    """
    next_change = F.lead("since").over(Window.partitionBy("id").orderBy("since"))
    valid_until = F.coalesce(
        F.add_months(next_change, -1), F.lit(first_day(last_month))
    )
    eligible_versions = _filter_before_closing(versions, last_month).withColumn(
        "since", _first_snapshot_month(F.col("_updated"), first_month)
    )
    wallet_months = (
        get_latest_records(eligible_versions, ["id", "since"])
        .withColumn("until", valid_until)
        .withColumn("first_day", F.explode(month_range("since", "until")))
    )
    return _aggregate_account_balances(
        wallet_months, to_utc(F.add_months("first_day", 1))
    )


def get_snapshot_month_range(snapshots: DataFrame) -> DataFrame:
    """Return the ``earliest`` and ``latest`` snapshot months."""
    return snapshots.agg(
        F.min("month").alias("earliest"), F.max("month").alias("latest")
    )


def infer_snapshot_month_range(
    versions: DataFrame, first_month: str, last_month: str
) -> DataFrame:
    """Infer the month range of ``build_month_end_snapshots`` without building the snapshots.

    This works because a wallet appears in every snapshot after its first.
    """
    return (
        _filter_before_closing(versions, last_month)
        .agg(F.min("_updated").alias("oldest"))
        .dropna()
        .select(
            format_month(_first_snapshot_month(F.col("oldest"), first_month)).alias(
                "earliest"
            ),
            F.lit(last_month).alias("latest"),
        )
    )


def _filter_before_closing(versions: DataFrame, month: str) -> DataFrame:
    return versions.filter(
        F.col("_updated") < utc_timestamp_lit(month_close_utc(month))
    )


def _first_snapshot_month(updated_at: Column, first_month: str) -> Column:
    return F.greatest(
        month_start(local_date(updated_at)), F.lit(first_day(first_month))
    )


def _aggregate_account_balances(wallets: DataFrame, snapshot_at: Column) -> DataFrame:
    """Sum wallets per account and month. Wallets with a null type count toward neither balance.

    The snapshot key encodes the month in which the snapshot is taken, i.e. the one after ``month``.
    """
    is_primary = F.col("balance_type") == PRIMARY
    return (
        wallets.groupBy("account_id", "first_day")
        .agg(
            total_of(F.when(is_primary, F.col("amount"))).alias("primary_balance"),
            total_of(F.when(~is_primary, F.col("amount"))).alias("promotion_balance"),
        )
        .select(
            account_month_key("account_id", shift_month("first_day", 1)).alias(KEY),
            "account_id",
            format_month("first_day").alias("month"),
            *BALANCES,
            snapshot_at.alias("valid_from"),
        )
    )
