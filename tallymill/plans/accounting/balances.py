"""The customer balance report: a monthly roll-forward from opening to closing balance."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.functions.keys import account_month_key
from tallymill.functions.local_time import shift_month
from tallymill.functions.money import subtract_amounts, zero_if_null, total_of
from tallymill.operators.joins import union_all
from tallymill.operators.merge import diff_snapshots
from tallymill.periods import FIRST_MONTH, LAST_MONTH
from tallymill.plans.accounting.adjustments import (
    amounts_by_bucket,
    derive_fact_balance_adjustments,
)
from tallymill.plans.accounting.snapshots import (
    BALANCES,
    build_month_end_snapshots,
    infer_snapshot_month_range,
    get_snapshot_month_range,
)
from tallymill.plans.rules import DECREASE, INCREASE, filter_accounting_accounts
from tallymill.sources.catalog import Catalog
from tallymill.sources.warehouse import publish

BUCKETS = ("primary", "promotion")
DIRECTIONS = {"increased": INCREASE, "decreased": DECREASE}
MOVEMENTS = tuple(
    f"{bucket}_amount_{direction}" for direction in DIRECTIONS for bucket in BUCKETS
)


def report_customer_balances(
    fact: DataFrame,
    snapshots: DataFrame,
    accounts: DataFrame,
    snapshot_range: DataFrame | None = None,
) -> DataFrame:
    """Return movements and opening, closing and recalculated balances per account and month.

    A month is reported if the account has a movement in it, and it is after the earliest snapshot
    across all accounts and no later than the latest. Pass those two months as ``snapshot_range`` if
    they are known without scanning the snapshots. Within these bounds, a missing balance is 0.
    """
    bounds = (
        (
            get_snapshot_month_range(snapshots)
            if snapshot_range is None
            else snapshot_range
        )
        .select(F.struct("*"))
        .scalar()
    )
    report = (
        _with_opening_and_closing_snapshots(
            aggregate_monthly_movements(fact), snapshots
        )
        .filter(
            (F.col("month") > bounds["earliest"]) & (F.col("month") <= bounds["latest"])
        )
        .join(filter_accounting_accounts(accounts), "account_id")
        .select(
            account_month_key("account_id", "month").alias("report_key"),
            "email",
            "month",
            *(
                zero_if_null(f"opening.{name}").alias(f"{name}_start")
                for name in BALANCES
            ),
            *MOVEMENTS,
            *(
                zero_if_null(f"closing.{name}").alias(f"{name}_end")
                for name in BALANCES
            ),
        )
    )
    return report.withColumns(
        {
            f"{bucket}_balance_recalculated": subtract_amounts(
                F.col(f"{bucket}_balance_start") + F.col(f"{bucket}_amount_increased"),
                f"{bucket}_amount_decreased",
            )
            for bucket in BUCKETS
        }
    )


def aggregate_monthly_movements(fact: DataFrame) -> DataFrame:
    """Sum the four ``MOVEMENTS`` for each account and month with an increase or a decrease."""
    aggregations = [
        zero_if_null(total_of(F.when(F.col("type") == adjustment_type, amount))).alias(
            f"{bucket}_amount_{direction}"
        )
        for direction, adjustment_type in DIRECTIONS.items()
        for bucket, amount in amounts_by_bucket().items()
    ]
    movements = fact.filter(F.col("type").isin(INCREASE, DECREASE))
    return movements.groupBy("account_id", "month").agg(*aggregations)


def _with_opening_and_closing_snapshots(
    movements: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Add the ``opening`` and ``closing`` structs, each null if its snapshot is missing.

    After the union, each month's movements sort directly between the account's opening and closing
    snapshots. One shuffle by account, with at most two rows per month, thus replaces two joins.
    """
    snapshots = snapshots.select(
        "account_id", "month", F.struct("month", *BALANCES).alias("taken")
    )
    window = Window.partitionBy("account_id").orderBy(
        "month", F.col("taken").isNotNull()
    )
    prev_snapshot = F.lag("taken").over(window)
    next_snapshot = F.lead("taken").over(window)
    snapshot_cols = {
        "opening": F.when(
            prev_snapshot["month"] == shift_month("month", -1), prev_snapshot
        ),
        "closing": F.when(next_snapshot["month"] == F.col("month"), next_snapshot),
    }
    return (
        union_all([movements, snapshots])
        .withColumns(snapshot_cols)
        .filter(F.col("taken").isNull())
    )


def find_balance_report_restatements(
    stored: DataFrame, rebuilt: DataFrame
) -> DataFrame:
    """Return the rows whose movements differ between a stored report and a full rebuild.

    Each row is labeled missing (not in the stored report), stale (no longer produced) or changed.
    Net amounts are increases minus decreases, and null where the row is absent.
    """

    def net_amount(side: str) -> Column:
        increased, decreased = (
            F.col(f"{side}.primary_amount_{direction}")
            + F.col(f"{side}.promotion_amount_{direction}")
            for direction in DIRECTIONS
        )
        return subtract_amounts(increased, decreased)

    return (
        diff_snapshots(stored, rebuilt, ["report_key", "month"], MOVEMENTS)
        .filter(F.col("change") != "unchanged")
        .replace(
            {"inserted": "missing", "deleted": "stale", "updated": "changed"},
            subset="change",
        )
        .select(
            "report_key",
            "month",
            "change",
            net_amount("before").alias("stored_net"),
            net_amount("after").alias("rebuilt_net"),
        )
    )


def derive_report_customer_balances(
    catalog: Catalog,
    first_month: str = FIRST_MONTH,
    last_month: str = LAST_MONTH,
    fact: DataFrame | None = None,
) -> DataFrame:
    """Build the balance report from raw data, using snapshots for the given month range."""
    raw_balances = catalog.delivered("balances")
    return report_customer_balances(
        derive_fact_balance_adjustments(catalog) if fact is None else fact,
        build_month_end_snapshots(raw_balances, first_month, last_month),
        catalog.current("accounts"),
        infer_snapshot_month_range(raw_balances, first_month, last_month),
    )


def publish_report_customer_balances(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    first_month: str = FIRST_MONTH,
    last_month: str = LAST_MONTH,
) -> DataFrame:
    """Rebuild the full balance report into a table separate from the monthly job's output."""
    report = derive_report_customer_balances(
        Catalog(spark, source_dir), first_month, last_month
    )
    return publish(report, "report_customer_balances_rebuilt", warehouse_dir)
