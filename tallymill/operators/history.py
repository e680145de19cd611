"""Slowly changing dimension (SCD Type 2) history: one row per version, with a validity interval.

An *observation* is a key's state in a snapshot, with the snapshot timestamp in ``valid_from``.
There is at most one per key and snapshot.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.local_time import utc_timestamp_lit
from tallymill.operators.joins import lookup_join, union_all


def build_history(
    observations: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 history from any number of snapshots.

    A new version starts at a key's first observation and whenever its tracked columns change
    (using null-safe comparison). A version stays open if its key is absent from later snapshots.

    Versions are first computed per key and week, so no task processes a hot key's entire history.
    Only the first and last version of each week are then merged across week boundaries.
    """
    state = F.struct(*tracked_cols)
    is_open = F.col("valid_to").isNull()
    week_window = Window.partitionBy(key, "_week").orderBy("valid_from")
    is_interior = (F.row_number().over(week_window) > 1) & ~is_open
    weekly_versions = (
        observations.withColumn(
            "_week", F.trunc(F.col("valid_from").cast("date"), "week")
        )
        .withColumn("_repeats", state.eqNullSafe(F.lag(state).over(week_window)))
        .filter(~F.col("_repeats"))
        .withColumn("valid_to", F.lead("valid_from").over(week_window))
        .withColumn("_alone", F.when(is_interior, F.col("valid_from")))
    )

    # Sort descending so the next change can be computed as a running minimum.
    boundary_window = Window.partitionBy(key, "_alone").orderBy(F.desc("valid_from"))
    previous_open_state = F.lead(F.when(is_open, state)).over(boundary_window)
    changed_at = F.when(F.col("_repeats"), F.col("valid_to")).otherwise(
        F.col("valid_from")
    )
    next_change = F.min(changed_at).over(
        boundary_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        weekly_versions.withColumn("_repeats", state.eqNullSafe(previous_open_state))
        .withColumn("valid_to", F.coalesce("valid_to", next_change))
        .filter(~F.col("_repeats"))
        .drop("_week", "_repeats", "_alone")
    )


def extend_history(
    history: DataFrame, observations: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Apply newer snapshots to an existing history without shuffling its closed versions.

    Observations that aren't later than their key's open version are ignored, so reloading a
    snapshot is idempotent.
    """
    open_versions = get_current_versions(history).drop("valid_to")
    start_times = open_versions.select(key, F.col("valid_from").alias("_opened"))
    new_observations = (
        lookup_join(observations, start_times, key, "left")
        .filter(F.col("_opened").isNull() | (F.col("valid_from") > F.col("_opened")))
        .drop("_opened")
    )
    closed_versions = history.filter(F.col("valid_to").isNotNull())
    return closed_versions.unionByName(
        build_history(union_all([open_versions, new_observations]), key, tracked_cols)
    )


def rewind_history(history: DataFrame, cutoff: datetime) -> DataFrame:
    """Roll the history back to just before ``cutoff``, so it can be extended from there."""
    cutoff_ts = utc_timestamp_lit(cutoff)
    return history.filter(F.col("valid_from") < cutoff_ts).withColumn(
        "valid_to", F.when(F.col("valid_to") < cutoff_ts, F.col("valid_to"))
    )


def get_current_versions(history: DataFrame) -> DataFrame:
    """Return the current version of each key."""
    return history.filter(F.col("valid_to").isNull())


def get_versions_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the versions that were valid at ``as_of``."""
    as_of_ts = utc_timestamp_lit(as_of)
    return history.filter(
        (F.col("valid_from") <= as_of_ts)
        & (F.col("valid_to").isNull() | (F.col("valid_to") > as_of_ts))
    )
