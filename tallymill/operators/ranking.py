"""Top-N selection and deduplication per group.

Spark plans a ``row_number`` filter with a small limit as a window group limit on both sides of the
shuffle. Each task therefore shuffles at most ``n`` rows per group, regardless of group size, and
unused columns are still pruned at the scan.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnOrName


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) <= n
    )


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group. Rows tied on ``order_by`` should be exact duplicates."""
    return top_n_per_group(df, keys, order_by, 1, "_position").drop("_position")


def get_latest_records(
    df: DataFrame, keys: Sequence[str] = ("id",), version: str = "_updated"
) -> DataFrame:
    """Return the latest record for each key. Nulls are never filled from older versions."""
    return first_per_group(df, keys, [F.desc(version)])
