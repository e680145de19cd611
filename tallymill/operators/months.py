"""Monthly date spines used to build the calendar tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnOrName
from tallymill.functions.local_time import month_range


def build_month_spine(df: DataFrame, date_col: ColumnOrName) -> DataFrame:
    """Return the ``first_day`` of each month from the earliest to the latest date, if any."""
    date_range = df.agg(
        F.min(date_col).alias("earliest"), F.max(date_col).alias("latest")
    )
    return date_range.select(
        F.explode(month_range("earliest", "latest")).alias("first_day")
    )
