"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def valid_utf8_text() -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 replaced by U+FFFD so it is safe to decode."""
    return F.make_valid_utf8(text_or_empty())


def nest_input_columns(df: DataFrame, **working_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with working columns."""
    aliased_columns = (column.alias(name) for name, column in working_columns.items())
    return df.select(F.struct("*").alias("row"), *aliased_columns)


def unnest_input_columns(df: DataFrame, *result_columns: str) -> DataFrame:
    """Unnest the input columns and append the result columns, replacing any of the same name."""
    input_columns = (
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_columns
    )
    return df.select(
        *(F.col("row")[name].alias(name) for name in input_columns), *result_columns
    )


def hash_uniform(*seeds: Column) -> Column:
    """Hash the seeds to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*seeds), 12) + 0.5) / float(1 << 52)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once rather than per element inside a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def count_at_most(sorted_array: Column, value: Column) -> Column:
    """Count the elements <= ``value`` in an ascending array by binary search; null gives 0."""

    def advance(count: Column, bit: Column) -> Column:
        next_count = count + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(
            F.get(sorted_array, next_count - 1) <= value, next_count
        ).otherwise(count)

    highest_bit = F.ceil(F.log2(F.greatest(F.size(sorted_array), F.lit(1)))).cast("int")
    return F.aggregate(F.sequence(highest_bit, F.lit(0), F.lit(-1)), F.lit(0), advance)
