"""Warehouse keys derived from source values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnOrName, as_column

# Surrogate key separator and null placeholder. Keys in history tables depend on these exact values.
SURROGATE_SEPARATOR = "-"
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"

CODE_DIGITS = 4


def surrogate_key(*cols: ColumnOrName) -> Column:
    """Return the MD5 of the columns cast to strings; null and empty strings hash differently."""
    string_cols = (
        F.coalesce(as_column(col).cast("string"), F.lit(SURROGATE_NULL)) for col in cols
    )
    return F.md5(F.concat_ws(SURROGATE_SEPARATOR, *string_cols))


def account_month_key(account_id: ColumnOrName, month: ColumnOrName) -> Column:
    """Concatenate the account id and month; return just the month if the account id is null."""
    return F.concat_ws("", as_column(account_id).cast("string"), month)


def prefixed_code(prefix: str, id_col: ColumnOrName) -> Column:
    """Build a code such as ``CH0163``, zero-padding the id to four digits without truncating it.

    A negative id fails the job, since its code would have the same digits as the positive id.
    """
    id_col = as_column(id_col)
    error = F.raise_error(
        F.concat(F.lit(f"no {prefix} code for the negative id "), id_col)
    )
    digits = F.when(id_col < 0, error).otherwise(id_col.cast("string"))
    width = F.greatest(F.length(digits), F.lit(CODE_DIGITS))
    return F.concat(F.lit(prefix), F.lpad(digits, width, "0"))


def digit_key(code: ColumnOrName, key_type: str = "int") -> Column:
    """Extract a code's ASCII digits as a numeric key; return null if it has none or overflows."""
    digits = F.regexp_replace(code, "[^0-9]", "")
    # Skip codes without digits, since each failed cast throws a costly exception inside Spark.
    return F.when(as_column(code).rlike("[0-9]"), digits.try_cast(key_type))


def time_id(date_col: ColumnOrName) -> Column:
    """Return the month dimension key as a YYYYMM integer."""
    return F.year(date_col) * 100 + F.month(date_col)
