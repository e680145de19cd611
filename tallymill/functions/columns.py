"""Column expression helpers and null-safe predicates."""

import unicodedata
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Map accented Latin letters to ASCII. đ has no Unicode decomposition, so it is mapped explicitly.
_ACCENT_MAP = {"đ": "d"} | {
    letter: plain
    for letter in map(chr, range(0xC0, 0x1F00))
    if letter.islower() and (plain := unicodedata.normalize("NFD", letter)[0]).isascii()
}


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_not_true(flag: ColumnOrName) -> Column:
    """Check whether the flag is false or null."""
    return ~as_column(flag).eqNullSafe(True)


def is_false(flag: ColumnOrName) -> Column:
    """Check whether the flag is false. Null input returns false."""
    return as_column(flag).eqNullSafe(False)


def is_absent(value: ColumnOrName) -> Column:
    """Check whether the value is null or an empty string. Whitespace and 0 count as present."""
    return F.coalesce(as_column(value).cast("string") == "", F.lit(True))


def spelling(text: ColumnOrName) -> Column:
    """Lowercase and trim text and collapse whitespace. Return null if the result is empty."""
    return F.nullif(F.lower(F.trim(F.regexp_replace(text, r"\s+", " "))), F.lit(""))


def strip_accents(text: ColumnOrName) -> Column:
    """Normalize text with ``spelling`` and remove both precomposed and combining accents."""
    without_marks = F.regexp_replace(spelling(text), "[\u0300-\u036f]", "")
    return F.translate(
        without_marks, "".join(_ACCENT_MAP), "".join(_ACCENT_MAP.values())
    )


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return comma-separated names of true conditions in input order, or an empty string."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )
