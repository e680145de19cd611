"""Catalog of the streams selected for replication, with column types, row counts and null counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

from tallymill.operators.joins import union_all
from tallymill.sources.catalog import Catalog
from tallymill.sources.literals import literal_rows
from tallymill.sources.selection import (
    BILLING_SELECTION,
    selected_columns,
    selected_tables,
)

# Spark type -> JSON Schema type name used by loaders. Unlisted types default to string.
DECLARED_TYPES = {
    TimestampNTZType: "date-time",
    TimestampType: "date-time",
    DateType: "date",
    IntegralType: "integer",
    FractionalType: "number",
    BooleanType: "boolean",
}

DESCRIPTION_SCHEMA = "stream string, column_name string, declared_type string, row_count bigint, null_count bigint"


def declared_type(data_type: DataType) -> str:
    """Map a Spark type to the JSON Schema type name used by loaders."""
    matches = (
        name for cls, name in DECLARED_TYPES.items() if isinstance(data_type, cls)
    )
    return next(matches, "string")


def describe_columns(stream: str, df: DataFrame) -> DataFrame:
    """Return one row per column with its declared type, row count and null count, in one scan."""
    column_stats = [
        F.struct(
            F.lit(stream).alias("stream"),
            F.lit(field.name).alias("column_name"),
            F.lit(declared_type(field.dataType)).alias("declared_type"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(field.name)).alias("null_count"),
        )
        for field in df.schema
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def query_selected_streams_catalog(
    spark: SparkSession, source_dir: str, selection: Sequence[str] = BILLING_SELECTION
) -> DataFrame:
    """Profile each selected column over all raw rows, including old versions and duplicates."""
    catalog = Catalog(spark, source_dir)
    profiles = []
    for table in selected_tables(selection, catalog.names()):
        raw_df = catalog.delivered(table)
        if columns := selected_columns(selection, table, raw_df.columns):
            profiles.append(describe_columns(table, raw_df.select(*columns)))
    return (
        union_all(profiles) if profiles else literal_rows(spark, [], DESCRIPTION_SCHEMA)
    )
