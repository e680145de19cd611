"""Load manually maintained lookup tables from CSV seed files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.joins import union_all
from tallymill.session import map_concurrently
from tallymill.sources.location import Location
from tallymill.sources.text_files import read_csv
from tallymill.sources.warehouse import Warehouse

# Schema for each seed table. The first column is the key.
SEED_SCHEMAS = {
    "dim_ignore_accounts": "email string, note string",
    "dim_invoice_due_postpaid": "billing_cycle string, invoice_due timestamp_ntz",
    "dim_invoice_due_prepaid": "invoice_created date, invoice_due timestamp_ntz",
}


def run_seed_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite each seed table from ``<source_dir>/<name>.csv`` and return all loaded rows.

    A header or type mismatch fails that file's load and leaves its table unchanged.
    """
    warehouse = Warehouse(spark, warehouse_dir)

    def load_seed(name: str) -> DataFrame:
        seed_df = read_csv(
            Location(spark, source_dir) / f"{name}.csv", SEED_SCHEMAS[name]
        )
        key_col, *value_cols = seed_df.columns
        return (
            warehouse.table(name)
            .replace(seed_df)
            .select(
                F.lit(name).alias("seed_name"),
                F.col(key_col).cast("string").alias("seed_key"),
                *value_cols,
            )
        )

    return union_all(map_concurrently(spark, load_seed, SEED_SCHEMAS))
