"""Append-only load of each account's first billing cycle, keeping reported cohorts stable."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.periods import END_OF_MARCH
from tallymill.plans.sales.accounts import dim_first_cycle
from tallymill.sources.catalog import Catalog
from tallymill.sources.warehouse import RUN_NUMBER, Warehouse

TABLE = "dim_first_cycle"


def append_first_cycles(
    invoices_df: DataFrame, warehouse: Warehouse, run_number: int | None = None
) -> None:
    """Append first cycles for new accounts, tagged with ``run_number`` (the next one by default).

    Existing rows never change, even if the invoice is later voided, corrected or reassigned to
    another account.
    """
    table = warehouse.table(TABLE)
    candidates_df = dim_first_cycle(invoices_df)
    if table.exists:
        candidates_df = candidates_df.join(table.read(), "account_id", "left_anti")
    last_run_number = table.notes.get("runs", 0)
    run_number = run_number or last_run_number + 1
    inserts_df = candidates_df.withColumn(RUN_NUMBER, F.lit(run_number))
    table.append(inserts_df, notes={"runs": max(last_run_number, run_number)})


def replay_first_cycles(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_times: Sequence[datetime | None] = (END_OF_MARCH, None),
) -> DataFrame:
    """Append first cycles at each run time and return all stored rows with their run number.

    A run time of None reads all source rows.
    """
    catalog = Catalog(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    for run_number, run_at in enumerate(run_times, start=1):
        append_first_cycles(
            catalog.through(run_at).current("invoices"), warehouse, run_number
        )
    return (
        warehouse.table(TABLE)
        .read(bookkeeping=True)
        .withColumnRenamed(RUN_NUMBER, "run_number")
    )
