"""Test helpers for building source data, comparing results and simulating job failures."""

import io
import itertools
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from typing import Any
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill.plain_sql import statement
from tallymill.sources.catalog import Catalog
from tallymill.sources.location import Location
from tallymill.sources.schemas import SOURCE_TABLES

at = datetime.fromisoformat

# Maps a published table to its reference SQL query where the names differ.
REFERENCE_QUERY_NAMES = {
    "v4_invoices": "v4_invoice_rollup",
    "snapshot_customers": "customer_history",
}

_STDOUT_LOCK = threading.Lock()


class Deliveries:
    """A directory of source tables, exposed to Spark as a catalog and to DuckDB as views."""

    def __init__(self, spark: SparkSession, source_dir: Path) -> None:
        self.path = source_dir
        self.folder = str(source_dir)
        self.catalog = Catalog(spark, self.folder)

    def deliver(self, table_name: str, *rows: Mapping[str, Any]) -> None:
        """Append rows to a table as a new Parquet file.

        Missing columns are null. Timestamps, dates and decimals may be passed as strings.
        """
        schema = to_arrow_schema(StructType.fromDDL(SOURCE_TABLES[table_name].columns))
        typed_rows = [
            {key: _coerce_value(row[key], schema.field(key).type) for key in row}
            for row in rows
        ]
        table_path = self.path / f"{table_name}.parquet"
        table_path.mkdir(parents=True, exist_ok=True)
        file_path = table_path / f"part-{len(list(table_path.iterdir())):04d}.parquet"
        pq.write_table(pa.Table.from_pylist(typed_rows, schema), file_path)

    def rows(self, table_name: str) -> list[dict[str, Any]]:
        """Return all rows of a source table."""
        return pq.read_table(self.path / f"{table_name}.parquet").to_pylist()

    def sql(self, query: str) -> pa.Table:
        """Run a DuckDB query against the source tables."""
        with duckdb.connect() as connection:
            for table_path in self.path.glob("*.parquet"):
                file_pattern = (
                    table_path / "*.parquet" if table_path.is_dir() else table_path
                )
                connection.execute(
                    f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'"
                )
            return connection.sql(query).to_arrow_table()

    def expected(self, query_name: str) -> pa.Table:
        """Return the result of the named reference SQL query."""
        return self.sql(statement(query_name))


def _coerce_value(value: Any, data_type: pa.DataType) -> Any:
    if isinstance(value, str) and pa.types.is_timestamp(data_type):
        return at(value)
    if isinstance(value, str) and pa.types.is_date(data_type):
        return at(value).date()
    if value is not None and pa.types.is_decimal(data_type):
        return Decimal(value)
    return value


def sort_rows(rows: Iterable[Iterable[Any]]) -> list[tuple]:
    """Return rows as sorted tuples, with nulls last and floats used only as tie-breakers."""

    def sort_key(row: tuple) -> list:
        exact_keys = [
            (value is None, 0 if isinstance(value, float) else value) for value in row
        ]
        return [*exact_keys, *(value for value in row if isinstance(value, float))]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def assert_matches(actual: DataFrame, expected: pa.Table) -> None:
    """Assert equal columns and rows, including duplicates, ignoring row order and float rounding."""
    assert actual.columns == expected.column_names
    actual_rows = collect_sorted_rows(actual)
    expected_rows = sort_rows(row.values() for row in expected.to_pylist())
    assert actual_rows == [tuple(map(_tolerant, row)) for row in expected_rows]


def _tolerant(value: Any) -> Any:
    return pytest.approx(value, rel=1e-11) if isinstance(value, float) else value


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as text. This is the final plan if the DataFrame was collected."""
    with _STDOUT_LOCK, redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def read_rows_in_file_order(stored_df: DataFrame, *columns: str) -> list[tuple]:
    """Read the given columns of a stored table, preserving the row order of its files."""
    tables = (
        pq.read_table(file, columns=list(columns))
        for file in sorted(stored_df.inputFiles())
    )
    return [tuple(row.values()) for table in tables for row in table.to_pylist()]


class StoppedByTest(Exception):
    """Raised to simulate a job's process being killed."""


@contextmanager
def stopping_after(commits: int) -> Iterator[None]:
    """Allow the given number of warehouse commits, then raise StoppedByTest on each later one."""
    create_text = Location.create_text
    counter = itertools.count()

    def create_or_crash(location: Location, text: str) -> None:
        if next(counter) >= commits:
            raise StoppedByTest
        create_text(location, text)

    with patch.object(Location, "create_text", create_or_crash):
        yield


def run_with_simulated_crashes(job: Callable[[], DataFrame]) -> DataFrame:
    """Retry a job until it succeeds, allowing one more commit before the crash on each attempt."""
    for commits in itertools.count():
        try:
            with stopping_after(commits):
                result = job()
        except StoppedByTest:
            continue
        except StreamingQueryException as error:
            if StoppedByTest.__name__ not in str(error):
                raise
            continue
        assert commits > 0, "the job never committed anything"
        return result


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[list[int]]:
    """Simulate worker loss whenever a new shuffle has output, and yield the lost shuffle IDs."""
    context = spark.sparkContext._jsc.sc()
    tracker = context.env().mapOutputTracker()
    start_id = context.newShuffleId()
    lost_ids = []
    host = context.env().blockManager().blockManagerId().host()
    stop_event = threading.Event()

    def inject_worker_loss():
        while not stop_event.wait(0.005):
            last_id = max(lost_ids, default=start_id)
            if written_ids := list(
                filter(tracker.getNumAvailableOutputs, range(last_id + 1, last_id + 6))
            ):
                context.dagScheduler().workerRemoved("worker", host, "lost on purpose")
                lost_ids.extend(written_ids)

    injector_thread = threading.Thread(target=inject_worker_loss)
    injector_thread.start()
    try:
        yield lost_ids
    finally:
        stop_event.set()
        injector_thread.join()
