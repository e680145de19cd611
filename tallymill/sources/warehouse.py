"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder isn't atomic, and isn't possible at all while the folder is being read.
Instead, each write goes to a new folder and then commits a manifest, ``_versions/<n>.json``, that
lists the table's folders. Unaffected partitions aren't rewritten. Commit metadata (``notes``), such
as a job bookmark, is stored in the manifest and so is updated atomically with the data.

A table supports one writer at a time. Data is never deleted here; see ``Table.superseded_folders``.
"""

import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymill.operators.joins import union_all
from tallymill.sources.location import Location
from tallymill.sources.scratch import get_shared_folder

PARTITION = "partition"
UNPARTITIONED = "all"
COMPRESSION = "zstd"

# Maximum number of scans that ``Table.read_by_file`` adds to a query plan.
MAX_SCANS = 64

# Columns with this prefix hold internal job metadata and are hidden from readers by default.
METADATA_PREFIX = "__"
RUN_NUMBER = f"{METADATA_PREFIX}run_number"

CommitMetadata = Mapping[str, Any]


@dataclass(frozen=True)
class _Version:
    partition_by: str | None
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)


class Table:
    """A warehouse table. The SQL expression ``partition_by`` is fixed by the first write."""

    def __init__(self, location: Location, partition_by: str | None = None) -> None:
        self.location = location
        self.version = self._last_version()
        self._current = (
            self._load(self.version) if self.version else _Version(partition_by)
        )

    @property
    def exists(self) -> bool:
        """Whether the table has been written, even if it is empty."""
        return self._current.schema is not None

    @property
    def notes(self) -> CommitMetadata:
        """The commit metadata that jobs have stored with the table."""
        return self._current.notes

    @property
    def partitions(self) -> list[str]:
        """The table's partition values, sorted."""
        return sorted(
            {_parse_partition_value(folder) for folder in self._current.folders}
        )

    @property
    def partition_label(self) -> Column:
        """The expression that computes a row's partition value."""
        expression = self._current.partition_by
        return F.expr(expression).cast("string") if expression else F.lit(UNPARTITIONED)

    def lay_out(self, partition_by: str) -> None:
        """Set the partition expression of a new table. Has no effect if the table exists."""
        if not self.exists:
            self._current = replace(self._current, partition_by=partition_by)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the sorted, distinct partition values of the rows in ``df``."""
        return sorted(
            value for (value,) in df.select(self.partition_label).distinct().collect()
        )

    def read(
        self,
        partitions: Collection[str] | None = None,
        version: int | None = None,
        bookkeeping: bool = False,
    ) -> DataFrame:
        """Read a snapshot of all or selected partitions. Later writes don't affect the result."""
        manifest = self._current if version is None else self._load(version)
        if manifest.schema is None:
            raise FileNotFoundError(
                f"no table has been written to {self.location.path}"
            )
        folders = (
            manifest.folders
            if partitions is None
            else _filter_partition_folders(manifest.folders, partitions)
        )
        schema = StructType.fromJson(manifest.schema)
        visible_fields = [
            f for f in schema if bookkeeping or not f.name.startswith(METADATA_PREFIX)
        ]
        return self._read_folders(folders, StructType(visible_fields))

    def read_by_file(self) -> DataFrame:
        """Read the table with about one file per task, for a subsequent write without a shuffle.

        Such a write sorts each task's rows by partition. A regular scan packs several files into
        one task, and sorting 128 MB of compressed input would spill to disk.
        """
        df, spark = self.read(), self.location.spark
        files = sorted(map(unquote, df.inputFiles()))
        files_per_scan = max(
            spark.sparkContext.defaultParallelism, len(files) // MAX_SCANS + 1
        )
        if len(files) <= files_per_scan:
            return df
        groups = (
            files[i : i + files_per_scan] for i in range(0, len(files), files_per_scan)
        )
        return union_all(
            spark.read.schema(df.schema).parquet(*group) for group in groups
        )

    def replace(
        self,
        df: DataFrame,
        order_by: Sequence[str] = (),
        notes: CommitMetadata | None = None,
        rebalance: bool = True,
        options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the written data.

        With ``order_by``, an unpartitioned table is globally sorted, nulls last, when its files are
        read in filename order. See ``replace_partitions`` for ``rebalance``. ``options`` are passed
        to Spark's Parquet writer.
        """
        self._commit(
            self._write(sort_nulls_last(df, order_by), rebalance, options),
            df.schema,
            notes,
        )
        return self.read()

    def replace_with_layout(
        self, df: DataFrame, partition_by: str, notes: CommitMetadata | None = None
    ) -> DataFrame:
        """Like ``replace``, but also change the table's partition expression."""
        self._current = replace(self._current, partition_by=partition_by)
        return self.replace(df, notes=notes)

    def replace_partitions(
        self,
        partitions: Collection[str],
        df: DataFrame,
        notes: CommitMetadata | None = None,
        rebalance: bool = True,
    ) -> None:
        """Overwrite ``partitions``. ``df`` may add partitions, but not touch other existing ones.

        ``rebalance`` can be disabled if each task already holds rows for only a few partitions.
        """
        retained = set(self._current.folders) - set(
            _filter_partition_folders(self._current.folders, partitions)
        )
        new_folders = self._write(df, rebalance)
        if conflicts := _filter_partition_folders(
            new_folders, {_parse_partition_value(folder) for folder in retained}
        ):
            raise ValueError(
                f"rows belong in partitions that aren't being replaced: {conflicts}"
            )
        self._commit([*sorted(retained), *new_folders], df.schema, notes)

    def append(self, df: DataFrame, notes: CommitMetadata | None = None) -> DataFrame:
        """Append ``df`` without modifying existing files and return only the newly written data."""
        new_folders = self._write(df)
        self._commit([*self._current.folders, *new_folders], df.schema, notes)
        return self._read_folders(new_folders, df.schema)

    def annotate(self, notes: CommitMetadata) -> None:
        """Commit a metadata-only update."""
        self._save(replace(self._current, notes={**self.notes, **notes}))

    def superseded_folders(self) -> list[str]:
        """List folders the table no longer references, which retention may delete between runs."""
        referenced = {folder.partition("/")[0] for folder in self._current.folders}
        data_folders = {
            name for name in self.location.children() if name.startswith("rows-")
        }
        return [
            (self.location / name).path for name in sorted(data_folders - referenced)
        ]

    def _read_folders(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        spark = self.location.spark
        if not folders:
            return spark.createDataFrame([], schema).limit(0)
        return spark.read.schema(schema).parquet(
            *((self.location / name).path for name in folders)
        )

    def _write(
        self,
        df: DataFrame,
        rebalance: bool = True,
        options: Mapping[str, str] | None = None,
    ) -> list[str]:
        options = {"compression": COMPRESSION, **(options or {})}
        target = self.location.unique_child(f"rows-{self.version + 1:08d}")
        if not self._current.partition_by:
            df.write.options(**options).parquet(target.path)
            return [target.name]
        output_df = df.withColumn(PARTITION, self.partition_label)
        if rebalance:
            # Rebalancing writes one file per small partition and splits large ones across tasks.
            output_df = output_df.hint("rebalance", PARTITION)
        writer = output_df.write.options(**options)
        writer.partitionBy(PARTITION).parquet(target.path)
        return [f"{target.name}/{name}" for name in target.children() if "=" in name]

    def _commit(
        self, folders: list[str], schema: StructType, notes: CommitMetadata | None
    ) -> None:
        notes = {**self.notes, **(notes or {})}
        self._save(
            replace(
                self._current, schema=schema.jsonValue(), folders=folders, notes=notes
            )
        )

    def _save(self, version: _Version) -> None:
        self._version_file(self.version + 1).create_text(json.dumps(asdict(version)))
        self.version, self._current = self.version + 1, version

    def _last_version(self) -> int:
        """Find the latest version by exponential search: versions are contiguous but may be many."""
        latest, step = 0, 1
        while self._version_file(latest + step).exists():
            latest, step = latest + step, 2 * step
        while step := step // 2:
            latest += step * self._version_file(latest + step).exists()
        return latest

    def _load(self, version: int) -> _Version:
        return _Version(**json.loads(self._version_file(version).read_text()))

    def _version_file(self, version: int) -> Location:
        return self.location / "_versions" / f"{version:08d}.json"


class Warehouse:
    """A folder of tables. Defaults to a new subfolder of the cluster's shared folder."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.location = (
            Location(spark, folder)
            if folder
            else get_shared_folder(spark).unique_child("warehouse")
        )

    def names(self) -> list[str]:
        """List table names, excluding underscore-prefixed folders, which hold job state."""
        return [name for name in self.location.children() if not name.startswith("_")]

    def all_tables(self) -> list[Table]:
        """Return all existing tables, including job state tables."""
        return [
            table for table in map(self.table, self.location.children()) if table.exists
        ]

    def table(self, name: str, partition_by: str | None = None) -> Table:
        """Return a handle to a table, which may not exist yet."""
        return Table(self.location / name, partition_by)

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table."""
        return self.table(name).read()

    def create_views(self) -> None:
        """Register each table as a Spark SQL temporary view with the same name."""
        for name in self.names():
            if (table := self.table(name)).exists:
                table.read().createOrReplaceTempView(name)

    def new_export(self, prefix: str) -> Location:
        """Return a unique folder path for exported files."""
        return (self.location / "_exports").unique_child(prefix)


def publish(
    df: DataFrame, name: str, warehouse_dir: str | None, order_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a warehouse table with ``df`` and return the written data."""
    return Warehouse(df.sparkSession, warehouse_dir).table(name).replace(df, order_by)


def _parse_partition_value(folder: str) -> str:
    return folder.partition("=")[2] or UNPARTITIONED


def _filter_partition_folders(
    folders: Sequence[str], partitions: Collection[str]
) -> list[str]:
    partition_values = set(partitions)
    return [
        folder
        for folder in folders
        if _parse_partition_value(folder) in partition_values
    ]


def sort_nulls_last(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort by ``order_by``, nulls last. An unpartitioned table's files preserve this order."""
    if not order_by:
        return df
    sort_cols = [F.asc_nulls_last(name) for name in order_by]
    # Use a row hash as the last range key so that a hot key can span several files. Exclude floats:
    # a sum recomputed after executor loss could differ and move its row to another partition.
    hash_cols = [name for name, dtype in df.dtypes if dtype not in ("float", "double")]
    return df.repartitionByRange(*sort_cols, F.hash(*hash_cols)).sortWithinPartitions(
        *sort_cols
    )
