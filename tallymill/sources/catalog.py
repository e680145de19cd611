"""The single entry point for reading source tables by name."""

import hashlib
import re
from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.clock import ONE_MICROSECOND
from tallymill.functions.local_time import utc_timestamp_lit
from tallymill.operators.ranking import get_latest_records
from tallymill.sources.location import Location
from tallymill.sources.schemas import SOURCE_TABLES

SUFFIX = ".parquet"

# Arrival times of late-arriving versions. Ids from table ``things`` are in column ``thing_id``.
LATE_DELIVERIES_DIR = "late_deliveries"


@dataclass(frozen=True)
class Catalog:
    """The source tables in a folder, where table ``name`` is the file or folder ``name.parquet``.

    Setting ``horizon`` gives a point-in-time view of the source: later versions are filtered out
    at the scan. This makes every job reproducible for a past run time.
    """

    spark: SparkSession
    folder: str
    horizon: datetime | None = None
    by_arrival: bool = False

    def through(self, cutoff: datetime | None) -> "Catalog":
        """Return a catalog of the versions at or before ``cutoff``, or of all versions if None."""
        return replace(self, horizon=cutoff)

    def before(self, cutoff: datetime) -> "Catalog":
        """Return a catalog of the versions strictly before ``cutoff``."""
        return self.through(cutoff - ONE_MICROSECOND)

    def as_arrived(self, cutoff: datetime) -> "Catalog":
        """Like ``through``, but also exclude versions known to have arrived after ``cutoff``."""
        return replace(
            self, horizon=cutoff, by_arrival=LATE_DELIVERIES_DIR in self.names()
        )

    def names(self) -> list[str]:
        """List the tables in the source folder, including those without a declared schema."""
        entries = Location(self.spark, self.folder).children()
        return [
            entry.removesuffix(SUFFIX) for entry in entries if entry.endswith(SUFFIX)
        ]

    def fingerprint(self, names: Iterable[str]) -> str:
        """Return a short hash that changes whenever one of the tables receives new data."""
        signatures = [
            Location(self.spark, self._path(name)).stamp() for name in sorted(names)
        ]
        return hashlib.sha256(repr([self.folder, *signatures]).encode()).hexdigest()[
            :16
        ]

    def delivered(self, name: str) -> DataFrame:
        """Read the raw rows with the declared schema, including old versions and duplicates.

        If the table has no declared schema, it is inferred from the files.
        """
        table_spec = SOURCE_TABLES.get(name)
        if table_spec is None:
            return self.spark.read.parquet(self._path(name))
        df = self.spark.read.schema(table_spec.columns).parquet(self._path(name))
        if self.horizon is None or table_spec.version is None:
            return df
        df = df.filter(F.col(table_spec.version) <= utc_timestamp_lit(self.horizon))
        return self._arrived(df, name) if self.by_arrival else df

    def current(self, name: str) -> DataFrame:
        """Return the latest version of each id, or all rows if the table is unversioned."""
        df = self.delivered(name)
        version_col = SOURCE_TABLES[name].version
        return get_latest_records(df, version=version_col) if version_col else df

    def current_shared(self, name: str) -> DataFrame:
        """Return the latest version of each id, for a plan that uses the result more than once.

        With ``current``, column pruning and filter pushdown differ per use, so each rescans the
        table. Aggregating whole rows lets all uses share a single shuffle exchange.
        """
        df = self.delivered(name).filter(F.col("id").isNotNull())
        latest = F.max_by(F.struct("*"), SOURCE_TABLES[name].version).alias("latest")
        return df.groupBy("id").agg(latest).select("latest.*")

    def current_where(self, name: str, condition: Column) -> DataFrame:
        """Return the latest versions that match a condition, such as a recent creation time.

        Filtering before deduplicating would return stale versions of records that no longer match.
        Versions older than the oldest match can't affect the result, so they are dropped before
        the shuffle.
        """
        df = self.delivered(name)
        version_col = SOURCE_TABLES[name].version
        oldest_match = (
            self.delivered(name).filter(condition).agg(F.min(version_col)).scalar()
        )
        recent_df = df.filter(F.col(version_col) >= oldest_match)
        return get_latest_records(recent_df, version=version_col).filter(condition)

    def arriving(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a file stream with the declared schema, regardless of file age."""
        reader = self.spark.readStream.schema(SOURCE_TABLES[name].columns)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # Spark treats a plain path as a folder. A glob also matches a single-file table.
        path_glob = re.sub(".$", r"[\g<0>]", self._path(name))
        return reader.option("maxFileAge", "36500d").parquet(path_glob)

    def _arrived(self, df: DataFrame, name: str) -> DataFrame:
        join_keys = ["id", SOURCE_TABLES[name].version]
        arrivals = self.delivered(LATE_DELIVERIES_DIR).groupBy(
            f"{name.removesuffix('s')}_id", "_updated"
        )
        first_arrival_df = arrivals.agg(F.min("arrived_at")).toDF(
            *join_keys, "arrived_at"
        )
        late_df = first_arrival_df.filter(
            F.col("arrived_at") > utc_timestamp_lit(self.horizon)
        )
        return df.join(late_df, join_keys, "left_anti").select(df.columns)

    def _path(self, name: str) -> str:
        return (Location(self.spark, self.folder) / f"{name}{SUFFIX}").path
