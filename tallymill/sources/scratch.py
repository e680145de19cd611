"""Materialize intermediate results on shared storage, so they survive executor loss."""

import tempfile
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from tallymill.sources.location import Location


def get_shared_folder(spark: SparkSession) -> Location:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallymill-"))
        path = sc.getCheckpointDir()
    return Location(spark, path)


def scratch_folder(spark: SparkSession) -> AbstractContextManager[Location]:
    """Create a temporary folder on shared storage that is deleted when the ``with`` block exits."""
    return get_shared_folder(spark).temporary_child("scratch")


def materialize(df: DataFrame, folder: Location | None = None) -> DataFrame:
    """Write a DataFrame and read it back to truncate its lineage and snapshot its contents.

    If ``folder`` is omitted, the files stay in the shared folder until the application exits.
    """
    spark = df.sparkSession
    path = (
        (folder or get_shared_folder(spark).session_child("session"))
        .unique_child("rows")
        .path
    )
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
