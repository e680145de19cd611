"""Tests for warehouse tables and scratch folders."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tallymill.sources.scratch import materialize, scratch_folder, get_shared_folder
from tests.support import (
    StoppedByTest,
    read_rows_in_file_order,
    collect_sorted_rows,
    stopping_after,
)


def test_replacing_table_from_itself_preserves_reader_snapshot(spark, warehouse):
    original_df = warehouse.table("numbers").replace(spark.range(2))
    warehouse.table("numbers").replace(original_df.selectExpr("id + 10 AS id"))
    assert collect_sorted_rows(warehouse.read("numbers")) == [(10,), (11,)]
    assert collect_sorted_rows(original_df) == [(0,), (1,)]


def test_crash_before_commit_leaves_data_and_metadata_unchanged(spark, warehouse):
    warehouse.table("numbers").replace(spark.range(2), notes={"bookmark": 1})
    with stopping_after(0), pytest.raises(StoppedByTest):
        warehouse.table("numbers").replace(spark.range(5), notes={"bookmark": 4})
    table = warehouse.table("numbers")
    assert (table.read().count(), table.notes) == (2, {"bookmark": 1})


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.table("numbers").replace(spark.range(2))
    failing_df = spark.range(100).filter(F.assert_true(F.col("id") < 99).isNull())
    with pytest.raises(SparkRuntimeException):
        warehouse.table("numbers").replace(failing_df)
    assert warehouse.read("numbers").count() == 2


def test_stale_writer_fails_with_commit_conflict(spark, warehouse):
    stale_writer = warehouse.table("numbers")
    concurrent_writer = warehouse.table("numbers")
    concurrent_writer.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        stale_writer.replace(spark.range(9))
    assert warehouse.read("numbers").count() == 1


def test_replace_partitions_does_not_rewrite_other_partitions(spark, warehouse):
    table = warehouse.table("numbers", partition_by="id div 10")
    table.replace(spark.range(30))
    original_files = table.read(["0"]).inputFiles()
    table.replace_partitions(["1", "2"], spark.range(15, 45, 20))
    assert table.partitions == ["0", "1", "3"]
    assert table.read(["0"]).inputFiles() == original_files
    assert collect_sorted_rows(table.read(["1", "2", "3"])) == [(15,), (35,)]


def test_replace_partitions_rejects_rows_for_other_existing_partitions(
    spark, warehouse
):
    table = warehouse.table("numbers", partition_by="id div 10")
    table.replace(spark.range(20))
    with pytest.raises(ValueError, match="aren't being replaced"):
        table.replace_partitions(["1"], spark.range(5, 15))
    assert table.read().count() == 20


def test_empty_table_preserves_schema_and_missing_table_raises(spark, warehouse):
    stored_df = warehouse.table("nothing", partition_by="id").replace(spark.range(0))
    assert (stored_df.dtypes, stored_df.count()) == ([("id", "bigint")], 0)
    with pytest.raises(FileNotFoundError):
        warehouse.read("never_written")


def test_sorted_write_distributes_hot_key_across_files(spark, warehouse, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(4000).selectExpr(
        "id", "if(id % 2 = 0, 50, nullif(id % 101, 7)) AS key"
    )
    stored_df = warehouse.table("ordered").replace(df, order_by=["key"])
    assert read_rows_in_file_order(stored_df, "key") == collect_sorted_rows(df, "key")
    assert (
        stored_df.filter("key = 50").select(F.input_file_name()).distinct().count() > 2
    )


def test_superseded_folders_are_listed_but_not_removed(spark, warehouse):
    table = warehouse.table("numbers")
    old_file = table.replace(spark.range(1)).inputFiles()[0]
    table.replace(spark.range(2))
    table.append(spark.range(3))
    (superseded,) = table.superseded_folders()
    assert superseded in old_file and Path(superseded).exists()


def test_scratch_folder_uses_checkpoint_dir_and_is_removed_on_exit(spark):
    with scratch_folder(spark) as scratch:
        assert scratch.path.startswith(spark.conf.get("spark.checkpoint.dir"))
        assert materialize(spark.range(3), scratch).count() == 3
    assert not scratch.exists() and get_shared_folder(spark).exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    mock_spark = Mock(sparkContext=Mock(master=master))
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
