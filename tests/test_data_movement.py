"""Tests that warehouse tables are built and exported without unnecessary shuffles."""

from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tallymill.jobs.models import MODEL_LAYERS
from tallymill.jobs.v4_sync import sync_v4_invoices
from tallymill.plans.sales.accounts import dim_first_cycle, dim_sale_account
from tallymill.plans.sales.customers import derive_dim_customer
from tallymill.plans.sales.usage import derive_fact_usages
from tallymill.sources.loading import upsert_into
from tallymill.sources.location import Location
from tallymill.sources.text_files import read_csv, write_csv
from tallymill.sources.warehouse import Warehouse
from tests.support import at, get_physical_plan, collect_sorted_rows


@pytest.fixture
def written_plans(configure):
    """Capture the physical plan of every Parquet write, suppressing automatic broadcast joins."""
    configure("spark.sql.autoBroadcastJoinThreshold", "1")
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", record_and_write):
        yield plans


def rebuild(warehouse, model_name, *input_dfs):
    (model,) = (
        model for layer in MODEL_LAYERS for model in layer if model.name == model_name
    )
    for table_name, df in zip(model.inputs, input_dfs, strict=True):
        warehouse.table(table_name).replace(df)
    model.rebuild(warehouse)
    return warehouse.read(model_name)


@pytest.mark.parametrize(
    "record, is_gathered", [("id", False), ("id * 7 % 3000", True)]
)
def test_initial_load_shuffles_single_version_rows_only_if_unclustered(
    spark, warehouse, written_plans, record, is_gathered
):
    revisions = [(5, 2), (5, 2), (2900, 0), (None, 1), (None, 3)]
    batch_df = spark.range(3000, numPartitions=8).selectExpr(
        f"{record} AS id", "1 AS _updated"
    )
    batch_df = batch_df.union(
        spark.createDataFrame(revisions, "id bigint, _updated int")
    )
    upsert_into(warehouse.table("records"), batch_df, [])
    expected = [(record_id, 2 if record_id == 5 else 1) for record_id in range(3000)]
    assert collect_sorted_rows(warehouse.read("records")) == [*expected, (None, 3)]
    plan_above_union, union, _ = written_plans[-1].partition("Union")
    assert union and plan_above_union.count("Exchange") == is_gathered


def test_export_partitioned_by_month_does_not_shuffle(spark, tmp_path):
    num_files = 2 * spark.sparkContext.defaultParallelism + 1
    df = spark.range(4 * num_files, numPartitions=num_files).selectExpr(
        "id", "string(id % 2) AS month"
    )
    table = Warehouse(spark, str(tmp_path / "our books")).table("report")
    table.replace(df)
    export_dir = Location(spark, str(tmp_path / "export"))
    write_csv(table.read_by_file(), export_dir, split_by="month")
    assert collect_sorted_rows(read_csv(export_dir, df.schema)) == collect_sorted_rows(
        df
    )
    assert len(list(tmp_path.glob("export/for=0/*.csv"))) == num_files
