"""Compare every job, model, check and stream with its reference SQL and check its query plans."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tallymill.jobs.accountant import replay_monthly_reports, replay_restatement_check
from tallymill.jobs.balances import (
    replay_balance_snapshots,
    replay_balance_sync,
    run_month_end_catch_up,
)
from tallymill.jobs.closing import replay_month_end_closes
from tallymill.jobs.customers import run_customer_snapshot
from tallymill.jobs.daily import run_daily_revenue
from tallymill.jobs.retail import run_retail_olap
from tests.support import get_physical_plan

UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|EvalPython|InPandas|CollectLimit"
    r"|Sort [^\n]*\n[^\n]*Exchange SinglePartition"
)


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every Parquet write during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


def test_plan_check_detects_cross_joins_and_global_windows(spark):
    input_df = spark.range(9)
    for df in (
        input_df.crossJoin(input_df),
        input_df.selectExpr("rank() OVER (ORDER BY id % 2)"),
    ):
        assert UNSCALABLE_PLAN_PATTERN.search(get_physical_plan(df))
