"""Tests for large-table optimizations: scan pruning, shuffle reduction and skew handling."""

import re

import pytest
from pyspark.sql import functions as F

from tallymill.operators.history import build_history
from tallymill.operators.joins import lookup_join
from tallymill.operators.ranking import get_latest_records
from tallymill.plans.accounting import adjustments, dimensions
from tallymill.plans.quality.omissions import recon_dropped_payment_requests
from tallymill.plans.retail import rollups
from tallymill.plans.sales.payment_requests import fact_payment_requests
from tallymill.plans.sales.revenue import derive_report_revenue
from tests.support import at, get_physical_plan, collect_sorted_rows

ROW_COUNT = 120_000


@pytest.fixture
def like_a_cluster(configure):
    """Disable auto-broadcast joins and lower AQE thresholds so 40,000 rows count as skewed."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.shuffle.partitions", "64")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "32k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k")
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "3")


def ids(spark):
    """Return ids starting at 1, without the partitioning Spark could reuse from a plain range."""
    return spark.range(ROW_COUNT).selectExpr("id + 1 AS id")


def hot(key, hot_value=1):
    """Return a skewed key column: `hot_value` for a third of the rows and `key` for the rest."""
    return F.when(F.col("id") % 3 == 0, F.lit(hot_value)).otherwise(key)


def filled(df, template_df):
    """Add any columns of `template_df` that are missing from `df`, filled with nulls."""
    return template_df.limit(0).unionByName(df, allowMissingColumns=True)


def count_skew_joins(df):
    """Execute the query and count the joins in which AQE split skewed partitions."""
    checksum_df = df.agg(F.bit_xor(F.xxhash64(*df.columns)))
    checksum_df.collect()
    return get_physical_plan(checksum_df).count("skew=true")


def test_scan_prunes_columns_and_pushes_down_version_filter(sample):
    payments_df = sample.catalog.through(at("2024-01-01")).current("payments")
    plan = get_physical_plan(dimensions.dim_payments(payments_df), "formatted")
    assert "struct<id:bigint,method:string,notes:string,_updated:timestamp_ntz>" in plan
    assert "LessThanOrEqual(_updated,2024-01-01T00:00)" in plan


def count_table_scans(df, column):
    """Execute the query and count the file scans in its final plan that read `column`."""
    df.collect()
    lines = get_physical_plan(df).partition("Initial Plan")[0].splitlines()
    return sum("FileScan" in line and f"{column}#" in line for line in lines)


def test_revenue_report_scans_invoices_once(sample):
    assert count_table_scans(derive_report_revenue(sample.catalog), "is_trial") == 1


def test_dropped_requests_avoid_join_explosion_on_shared_tenant(spark, empty):
    shared_df = ids(spark).withColumns(
        {"tenant_id": F.lit("shared"), "email": F.lit("listed")}
    )
    requests_df = filled(shared_df, empty.catalog.delivered("payment_requests"))
    whitelist_df = filled(
        shared_df.limit(1), empty.catalog.delivered("whitelist_users")
    )
    dropped_df = recon_dropped_payment_requests(requests_df, shared_df, whitelist_df)
    assert collect_sorted_rows(dropped_df.groupBy("reason").count()) == [
        ("whitelisted", ROW_COUNT)
    ]


def test_records_are_partially_deduplicated_before_shuffle(sample):
    plan = get_physical_plan(sample.catalog.current("invoices"))
    assert re.search(
        r"Exchange hashpartitioning[^\n]*\n[^\n]*WindowGroupLimit[^\n]*Partial", plan
    )


def test_lookup_join_enables_skew_join_where_plain_join_does_not(spark, like_a_cluster):
    fact_df = ids(spark).withColumn("key", hot(F.col("id")))
    dim_df = get_latest_records(
        ids(spark).selectExpr("id AS key", "id AS _updated"), ["key"]
    )
    assert count_skew_joins(lookup_join(fact_df, dim_df, "key")) == 1
    assert count_skew_joins(fact_df.join(dim_df, "key")) == 0


def test_charges_use_skew_joins_for_hot_account_and_null_invoice(
    spark, empty, like_a_cluster
):
    def make_table(name, **columns):
        df = ids(spark).withColumns(
            {column: F.lit(value) for column, value in columns.items()}
        )
        return get_latest_records(filled(df, empty.catalog.delivered(name)))

    join_keys = {"account_id": hot(F.col("id")), "invoice_id": hot(F.col("id"), None)}
    charges_df = make_table("balance_adjustments", type="decrease", **join_keys)
    report_df = adjustments.report_decrease_balance_adjustments(
        adjustments.fact_balance_adjustments(charges_df),
        make_table("accounts", is_test=False),
        make_table("invoices"),
    )
    assert count_skew_joins(report_df) == 2


def test_history_distributes_hot_key_across_partitions(spark, like_a_cluster):
    observations_df = ids(spark).select(
        hot(F.col("id")).alias("key"),
        F.col("id").alias("value"),
        F.expr("timestampadd(MINUTE, id * 9, timestamp_ntz'2022-07-01')").alias(
            "valid_from"
        ),
    )
    history_df = build_history(observations_df, "key", ["value"])
    sizes = collect_sorted_rows(
        history_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert sum(size for (size,) in sizes) == ROW_COUNT and max(sizes) < (
        ROW_COUNT / 20,
    )
    assert not re.search(
        r"hashpartitioning\(key#\w+, \d+\)", get_physical_plan(history_df)
    )


def test_payment_requests_use_skew_join_for_hot_tenant(spark, empty, like_a_cluster):
    tenant_id = F.col("id").cast("string")
    requests_df = ids(spark).withColumns(
        {"tenant_id": hot(tenant_id, "1"), "topup": F.hash("id")}
    )
    accounts_df = ids(spark).withColumns({"tenant_id": tenant_id, "email": tenant_id})
    fact_df = fact_payment_requests(
        filled(requests_df, empty.catalog.delivered("payment_requests")),
        accounts_df,
        empty.catalog.delivered("whitelist_users"),
    )
    assert count_skew_joins(fact_df) == 1


def test_cube_aggregates_before_expand_and_scales_partitions_with_row_count(
    spark, configure
):
    configure("spark.tallymill.rowsPerPartition", "10")
    num_partitions = spark.sparkContext.defaultParallelism + 5
    sales_df = spark.range(10 * num_partitions - 1).selectExpr(
        "int(202301 + id % 2 * 100) AS time_id",
        "id % 7 div 7 AS city_id",
        "id % 7 AS customer_id",
        "id % 3 AS product_id",
        "1d AS units_sold",
        "2d AS total_amount_sold",
    )
    products_df = spark.range(2).selectExpr("id AS product_id", "string(id) AS size")
    cube_df = rollups.retail_sales_cube(sales_df, products_df)
    assert collect_sorted_rows(cube_df, "customers") == [(7,)] * 24
    assert collect_sorted_rows(cube_df.filter("level = 7"), "units_sold") == [
        (10 * num_partitions - 1,)
    ]
    downstream, expand, upstream = get_physical_plan(cube_df).rpartition("Expand")
    assert expand and "customer_id" not in downstream
    assert (
        re.findall(r"hashpartitioning\(customer_id.*, (\d+)\)", upstream)
        == [str(num_partitions)] * 2
    )
