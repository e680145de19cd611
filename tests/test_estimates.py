"""Tests comparing sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right

from tallymill.plans.accounting.charge_sizes import (
    QUANTILES,
    query_approx_charge_quantiles,
)
from tallymill.plans.sales.reach import (
    approx_active_accounts,
    query_approx_active_accounts,
)
from tests.support import sort_rows, collect_sorted_rows


def assert_close_account_counts(spark, dataset):
    estimated = collect_sorted_rows(query_approx_active_accounts(spark, dataset.folder))
    exact = dataset.expected("exact_active_accounts").to_pylist()
    for actual, expected in zip(
        estimated, sort_rows(row.values() for row in exact), strict=True
    ):
        assert actual[:-1] == expected[:-1]
        assert abs(actual[-1] - expected[-1]) <= max(2, 0.05 * expected[-1])


def assert_close_quantiles(spark, dataset):
    estimated = sorted(query_approx_charge_quantiles(spark, dataset.folder).collect())
    exact = sort_rows(
        row.values() for row in dataset.expected("sorted_charges").to_pylist()
    )
    for row, (month, bucket, amounts) in zip(estimated, exact, strict=True):
        count = len(amounts)
        assert (row.month, row.bucket, row.charge_count) == (month, bucket, count)
        assert row.p50 <= row.p90 <= row.p99
        for name, quantile in QUANTILES.items():
            min_rank = bisect_left(amounts, row[name]) + 1
            max_rank = bisect_right(amounts, row[name])
            tolerance = 0.005 * count + 1
            assert min_rank <= max_rank, "the estimate is no amount that was charged"
            assert min_rank - tolerance <= quantile * count <= max_rank + tolerance


def test_estimates_distinct_accounts_per_grouping_level_at_high_cardinality(spark):
    bills_df = spark.range(600_000).selectExpr(
        "id div 3 AS account_id",
        "string(id % 3) AS service_name",
        "'01-01-2024' AS billing_cycle",
        "'usage' AS bill_type",
        "'closed' AS status",
    )
    estimates = collect_sorted_rows(approx_active_accounts(bills_df), "active_accounts")
    assert len(estimates) == 8 and all(
        190_000 <= count <= 210_000 for (count,) in estimates
    )
