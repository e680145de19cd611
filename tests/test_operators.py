"""Tests for the generic operators, using hand-computed cases and brute-force references."""

import itertools
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tallymill.operators import components, constraints, history, joins, merge, ranking
from tallymill.operators.running import with_running_total
from tests.support import sort_rows, collect_sorted_rows

VERSIONS_SCHEMA = "id bigint, value string, _updated int"


def day(offset):
    return datetime(2024, 1, 1) + timedelta(days=offset)


def test_get_latest_records_keeps_entire_row_including_nulls(spark):
    versions_df = spark.createDataFrame(
        [(1, "old", 1), (1, None, 2), (1, None, 2)], VERSIONS_SCHEMA
    )
    assert collect_sorted_rows(ranking.get_latest_records(versions_df)) == [
        (1, None, 2)
    ]


@pytest.mark.parametrize("cluster", [None, "id div 2"])
def test_upsert_keeps_latest_row_and_prefers_batch_on_tie(spark, cluster):
    target_df = spark.createDataFrame(
        [(n, "stored", 5) for n in (1, 2, 3, 4)], VERSIONS_SCHEMA
    )
    batch = [
        (1, "late", 4),
        (2, "tie", 5),
        (3, "newer", 6),
        (3, None, 7),
        (5, "new", 1),
    ]
    merged_df = merge.upsert(
        target_df,
        spark.createDataFrame(batch * 2, VERSIONS_SCHEMA),
        cluster=cluster and F.expr(cluster),
    )
    assert collect_sorted_rows(merged_df, "id", "value") == [
        (1, "stored"),
        (2, "tie"),
        (3, None),
        (4, "stored"),
        (5, "new"),
    ]


def test_applying_change_feed_reproduces_new_snapshot(spark):
    schema = "a string, b string, value int"
    # The two composite keys containing "|" would collide if concatenated with that delimiter.
    old_rows = [(None, "x", None), ("p|", "q", 1), ("k", None, 2)]
    new_rows = [(None, "x", None), ("p", "|q", 1), ("k", None, None)]
    before_df, after_df = (
        spark.createDataFrame(rows, schema) for rows in (old_rows, new_rows)
    )
    feed_df = merge.build_change_feed(
        before_df, after_df, ["a", "b"], ["value"], deleted_at=day(9)
    )
    assert collect_sorted_rows(feed_df, "a", "change", merge.DELETED_AT) == [
        ("k", "updated", None),
        ("p", "inserted", None),
        ("p|", "deleted", day(9)),
    ]
    assert collect_sorted_rows(
        merge.apply_change_feed(before_df, feed_df, ["a", "b"])
    ) == sort_rows(new_rows)


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    ("kind", "keys"),
    [
        ("bigint", [None, -(2**63), -1, 0, 2**63 - 1]),
        ("string", [None, "", ".", "a", "a.", "a "]),
    ],
)
def test_lookup_join_matches_plain_join(spark, kind, keys, how):
    fact_df = spark.createDataFrame([(key,) for key in keys * 2], f"key {kind}")
    dim_df = spark.createDataFrame(
        list(zip(keys[:-1], range(9))), f"key {kind}, value int"
    )
    joined_df = joins.lookup_join(fact_df, dim_df, "key", how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        fact_df.join(dim_df, "key", how)
    )


def test_as_of_join_uses_latest_change_even_if_null(spark):
    periods = [("a", period) for period in range(1, 6)] + [(None, 3), ("b", 3)]
    changes = [("a", 2, "first"), ("a", 4, None), (None, 1, "nobody")]
    joined_df = joins.as_of_join(
        spark.createDataFrame(periods, "key string, period int"),
        spark.createDataFrame(changes, "key string, period int, owner string"),
        "key",
        "period",
    )
    assert [owner for _, _, owner in collect_sorted_rows(joined_df)] == [
        None,
        "first",
        "first",
        *[None] * 4,
    ]


def test_constraints_ignore_null_keys_and_count_duplicates(spark):
    child_df = spark.createDataFrame(
        [(key,) for key in (1, 1, 2, 9, 9, None, None)], "key bigint"
    )
    parent_df = spark.range(3).toDF("key")
    assert collect_sorted_rows(constraints.find_duplicate_keys(child_df, ["key"])) == [
        (1, 2),
        (9, 2),
    ]
    assert collect_sorted_rows(constraints.find_orphan_keys(child_df, parent_df)) == [
        (9, 2)
    ]
    assert collect_sorted_rows(
        constraints.count_orphans(child_df, {"key": parent_df})
    ) == [(7, 2)]


class TestHistory:
    @pytest.fixture
    def observed(self):
        """Generate 12 weeks of rows with per-key observation and change rates up to daily."""
        rng, rows = random.Random(3), []
        for observation_rate, change_rate in itertools.product(
            (0.1, 0.5, 1), (0, 0.05, 0.3, 1)
        ):
            value = None
            for offset in range(84):
                value = (
                    rng.choice([None, 1, 2]) if rng.random() < change_rate else value
                )
                if rng.random() < observation_rate:
                    rows.append(
                        (f"{observation_rate}/{change_rate}", value, day(offset))
                    )
        return rows

    @pytest.fixture
    def observations(self, spark, observed):
        return spark.createDataFrame(
            observed, "key string, value int, valid_from timestamp_ntz"
        )

    @staticmethod
    def versions(observed):
        result = []
        for _, key_rows in itertools.groupby(observed, lambda row: row[0]):
            change_rows = [
                next(run) for _, run in itertools.groupby(key_rows, lambda row: row[1])
            ]
            end_times = [row[2] for row in change_rows[1:]] + [None]
            result += [
                (*row, valid_to) for row, valid_to in zip(change_rows, end_times)
            ]
        return sort_rows(result)

    def test_each_change_creates_new_version(self, observed, observations):
        history_df = history.build_history(observations, "key", ["value"])
        assert collect_sorted_rows(history_df) == self.versions(observed)

    def test_overlapping_batches_match_full_history(self, observed, observations):
        initial_df = history.build_history(
            observations.filter("month(valid_from) < 3"), "key", ["value"]
        )
        batch_df = observations.filter("month(valid_from) > 1")
        extended_df = history.extend_history(initial_df, batch_df, "key", ["value"])
        assert collect_sorted_rows(extended_df) == self.versions(observed)

    def test_rewind_discards_later_observations(self, observed, observations):
        history_df = history.build_history(observations, "key", ["value"])
        earlier_rows = [row for row in observed if row[2] < day(40)]
        assert collect_sorted_rows(
            history.rewind_history(history_df, day(40))
        ) == self.versions(earlier_rows)


def test_running_total_carries_over_when_hot_key_spans_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng, totals, expected = random.Random(5), {}, []
    for position in range(2000):
        key = rng.choice([None, 1, 1, 1, 2, 3])
        value = rng.choice([None, -5, 1, 70])
        totals[key] = totals.get(key, 0) + (value or 0)
        expected.append((key, position, value, totals[key]))
    df = spark.createDataFrame(
        [row[:3] for row in expected], "key int, position int, value int"
    )
    result_df = with_running_total(df, "key", ["position"], "value", "total")
    assert collect_sorted_rows(result_df) == sort_rows(expected)
    assert (
        result_df.filter("key = 1").select(F.spark_partition_id()).distinct().count()
        > 1
    )


def test_connected_components_match_label_propagation_on_long_chain_and_random_edges(
    spark,
):
    rng = random.Random(7)
    ids = rng.sample(range(-100, 1000), 260)
    chain = [
        (node, f"e{n // 2}", f"t{(n + 1) // 2}") for n, node in enumerate(ids[:130])
    ]
    values = [None, "", *map(str, range(120))]
    rows = chain + [
        (node, rng.choice(values), rng.choice(values)) for node in ids[130:]
    ]

    labels = {node: node for node in ids}
    changed = True
    edges = [
        (a[0], b[0])
        for a, b in itertools.permutations(rows, 2)
        if (a[1] and a[1] == b[1]) or (a[2] and a[2] == b[2])
    ]
    while changed:
        changed = [(a, b) for a, b in edges if labels[a] > labels[b]]
        for a, b in changed:
            labels[a] = min(labels[a], labels[b])

    df = spark.createDataFrame(rows, "id bigint, email string, tenant string")
    edges_df = components.build_shared_value_edges(df, "id", ["email", "tenant"])
    expected = sorted((node, label) for node, label in labels.items() if node != label)
    assert (
        collect_sorted_rows(components.find_connected_components(edges_df)) == expected
    )


def test_shared_value_edge_count_is_linear(spark):
    df = spark.range(5000).withColumn("email", F.lit("shared@example.com"))
    assert components.build_shared_value_edges(df, "id", ["email"]).count() == 4999
