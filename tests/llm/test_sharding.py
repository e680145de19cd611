"""Tests for weighted hash tree sharding: row distribution, rebalancing, slots and output files."""

import re
import zlib
from collections import Counter
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallymill.llm import sharding
from tallymill.llm.queries import query_shard_manifest
from tallymill.llm.sharding import (
    Shard,
    assign_shards,
    count_shard_moves,
    build_uniform_tree,
    shard_for_key,
)
from tests.llm.texts import EDGE_CASE_ROWS
from tests.support import get_physical_plan, collect_sorted_rows

ROW_COUNT = 72_000


@pytest.fixture
def ids(spark):
    return spark.range(ROW_COUNT).toDF("doc_id")


def assert_contiguous_slots(sharded_df):
    assignments = collect_sorted_rows(sharded_df, "shard", "slot")
    sizes = Counter(shard for shard, _ in assignments)
    assert assignments == [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]


def test_shard_sizes_are_proportional_to_weights(ids):
    tree = [replace(shard, weight=shard.number) for shard in build_uniform_tree(9)]
    sizes = dict(ids.groupBy(shard_for_key(F.col("doc_id"), tree)).count().collect())
    assert sizes == pytest.approx(
        {n: ROW_COUNT * n / 36 for n in range(1, 9)}, rel=0.07
    )


def test_adding_shard_in_new_region_moves_rows_only_to_that_shard(ids):
    moves = collect_sorted_rows(
        count_shard_moves(ids, build_uniform_tree(8), build_uniform_tree(9))
    )
    assert moves == [(n, 8, pytest.approx(ROW_COUNT / 72, rel=0.12)) for n in range(8)]


def test_reweighting_within_rack_moves_rows_only_within_that_rack(ids):
    first, second, *rest = build_uniform_tree(8)
    reweighted_tree = [*rest, replace(first, weight=1.5), replace(second, weight=0.5)]
    moves = collect_sorted_rows(
        count_shard_moves(ids, build_uniform_tree(8), reweighted_tree)
    )
    assert moves == [(1, 0, pytest.approx(ROW_COUNT / 16, rel=0.06))]


def test_increasing_shard_weight_moves_rows_only_into_enclosing_subtrees(ids):
    first, *rest = build_uniform_tree(8)
    moves = count_shard_moves(
        ids, build_uniform_tree(8), [replace(first, weight=2), *rest]
    )
    enclosing_subtrees = [{0}, {0, 1}, {0, 1, 2, 3}]
    for from_shard, to_shard in collect_sorted_rows(moves, "from_shard", "to_shard"):
        assert any(
            to_shard in subtree and from_shard not in subtree
            for subtree in enclosing_subtrees
        )


def test_slots_are_contiguous_and_independent_of_partitioning(ids):
    sharded_df = assign_shards(ids, build_uniform_tree(8))
    assert_contiguous_slots(sharded_df)
    assert collect_sorted_rows(sharded_df) == collect_sorted_rows(
        assign_shards(ids.repartition(5), build_uniform_tree(8))
    )


def test_written_shards_contain_all_documents_in_slot_order(odd_docs, tmp_path):
    docs = odd_docs.select("doc_id", "text")
    sharding.write_shards(
        docs, build_uniform_tree(2), str(tmp_path / "out"), rows_per_file=4
    )
    written_rows = []
    for shard_dir in tmp_path.glob("out/shard=*"):
        files = sorted(shard_dir.glob("part=*/*.parquet"))
        rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert [row["slot"] for row in rows] == list(range(len(rows)))
        written_rows += [(row["doc_id"], row["text"]) for row in rows]
    assert Counter(written_rows) == Counter(row[:2] for row in EDGE_CASE_ROWS)


def test_manifest_covers_all_documents_without_python_udfs(spark, sample):
    manifest = query_shard_manifest(spark, sample.folder)
    texts = sorted(
        (row["doc_id"], row["text"].encode()) for row in sample.rows("documents")
    )
    assert collect_sorted_rows(manifest, "doc_id", "size", "text_crc32") == [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts
    ]
    assert set(
        collect_sorted_rows(manifest.where("grown_shard <> shard"), "grown_shard")
    ) == {(8,)}
    assert not re.search(
        "Python|Pandas|Arrow|SinglePartition", get_physical_plan(manifest)
    )


def test_assigns_all_edge_case_rows_and_colocates_duplicate_ids(odd_docs, no_docs):
    sharded_df = assign_shards(odd_docs, build_uniform_tree(3))
    assert_contiguous_slots(sharded_df)
    assert collect_sorted_rows(sharded_df.drop("shard", "slot")) == collect_sorted_rows(
        odd_docs.drop("shard", "slot")
    )
    assert len(set(collect_sorted_rows(sharded_df, "doc_id", "shard"))) == len(
        {row[0] for row in EDGE_CASE_ROWS}
    )
    assert assign_shards(no_docs, build_uniform_tree(3)).count() == 0


@pytest.mark.parametrize(
    "tree",
    [[], [Shard("a", "b", 0, 0)], [Shard("a", "b", 0, -1)], [Shard("a", "b", 0)] * 2],
)
def test_rejects_invalid_tree(no_docs, tree):
    with pytest.raises(ValueError):
        assign_shards(no_docs, tree)
