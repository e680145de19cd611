"""Tests for DartMinHash signatures, and near-duplicate clustering against an all-pairs reference."""

import itertools
import random

import numpy as np
import pytest

from tallymill.llm import bucket_links
from tallymill.llm.bucket_links import link_buckets
from tallymill.llm.dart_minhash import compute_signatures
from tallymill.llm.near_dedup import NearDuplicateFinder
from tallymill.llm.words import WeightedSets, lengths_to_offsets, mix64
from tallymill.sources.scratch import scratch_folder
from tests.llm.texts import EDGE_CASE_ROWS, edited, make_documents_df, prose, shingles
from tests.support import collect_sorted_rows


def make_weighted_sets(*sets):
    elements = mix64(
        np.array(
            [element for weighted_set in sets for element in weighted_set], np.uint64
        )
    )
    weights = np.array(
        [weight for weighted_set in sets for weight in weighted_set.values()]
    )
    return WeightedSets(elements, weights, lengths_to_offsets([*map(len, sets)]))


def weighted_jaccard(left, right):
    intersection = sum(
        min(left[element], right[element]) for element in left.keys() & right.keys()
    )
    return intersection / (sum(left.values()) + sum(right.values()) - intersection)


def find_connected_components(num_nodes, has_edge):
    """Return each node's connected component as a set of node IDs."""
    components = [{node} for node in range(num_nodes)]
    for left, right in itertools.combinations(range(num_nodes), 2):
        if components[left] is not components[right] and has_edge(left, right):
            union = components[left] | components[right]
            for node in union:
                components[node] = union
    return components


@pytest.mark.parametrize(
    ("left", "right"),
    [
        (dict.fromkeys(range(900), 1), dict.fromkeys(range(100, 1000), 1)),
        ({1: 1}, {1: 2}),
        ({1: 0.3, 2: 1.7, 3: 2.5}, {1: 0.9, 2: 1.2, 4: 0.1}),
        ({1: 10**6, 2: 3}, {1: 7 * 10**5, 2: 50_000}),
        (dict.fromkeys(range(90_000), 1), dict.fromkeys(range(60_000), 2)),
        ({1: 5}, {2: 5}),
    ],
)
def test_signature_positions_match_independently_at_weighted_jaccard_rate(left, right):
    matches = np.equal(*compute_signatures(make_weighted_sets(left, right), 4096))
    assert matches.mean() == pytest.approx(weighted_jaccard(left, right), abs=0.025)
    assert matches.reshape(-1, 2).all(axis=1).mean() == pytest.approx(
        matches.mean() ** 2, abs=0.025
    )


def test_signatures_are_finite_and_independent_of_batching():
    sets = [{n: 1 + n % 3 for n in range(size, 2 * size)} for size in range(1, 60)]
    batched = compute_signatures(make_weighted_sets(*sets), 64)
    assert np.isfinite(batched).all()
    assert batched.tolist() == [
        compute_signatures(make_weighted_sets(weighted_set), 64)[0].tolist()
        for weighted_set in sets
    ]


@pytest.mark.parametrize("tile_load", [6_000, 500_000])
def test_clusters_match_all_pairs_reference(spark, tile_load):
    original = prose("original", 200)
    passage = prose("passage", 150)
    edit_chain = itertools.accumulate(
        range(8), lambda text, n: edited(text, n, 2), initial=prose("chain")
    )
    texts = [
        *map(prose, range(30)),
        *[original] * 20,
        original.upper(),
        *(edited(original, f"copy{n}", n % 7) for n in range(90)),
        *(passage + prose(f"tail {n}", 15 + n) for n in range(50)),
        *edit_chain,
        *("ever the same few words " * repeats for repeats in (40, 45, 90)),
        *(" ".join(map(str, range(num_words))) for num_words in (51, 44, 54, 35)),
    ]
    sets = [*map(shingles, texts)]
    expected = find_connected_components(
        len(texts), lambda a, b: weighted_jaccard(sets[a], sets[b]) >= 0.8
    )
    clusters_df = NearDuplicateFinder(tile_load=tile_load).find(
        make_documents_df(spark, texts)
    )
    assert collect_sorted_rows(clusters_df) == [
        (n, max(component), len(component), n == max(component))
        for n, component in enumerate(expected)
    ]


def test_splitting_bucket_into_tiles_preserves_connectivity(spark):
    rng = random.Random(4)
    sets = [dict.fromkeys(rng.sample(range(17), 9), 1) for _ in range(150)]
    sets += [dict.fromkeys([*range(9), 100 + n], 1) for n in range(40)]
    rows = [
        (n * 7919 - 500_000, list(weighted_set)) for n, weighted_set in enumerate(sets)
    ]
    sets_df = spark.createDataFrame(rows, "node long, elements array<long>")
    members_df = sets_df.selectExpr("1L AS bucket", "node", "size(elements) AS size")
    expected = find_connected_components(
        len(sets), lambda a, b: weighted_jaccard(sets[a], sets[b]) >= 0.8
    )
    with scratch_folder(spark) as scratch:
        roots = collect_sorted_rows(
            link_buckets(members_df, sets_df, 0.8, 8_000, scratch)
        )
    assert roots == [
        (rows[n][0], rows[min(component)][0])
        for n, component in enumerate(expected)
        if n > min(component)
    ]
    assert len({parent for _, parent in roots}) > 10


def test_large_cluster_and_shared_template_scale_linearly(spark, monkeypatch):
    original = prose("original", 200)
    template = prose("template", 140)
    texts = [original, *(edited(original, n, 3) for n in range(1500))]
    texts += [
        template + " ".join(f"{n}-{word}" for word in range(22)) for n in range(1500)
    ]
    original_compare = bucket_links._compare
    tile_row_counts = []

    def count_and_compare(tiles, *args):
        tile_row_counts.append(tiles.count())
        return original_compare(tiles, *args)

    monkeypatch.setattr(bucket_links, "_compare", count_and_compare)
    clusters_df = NearDuplicateFinder(tile_load=20_000).find(
        make_documents_df(spark, texts)
    )
    assert collect_sorted_rows(clusters_df.groupBy("class_size").count()) == [
        (1, 1500),
        (1501, 1501),
    ]
    assert sum(tile_row_counts) < 2 * len(texts)


def test_deduplicates_edge_case_rows_to_one_per_cluster(odd_docs):
    clusters_df = NearDuplicateFinder().find(odd_docs)
    assert clusters_df.count() == len(EDGE_CASE_ROWS)
    assert collect_sorted_rows(clusters_df.filter("class_size > 1")) == [
        (0, 2, 3, False),
        (1, 2, 3, False),
        (2, 2, 3, True),
        (8, 9, 3, False),
        (9, 9, 3, True),
        (10, 10, 2, False),
        (10, 10, 2, True),
        (None, 9, 3, False),
    ]
    deduped_df = NearDuplicateFinder().drop(odd_docs)
    assert collect_sorted_rows(deduped_df, "doc_id") == collect_sorted_rows(
        clusters_df.filter("kept"), "doc_id"
    )
    assert deduped_df.columns == odd_docs.columns and set(
        collect_sorted_rows(deduped_df)
    ) <= set(collect_sorted_rows(odd_docs))


def test_empty_input_returns_no_rows(no_docs):
    assert NearDuplicateFinder().drop(no_docs).count() == 0
