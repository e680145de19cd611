"""Round-trip tests for tokenization, splitting and sequence packing against the tokenizer."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallymill.llm.evolution import Island
from tallymill.llm.packing import SequencePacker, assemble_sequences
from tallymill.llm.pieces import Encoder, tokenize_into_pieces, resolve_tokenizer_path
from tallymill.llm.queries import (
    END_ID,
    TOKENIZER,
    build_packing_plan,
    query_packing_plan,
)
from tests.llm.texts import EDGE_CASE_ROWS
from tests.support import collect_sorted_rows

FRAGMENTS = [*"aB1.,'sé×漢😀 \n\t\x00\x1c\x85  ", " ", " ", "'ll", "<|endoftext|>"]


def make_triplet_lengths(count):
    """Generate lengths in triplets that sum to exactly 1,000, a hard case for best-fit packing."""
    rng = np.random.default_rng(0)
    first = rng.integers(380, 490, count)
    second = rng.integers(250, (1000 - first) // 2)
    return np.sort(np.concatenate([first, second, 1000 - first - second]))[::-1]


def best_fit_decreasing(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    return sorted(loads)


@pytest.mark.parametrize("name", [TOKENIZER, "word_bpe_49k.json"])
def test_encoder_ids_match_tokenizer(name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    encoder = Encoder(tokenizer.to_str())
    assert encoder.by_words == (name == TOKENIZER)

    @settings(deadline=None, database=None, derandomize=True, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1
        )
    )
    def assert_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected

    assert_ids_match()


def test_crossover_produces_valid_packings_that_inherit_a_donor_bin():
    island = Island(make_triplet_lengths(30), 1000, np.random.default_rng(1))
    receiver, *donors = island.founders(5)
    assert sorted(np.bincount(receiver, island.lengths)) == best_fit_decreasing(
        island.lengths, 1000
    )

    def get_bins(genome):
        return {tuple(np.flatnonzero(genome == bin_id)) for bin_id in genome}

    for donor in donors * 10:
        receiver = island.crossover(receiver, donor)
        loads = np.bincount(receiver, island.lengths)
        assert (
            0 < loads.min()
            and loads.max() <= 1000
            and get_bins(receiver) & get_bins(donor)
        )


def test_genetic_algorithm_is_deterministic_and_outperforms_best_fit_decreasing(spark):
    lengths = make_triplet_lengths(40).tolist()
    pieces = spark.createDataFrame(list(zip(lengths)), "length long")
    first, second = (
        collect_sorted_rows(SequencePacker(1000, generations=200).pack(pieces))
        for _ in range(2)
    )
    assert first == second
    assert len({row[1] for row in first}) <= len(best_fit_decreasing(lengths, 1000)) - 3


def test_edge_case_rows_round_trip_through_packed_sequences(odd_docs):
    path = resolve_tokenizer_path(TOKENIZER)
    packed = SequencePacker(256, pool_size=6).pack(
        tokenize_into_pieces(odd_docs, path, 256, END_ID)
    )
    assembled = assemble_sequences(packed).collect()
    sequences = {row.sequence_id: np.frombuffer(row.ids, "<u4") for row in assembled}
    actual = Counter(
        (
            row.doc_id,
            row.piece,
            row.start,
            *sequences[row.sequence_id][row.offset :][: row.length],
        )
        for row in packed.collect()
    )

    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text, *_ in EDGE_CASE_ROWS:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID]
        offsets = [0, *range(len(ids) % 256 or 256, len(ids) + 1, 256)]
        pieces = enumerate(zip(offsets, offsets[1:]))
        expected.update(
            (doc_id, piece, start, *ids[start:stop]) for piece, (start, stop) in pieces
        )
    assert actual == expected
    assert max(map(len, sequences.values())) == 256


def test_padding_overhead_is_below_two_percent(spark, sample):
    plan = query_packing_plan(spark, sample.folder)
    num_sequences, num_tokens = plan.agg(
        F.count_distinct("sequence_id"), F.sum("length")
    ).first()
    assert num_tokens <= 1024 * num_sequences < 1.02 * num_tokens


def test_rows_with_invalid_lengths_get_null_offsets(spark, no_docs):
    rows = [(length, "own", "own") for length in (None, 0, 4, 6, 10, 11)]
    pieces = spark.createDataFrame(rows, "length int, row_id string, Offset string")
    assert collect_sorted_rows(
        SequencePacker(10).pack(pieces), "length", "row_id", "offset"
    ) == [
        (length, "own", offset)
        for length, offset in [
            (0, None),
            (4, 6),
            (6, 0),
            (10, 0),
            (11, None),
            (None, None),
        ]
    ]
    assert build_packing_plan(no_docs).count() == 0
