"""Tests for word splitting, hashing, shingling and batch chunking."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm.tasks import ROW_BYTES, get_chunk_slices
from tallymill.llm.words import Words
from tests.llm.texts import shingles

FRAGMENTS = ["a", "b", "é", "\x00", "abcdefgh", " ", "\n", "\x0b", "\x1c", " "]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join), min_size=1
)
hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


@hypothesis_settings
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = Words.of(pa.array(["sliced off", *texts])[1:])
    expected = [word for text in texts for word in text.encode().split()]
    assert words.counts.tolist() == [len(text.encode().split()) for text in texts]
    assert words.lengths.tolist() == list(map(len, expected))
    assert (
        len(set(zip(expected, words.hashes)))
        == len(set(expected))
        == len(set(words.hashes))
    )


@hypothesis_settings
@given(TEXTS, st.sampled_from([1, 2, 5]))
def test_shingles_are_weighted_by_their_counts(texts, width):
    sets = Words.of(pa.array(texts)).shingles(width)
    weights = [
        sorted(text_weights)
        for text_weights in np.split(sets.weights, sets.bounds[1:-1])
    ]
    assert weights == [sorted(shingles(text, width).values()) for text in texts]


@hypothesis_settings
@given(st.lists(st.integers(0, 9000)))
def test_chunks_contain_each_text_once_and_have_bounded_size(sizes):
    chunks = [
        sizes[span]
        for span in get_chunk_slices(
            pa.array(["x" * n for n in sizes], pa.string()), 8000
        )
    ]
    assert [size for chunk in chunks for size in chunk] == sizes
    assert all(sum(size + ROW_BYTES for size in chunk[:-1]) <= 8000 for chunk in chunks)
