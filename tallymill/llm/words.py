"""Split a chunk of texts into 64-bit word hashes without creating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    mixed = values + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_ids = np.repeat(np.arange(len(lengths)), lengths)
    return run_ids, np.arange(len(run_ids)) - lengths_to_offsets(lengths)[run_ids]


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the per-text offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


@dataclass(frozen=True)
class Words:
    """Hash, byte length and three-byte prefix of each word, with per-text offsets in ``bounds``."""

    hashes: np.ndarray
    lengths: np.ndarray
    openings: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace and hash the words, preserving case."""
        data, offsets = get_utf8_buffers(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        )
        is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
        starts, ends = np.flatnonzero(np.diff(is_space, prepend=True)).reshape(-1, 2).T
        lengths = ends - starts

        padded = np.concatenate([data, np.zeros(16, np.uint8)])
        uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        low = uint64_view[starts] & BYTE_PREFIX_MASKS.take(lengths, mode="clip")
        high = uint64_view[starts + 8] & BYTE_PREFIX_MASKS.take(
            lengths - 8, mode="clip"
        )
        hashes = mix64(mix64(low) + high + lengths.view(np.uint64) * GOLDEN_GAMMA)
        long_word_idx = np.flatnonzero(lengths > 16)
        digests = (
            xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]]) for i in long_word_idx
        )
        hashes[long_word_idx] = np.fromiter(digests, np.uint64)
        return cls(
            hashes,
            lengths,
            low & BYTE_PREFIX_MASKS[3],
            np.searchsorted(starts, offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def profile(self, values: np.ndarray, num_bins: int) -> np.ndarray:
        """Return the square root of each text's normalized histogram of per-word ``values``."""
        num_texts = len(self.counts)
        bin_idx = np.repeat(np.arange(num_texts) * num_bins, self.counts) + (
            values % num_bins
        ).astype(np.int64)
        counts = np.bincount(bin_idx, minlength=num_texts * num_bins).reshape(
            num_texts, num_bins
        )
        return np.sqrt(counts / np.maximum(self.counts, 1)[:, None], dtype=np.float32)

    def shingles(self, width: int) -> "WeightedSets":
        """Return each text's distinct shingles of ``width`` words, weighted by occurrence count.

        A text with fewer words, including an empty text, yields a single shingle.
        """
        padded = np.insert(self.hashes, np.repeat(self.bounds[1:], width), 0)
        rolling_hashes = np.zeros(len(padded) - width + 1, np.uint64)
        for i in range(width):
            rolling_hashes *= GOLDEN_GAMMA
            rolling_hashes += padded[i : i + len(rolling_hashes)]
        sizes = np.maximum(self.counts - width + 1, 1)
        starts = self.bounds[:-1] + width * np.arange(len(sizes))
        sorted_hashes = np.concatenate(
            [
                np.sort(rolling_hashes[start : start + n])
                for start, n in zip(starts, sizes)
            ]
        )

        is_boundary = np.concatenate(
            [[True], sorted_hashes[1:] != sorted_hashes[:-1], [True]]
        )
        is_boundary[lengths_to_offsets(sizes)] = True
        run_offsets = np.flatnonzero(is_boundary)
        return WeightedSets(
            sorted_hashes[run_offsets[:-1]],
            np.diff(run_offsets),
            run_offsets.searchsorted(lengths_to_offsets(sizes)),
        )


@dataclass(frozen=True)
class WeightedSets:
    """Non-empty sets of hashed elements with positive weights; ``bounds`` holds per-set offsets."""

    elements: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @property
    def totals(self) -> np.ndarray:
        """The total weight of each set."""
        return np.add.reduceat(self.weights, self.bounds[:-1])
