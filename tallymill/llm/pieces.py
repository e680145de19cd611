"""Tokenize documents and split them into pieces that fit in a training sequence."""

import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from tallymill.llm.columns import valid_utf8_text
from tallymill.llm.tasks import as_lists, iter_chunks, map_batches
from tallymill.llm.words import lengths_to_offsets, expand_runs, get_utf8_buffers

CHUNK_BYTES = 16 << 20
WORDS_PER_CALL = 512
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, max_length: int, eos_id: int
) -> DataFrame:
    """Return one row per piece: doc_id, piece, start, length and little-endian 32-bit ``ids``.

    ``eos_id`` is appended to every document, so an empty text yields one token. Only documents
    longer than ``max_length`` are split: the first piece holds the remainder and the rest are full.
    ``tokenizer_path`` is a ``tokenizers`` JSON file that only needs to be readable on the driver.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, CHUNK_BYTES):
            ids, offsets = _get_encoder(definition.value).encode(chunk["text"])
            ids = np.insert(ids, offsets[1:], eos_id)
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // max_length)
            doc_idx, piece_idx = expand_runs(piece_counts)
            stop = (
                doc_lengths[doc_idx]
                - (piece_counts[doc_idx] - 1 - piece_idx) * max_length
            )
            start = np.maximum(stop - max_length, 0)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": start,
                    "length": stop - start,
                    "ids": _array_from_offsets(
                        ids, 4 * lengths_to_offsets(stop - start), pa.binary()
                    ),
                }
            )

    texts = docs.select(F.col("doc_id").cast("long"), valid_utf8_text().alias("text"))
    return map_batches(texts, tokenize_batches, PIECE_SCHEMA)


class Encoder:
    """Tokenizer wrapper that encodes each distinct word in a chunk only once, when that is safe.

    A plain byte-level tokenizer never merges across word boundaries, so texts can be split and
    concatenated there without changing their token ids. Other tokenizers encode whole texts.
    """

    def __init__(self, definition: str) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self.by_words = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and (pre_tokenizer.use_regex and not pre_tokenizer.add_prefix_space)
            and all(
                tokenizer.token_to_id(byte) is not None
                for byte in pre_tokenizer.alphabet()
            )
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens
            )
            and not any(
                _find_word_boundaries(
                    get_utf8_buffers(pa.array([token.content]))[0]
                ).any()
                for token in added_tokens
            )
        )
        tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        self.token_bytes = np.array([len(token or "") for token in tokens])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. No special tokens are added."""
        if not self.by_words:
            encoded = [self._ids([text.as_py()]) for text in texts]
            return np.concatenate(encoded), lengths_to_offsets(
                [len(ids) for ids in encoded]
            )

        data, text_offsets = get_utf8_buffers(texts)
        is_boundary = _find_word_boundaries(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = _array_from_offsets(data, word_offsets, pa.string()).dictionary_encode()
        encoded_words = self._spell(words.dictionary).take(words.indices)
        token_offsets = encoded_words.offsets.to_numpy()[
            word_offsets.searchsorted(text_offsets)
        ]
        return encoded_words.values.to_numpy(), token_offsets.astype(np.int64)

    def _spell(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids. For speed, words are concatenated at safe boundaries."""
        data, offsets = get_utf8_buffers(words)
        needs_split = ~_find_word_boundaries(data)[offsets]
        id_batches = []
        needs_split[::WORDS_PER_CALL] = needs_split[-1] = True
        for start in range(0, len(offsets), WORDS_PER_CALL):
            span = slice(start, start + WORDS_PER_CALL + 1)
            segments = _array_from_offsets(
                data, offsets[span][needs_split[span]], pa.string()
            )
            id_batches.append(self._ids(segments.to_pylist()))
        ids = np.concatenate(id_batches)
        return as_lists(
            ids, lengths_to_offsets(self.token_bytes[ids]).searchsorted(offsets)
        )

    def _ids(self, segments: list[str]) -> np.ndarray:
        (encoding,) = self.tokenizer.encode_batch_fast(
            [segments], is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, "<u4")


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    return Encoder(definition)


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets that are guaranteed to be word boundaries.

    A boundary occurs before a space or newline that follows visible ASCII or U+00C0 to U+07FF, and
    before a period or comma that follows an ASCII letter.
    """
    before, after = data[:-1], data[1:]
    is_visible = (before > ord(" ")) & (before <= ord("~"))
    is_visible[1:] |= (before[:-1] >= 0xC3) & (before[:-1] <= 0xDF)
    is_letter = ((before | 0x20) >= ord("a")) & ((before | 0x20) <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible & ((after == ord(" ")) | (after == ord("\n")))
    is_boundary[1:-1] |= is_letter & ((after == ord(".")) | (after == ord(",")))
    return is_boundary


def _array_from_offsets(
    data: np.ndarray, byte_offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    buffers = [
        None,
        pa.array(byte_offsets, pa.int32()).buffers()[1],
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(data_type, len(byte_offsets) - 1, buffers)
