"""Document scoring with a recurrent language model trained on the corpus.

Text is ASCII-lowercased, split on ASCII whitespace and terminated with an end-of-sequence (EOS)
token. Tokens are identified by 64-bit keys. Each frequent word has its own network symbol. Rare
words are hashed by prefix into 1,024 buckets with one symbol each. A bucket's probability is split
among its words by their add-one smoothed counts, with one count reserved for unseen words, so every
word has its own probability and the probabilities sum to 1.

Every training token is counted and trained on. Training uses local gradient descent with model
averaging: in each round, all tasks start from the same weights and train on their partition of that
round's documents. Their weight deltas are then averaged by a shuffle-based tree aggregation.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.columns import hash_uniform, text_or_empty
from tallymill.llm.groups import with_row_ids
from tallymill.llm.gru import Network
from tallymill.llm.tasks import as_blobs, as_lists, iter_chunks, from_blobs, map_batches
from tallymill.llm.words import Words, mix64
from tallymill.operators.joins import lookup_join
from tallymill.sources.scratch import materialize

# The low bits of a token's key identify its prefix bucket. The EOS token has a fixed key.
KINDS, END = 1024, 0
CHUNK_BYTES = 12 << 20
MAX_LANES, MIN_UPDATES = 512, 100

# Weights per block, and children per tree node, when averaging weight deltas.
AVERAGED_BLOCK, FAN_IN = 4096, 1024
WEIGHT_DELTA_SCHEMA = "block long, node long, tokens long, change binary"


@dataclass(frozen=True)
class Lexicon:
    """Broadcast lookup table of the most frequent tokens; the rest are only in the counts table.

    ``counts`` and ``symbols`` end with a sentinel entry for tokens missing from ``keys``. A token
    with symbol -1 falls back to its prefix bucket's symbol. ``kind_mass`` holds each bucket's total
    add-one smoothed count.
    """

    keys: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    kind_symbols: np.ndarray
    kind_mass: np.ndarray

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.keys)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's index (-1 if missing), its symbol, and whether it is bucketed."""
        indices = self._index.get_indexer(keys)
        symbols = self.symbols[indices]
        is_rare = symbols < 0
        symbols[is_rare] = self.kind_symbols[keys[is_rare] & (KINDS - 1)]
        return indices, symbols, is_rare


@dataclass(frozen=True)
class LanguageModel:
    """A trained network with a materialized ``counts`` table of all training tokens."""

    network: Network
    lexicon: Broadcast
    counts: DataFrame
    train_tokens: int
    distinct_tokens: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, n_tokens, n_known, train_tokens, base_score and score for each document.

        ``score`` is the log10 probability of the whole text, including EOS. ``base_score`` is the
        same under an add-one smoothed unigram model, and ``n_known`` counts the tokens seen in
        training. An empty text is a single EOS token. Only out-of-lexicon tokens require a join.
        """
        lexicon_bc = self.lexicon
        network_bc = docs.sparkSession.sparkContext.broadcast(self.network)

        def score_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in iter_chunks(batches, CHUNK_BYTES):
                yield _compute_partial_scores(chunk, lexicon_bc.value, network_bc.value)

        texts_df = docs.select(
            F.col("doc_id").cast("long"), text_or_empty().alias("text")
        )
        schema = (
            "doc_id long, n_tokens long, n_known long, log_counts double, score double,"
            " unlisted array<long>"
        )
        scored_df = materialize(
            with_row_ids(map_batches(texts_df, score_chunks, schema))
        )
        corrections_df = (
            lookup_join(
                scored_df.select("row_id", F.explode("unlisted").alias("key")),
                self.counts,
                "key",
            )
            .groupBy("row_id")
            .agg(
                F.count("*").alias("found"),
                F.sum(F.log10(F.col("count") + 1)).alias("gain"),
            )
        )
        correction = F.coalesce("gain", F.lit(0.0))
        log_denominator = math.log10(self.train_tokens + self.distinct_tokens + 1)
        return scored_df.join(corrections_df, "row_id", "left").select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
            F.lit(self.train_tokens).cast("long").alias("train_tokens"),
            (
                F.col("log_counts") + correction - F.col("n_tokens") * log_denominator
            ).alias("base_score"),
            (F.col("score") + correction).alias("score"),
        )


def train_language_model(
    docs: DataFrame,
    units: int = 16,
    vocabulary: int = 8192,
    classes: int = 64,
    window: int = 16,
    sweeps: int = 3,
    rate: float = 0.2,
    lexicon_size: int = 1 << 20,
) -> LanguageModel:
    """Count all tokens and train the network for one epoch, in windows of ``window`` tokens.

    The network has ``units`` hidden units, and the ``vocabulary`` most frequent words get dedicated
    symbols. Training runs in ``sweeps`` rounds, each with twice as many documents as the last, so
    tasks synchronise more often early on, when the weights change most. ``lexicon_size`` limits how
    many token counts are collected and broadcast. On empty input, the network stays untrained and
    every token is unknown.
    """
    sc = docs.sparkSession.sparkContext
    texts_df = docs.select("doc_id", text_or_empty().alias("text"))
    counts_df = map_batches(
        texts_df.select("text"), _count_tokens, "key long, count long"
    )
    counts_df = materialize(counts_df.groupBy("key").agg(F.sum("count").alias("count")))

    bucket_stats = np.zeros((2, KINDS), np.int64)
    bucket_stats_df = counts_df.groupBy(F.col("key").bitwiseAND(KINDS - 1)).agg(
        F.sum("count"), F.count("*")
    )
    for bucket, *sums in bucket_stats_df.collect():
        bucket_stats[:, bucket] = sums
    token_counts, distinct_counts = bucket_stats
    top_tokens = _get_top_tokens(counts_df, lexicon_size)
    lexicon, symbol_counts = _build_lexicon(
        top_tokens, token_counts + distinct_counts, vocabulary
    )
    network = Network.untrained(symbol_counts, int(lexicon.symbols[0]), units, classes)

    lexicon_bc = sc.broadcast(lexicon)
    assigned_round = F.floor(
        F.log2(1 + hash_uniform(F.col("doc_id"), F.lit("sweep")) * (2**sweeps - 1))
    )
    for round_index in range(sweeps):
        round_df = texts_df.where(
            F.least(assigned_round, F.lit(sweeps - 1)) == round_index
        ).select("text")
        network = _run_training_round(round_df, network, lexicon_bc, window, rate)
    return LanguageModel(
        network,
        lexicon_bc,
        counts_df,
        int(token_counts.sum()),
        int(distinct_counts.sum()),
    )


def compute_token_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all token keys, with EOS after each text, and the offsets of the text boundaries."""
    words = Words.of(pc.ascii_lower(texts))
    keys = (words.hashes * KINDS + mix64(words.openings) % KINDS).view(np.int64)
    return np.insert(keys, words.bounds[1:], END), words.bounds + np.arange(
        len(words.bounds)
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, CHUNK_BYTES):
        keys, counts = np.unique(
            compute_token_keys(chunk["text"])[0], return_counts=True
        )
        yield pa.record_batch({"key": keys, "count": counts})


def _get_top_tokens(counts_df: DataFrame, limit: int) -> pa.Table:
    """Return EOS and up to ``limit`` top tokens. A histogram cutoff avoids a global sort."""
    count_bin = F.floor(F.log2("count") * 16)
    running_total, min_bin = 0, math.inf
    for bin_id, num_tokens in sorted(
        counts_df.groupBy(count_bin).count().collect(), reverse=True
    ):
        running_total += num_tokens
        if running_total <= limit:
            min_bin = bin_id
    top_tokens = counts_df.where(
        (count_bin >= min_bin) | (F.col("key") == END)
    ).toArrow()
    return top_tokens.sort_by([("count", "descending"), ("key", "ascending")])


def _build_lexicon(
    top_tokens: pa.Table, bucket_mass: np.ndarray, vocabulary: int
) -> tuple[Lexicon, np.ndarray]:
    """Return the lexicon (EOS first) and its add-one smoothed symbol counts in descending order."""
    keys = top_tokens["key"].to_numpy()
    counts = top_tokens["count"].to_numpy()
    is_word = keys != END
    keys = np.concatenate([[END], keys[is_word]])
    counts = np.concatenate([[counts[~is_word].sum()], counts[is_word], [0]])
    vocab_size = 1 + min(vocabulary, np.count_nonzero(counts[1:] > 1))
    vocab_mass = np.bincount(
        keys[:vocab_size] % KINDS,
        counts[:vocab_size] + (counts[:vocab_size] > 0),
        KINDS,
    )
    rare_mass = bucket_mass - vocab_mass + 1

    symbol_counts = np.concatenate([counts[:vocab_size] + 1, rare_mass])
    order = np.argsort(-symbol_counts, kind="stable")
    ranks = np.argsort(order).astype(np.int32)
    symbols = np.concatenate(
        [ranks[:vocab_size], np.full(len(counts) - vocab_size, -1, np.int32)]
    )
    return (
        Lexicon(keys, counts, symbols, ranks[vocab_size:], rare_mass),
        symbol_counts[order],
    )


def _run_training_round(
    texts_df: DataFrame,
    network: Network,
    lexicon_bc: Broadcast,
    window: int,
    rate: float,
) -> Network:
    """Train a network replica per partition, then apply the token-weighted mean of the deltas."""
    network_bc = texts_df.sparkSession.sparkContext.broadcast(network)
    weights = network.flat()
    num_blocks = -(-len(weights) // AVERAGED_BLOCK)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        initial_weights = network_bc.value.flat()
        replica = network_bc.value.with_flat(initial_weights)
        num_tokens = 0
        for chunk in iter_chunks(batches, CHUNK_BYTES):
            _, symbols, _ = lexicon_bc.value.find(compute_token_keys(chunk["text"])[0])
            batch_size = min(len(symbols) // (window * MIN_UPDATES) + 1, MAX_LANES)
            replica.learn(symbols, batch_size, window, rate)
            num_tokens += len(symbols)
        if num_tokens:
            delta = np.resize(
                replica.flat() - initial_weights, (num_blocks, AVERAGED_BLOCK)
            )
            partition_id = TaskContext.get().partitionId()
            yield from _build_weight_deltas(
                np.arange(num_blocks), partition_id, num_tokens, delta
            ).to_batches()

    deltas_df = map_batches(texts_df, train_partition, WEIGHT_DELTA_SCHEMA)
    num_nodes = texts_df.rdd.getNumPartitions()
    while num_nodes > FAN_IN:
        by_parent_df = deltas_df.withColumn("node", F.floor(F.col("node") / FAN_IN))
        deltas_df = by_parent_df.groupBy("block", "node").applyInArrow(
            _average_weight_deltas, WEIGHT_DELTA_SCHEMA
        )
        num_nodes = math.ceil(num_nodes / FAN_IN)
    block_means = (
        deltas_df.groupBy("block")
        .applyInArrow(_average_weight_deltas, WEIGHT_DELTA_SCHEMA)
        .toArrow()
    )
    if not len(block_means):
        return network
    mean_delta = from_blobs(block_means.sort_by("block")["change"], np.float16).ravel()
    return network.with_flat(weights + mean_delta[: len(weights)])


def _average_weight_deltas(rows: pa.Table) -> pa.Table:
    token_counts = rows["tokens"].to_numpy()
    mean_delta = (
        token_counts / token_counts.sum() @ from_blobs(rows["change"], np.float16)
    )
    return _build_weight_deltas(
        rows["block"].to_numpy()[:1],
        rows["node"][0].as_py(),
        token_counts.sum(),
        mean_delta[None],
    )


def _build_weight_deltas(
    block_ids: np.ndarray, node: int, tokens: int, change: np.ndarray
) -> pa.Table:
    return pa.table(
        {
            "block": block_ids,
            "node": np.full(len(block_ids), node),
            "tokens": np.full(len(block_ids), tokens),
            "change": as_blobs(change.astype(np.float16)),
        }
    )


def _compute_partial_scores(
    chunk: pa.RecordBatch, lexicon: Lexicon, network: Network
) -> pa.RecordBatch:
    """Score texts, treating out-of-lexicon tokens as unseen and returning them in ``unlisted``."""
    keys, offsets = compute_token_keys(chunk["text"])
    indices, symbols, is_rare = lexicon.find(keys)
    log_counts = np.log10(lexicon.counts[indices] + 1)
    in_bucket_log_probs = is_rare * (
        log_counts - np.log10(lexicon.kind_mass)[keys & (KINDS - 1)]
    )
    symbol_log_probs = network.log_likelihoods(symbols, offsets) / math.log(10)
    missing_positions = np.flatnonzero(indices < 0)
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "n_tokens": np.diff(offsets),
            "n_known": np.add.reduceat(log_counts > 0, offsets[:-1]),
            "log_counts": np.add.reduceat(log_counts, offsets[:-1]),
            "score": symbol_log_probs
            + np.add.reduceat(in_bucket_log_probs, offsets[:-1]),
            "unlisted": as_lists(
                keys[missing_positions], missing_positions.searchsorted(offsets)
            ),
        }
    )
