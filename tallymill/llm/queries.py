"""Queries that run the corpus operators with production settings on a directory of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm.columns import text_or_empty
from tallymill.llm.exact_dedup import find_exact_duplicates
from tallymill.llm.language_id import train_language_identifier
from tallymill.llm.lm_scoring import train_language_model
from tallymill.llm.mixing import fit_mixture
from tallymill.llm.near_dedup import NearDuplicateFinder
from tallymill.llm.packing import SequencePacker
from tallymill.llm.pieces import tokenize_into_pieces, resolve_tokenizer_path
from tallymill.llm.quality import train_quality_model
from tallymill.llm.sharding import assign_shards, build_uniform_tree, shard_for_key
from tallymill.operators.joins import lookup_join
from tallymill.sources.catalog import Catalog

NUM_SHARDS = 8
TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
SEQUENCE_TOKENS = 1024
# Target fraction of training tokens per language.
LANGUAGE_WEIGHTS = {"en": 0.50, "de": 0.18, "fr": 0.18, "es": 0.14}


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the corpus: doc_id, text, lang, source and n_chars."""
    return Catalog(spark, source_dir).delivered("documents")


def labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the manual labels for a subset of documents: doc_id, quality and toxic."""
    return Catalog(spark, source_dir).delivered("labels")


def build_domain_examples(docs: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return the labelled documents as training examples, using their language as the domain.

    Low-quality documents are included so that the classifier also handles unfiltered input.
    """
    examples = docs.select("doc_id", F.col("lang").alias("domain"))
    return lookup_join(
        examples, labels_df.select("doc_id").distinct(), "doc_id", "left_semi"
    )


def build_packing_plan(docs: DataFrame, with_ids: bool = False) -> DataFrame:
    """Return each piece's sequence assignment, token id checksum and, optionally, token ids."""
    pieces = tokenize_into_pieces(
        docs, resolve_tokenizer_path(TOKENIZER), SEQUENCE_TOKENS, END_ID
    )
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids"))
    return SequencePacker(SEQUENCE_TOKENS).pack(
        pieces if with_ids else pieces.drop("ids")
    )


def query_quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's per-view and combined quality probabilities and ``kept`` flag."""
    docs = documents(spark, source_dir)
    scored = train_quality_model(docs, labels(spark, source_dir)).score(docs)
    return scored.select("doc_id", "content_score", "metadata_score", "score", "kept")


def query_shard_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot for 8 shards, and its shard for 9.

    Eight shards fill two regions of two racks each. The ninth starts a third region, so it receives
    rows from all other shards and no rows move between existing shards.
    """
    text = text_or_empty().cast("binary")
    manifest = documents(spark, source_dir).select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    rebalanced_shard = shard_for_key(
        F.col("doc_id").cast("long"), build_uniform_tree(NUM_SHARDS + 1)
    )
    return assign_shards(manifest, build_uniform_tree(NUM_SHARDS)).withColumn(
        "grown_shard", rebalanced_shard
    )


def query_lm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's log probability under a model trained on six of seven folds."""
    docs = documents(spark, source_dir)
    scores = train_language_model(docs.filter(~_is_held_out(7))).score(docs)
    return scores.select(
        "doc_id", _is_held_out(7).alias("held_out"), *scores.columns[1:]
    )


def query_exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document with the size and canonical document of its exact-duplicate group."""
    return find_exact_duplicates(documents(spark, source_dir))


def query_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the canonical document."""
    return NearDuplicateFinder().find(documents(spark, source_dir))


def query_packing_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the plan for packing the whole corpus into 1,024-token sequences."""
    return build_packing_plan(documents(spark, source_dir))


def query_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three of four folds."""
    docs = documents(spark, source_dir)
    predictions = train_language_identifier(docs.filter(~_is_held_out(4))).predict(docs)
    return predictions.select(
        "doc_id", _is_held_out(4).alias("held_out"), "lang_pred", "score"
    )


def query_mixing_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return per-document sampling rates for the target language mix at the same token count."""
    docs = documents(spark, source_dir)
    mixture = fit_mixture(
        docs, build_domain_examples(docs, labels(spark, source_dir)), LANGUAGE_WEIGHTS
    )
    return mixture.rate(docs).select(
        "doc_id", "source", "n_tokens", "domain", "posterior", "rate", "copies"
    )


def _is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the held-out fold. Null ids are never held out."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(2)
