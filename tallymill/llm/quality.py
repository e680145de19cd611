"""A quality classifier, co-trained on two views of each document (Blum and Mitchell, 1998).

The content view uses text features: characters, words and repetition. The metadata view uses crawl
metadata: source, language tag, size, compressed size and line layout. In each co-training round,
both classifiers score the whole corpus and pass their most confident predictions to each other as
pseudo-labels. Finally, each view is calibrated on held-out labels, and the two are combined into a
single probability.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.classifier import SoftmaxModel, sample_labelled_docs
from tallymill.llm.columns import (
    nest_input_columns,
    unnest_input_columns,
    text_or_empty,
)
from tallymill.llm.tasks import (
    as_blobs,
    as_struct,
    from_blobs,
    map_batches,
    make_text_udf,
)
from tallymill.llm.words import Words, expand_runs, get_utf8_buffers
from tallymill.sources.scratch import materialize, scratch_folder

VIEWS = ("content", "metadata")
ENCODED_VIEWS_SCHEMA = "content binary, metadata binary"
TAG_COLUMNS = ("source", "lang")
WORD_BINS = 128
LENGTH_BINS = 16
TAG_BINS = 64
FOLDS = 3
SYMBOLS = "".join(char for char in string.punctuation if char not in ".,")
CHARACTER_CLASSES = [
    list(chars.encode()) for chars in (string.ascii_uppercase, string.digits, SYMBOLS)
]
SCORE_COLUMNS = ("content_score", "metadata_score", "score")


@dataclass(frozen=True)
class QualityModel:
    """Per-view classifiers and calibrations, plus the model combining them. Empty if untrained."""

    classifiers: tuple[SoftmaxModel, ...] = ()
    calibrations: tuple[SoftmaxModel, ...] = ()
    combination: SoftmaxModel | None = None

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add per-view quality probabilities, the combined ``score`` and the ``kept`` flag.

        The threshold is inclusive. Texts without words score 0, and an untrained model scores all
        other texts 1. A null or missing tag is treated as its own category.
        """
        return unnest_input_columns(
            self._judged(docs, threshold), *SCORE_COLUMNS, "kept"
        )

    def keep(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the documents scoring at least ``threshold``, unchanged and without a shuffle."""
        return unnest_input_columns(self._judged(docs, threshold).filter("kept"))

    def _judged(self, docs: DataFrame, threshold: float) -> DataFrame:
        return_type = ", ".join(f"{name} double" for name in SCORE_COLUMNS)
        scores = make_text_udf(docs.sparkSession, self._scores, return_type)(
            *_input_columns(docs)
        )
        scored = nest_input_columns(docs, scores=scores).select("row", "scores.*")
        return scored.withColumn("kept", F.col("score") >= threshold)

    def _scores(self, texts: pa.Array, *tags: pa.Array) -> pa.Array:
        words = Words.of(texts)
        scores = np.ones((len(SCORE_COLUMNS), len(texts)))
        if self.combination:
            views = zip(
                _build_views(texts, words, tags), self.classifiers, self.calibrations
            )
            logits = [
                calibration.log_odds(model.log_odds(view)[:, None])
                for view, model, calibration in views
            ]
            logits.append(self.combination.log_odds(np.column_stack(logits)))
            scores = (1 + np.tanh(np.array(logits) / 2)) / 2
        return as_struct(**dict(zip(SCORE_COLUMNS, scores * (words.counts > 0))))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled_rows: int = 10_000,
    exchanges: int = 3,
    pseudo_labels_per_class: int = 250,
    min_confidence: float = 0.95,
) -> QualityModel:
    """Co-train on ``labels`` (doc_id, quality 0 or 1), using other documents as unlabelled data.

    At most ``max_labelled_rows`` labelled documents are used. In each of ``exchanges`` rounds, each
    view gives the other up to ``pseudo_labels_per_class`` pseudo-labels per class, predicted with
    at least ``min_confidence``. These limits bound the data collected to the driver. Returns an
    untrained model unless the labelled sample contains both classes.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", *_input_columns(docs))
    labels = labels.filter(F.col("quality").isin(0, 1))
    labels = labels.select("doc_id", F.col("quality").cast("long").alias("label"))
    encode_udf = make_text_udf(spark, _encode_views, ENCODED_VIEWS_SCHEMA)
    feature_cols = [
        F.xxhash64("text", *TAG_COLUMNS).alias("key"),
        encode_udf("text", *TAG_COLUMNS).alias("views"),
    ]

    sample = sample_labelled_docs(docs, labels, max_labelled_rows).select(
        "label", *feature_cols
    )
    labelled = sample.select("key", "label", "views.*").toArrow()
    labelled = labelled.sort_by([("label", "ascending"), ("key", "ascending")])
    if len(pc.unique(labelled["label"])) < 2:
        return QualityModel()

    pseudo_labels = {view: labelled[:0] for view in VIEWS}
    with scratch_folder(spark) as scratch:
        candidates = materialize(
            docs.select(*feature_cols).select("key", "views.*"), scratch
        )
        for _ in range(exchanges):
            models = {
                view: _fit_view_classifier(view, labelled, pseudo_labels[view])
                for view in VIEWS
            }
            used_keys = pa.concat_tables([labelled, *pseudo_labels.values()])[
                "key"
            ].to_numpy()
            selected = _select_pseudo_labels(
                candidates, models, used_keys, pseudo_labels_per_class, min_confidence
            )
            for view in VIEWS:
                new_labels = selected.filter(pc.field("student") == view).select(
                    labelled.column_names
                )
                pseudo_labels[view] = pa.concat_tables(
                    [pseudo_labels[view], new_labels.cast(labelled.schema)]
                )
    return _fit_calibrated_model(labelled, pseudo_labels)


def _select_pseudo_labels(
    candidates: DataFrame,
    models: dict[str, SoftmaxModel],
    used_keys: np.ndarray,
    num_buckets: int,
    min_confidence: float,
) -> pa.Table:
    """Select each view's most confident unused documents per class as pseudo-labels for the other.

    Documents on which the other view confidently disagrees are skipped. The rest are hashed into
    buckets, and the top one per bucket is selected. Unlike a global ranking, this is a plain
    aggregation, and duplicates of a document occupy only one bucket. Most predictions are
    confident, so each batch is pre-aggregated to its top candidate per bucket.
    """
    min_logit = np.log(min_confidence / (1 - min_confidence))

    def select_top_per_bucket(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            logits = {
                view: models[view].log_odds(_decode_features(batch, view))
                for view in VIEWS
            }
            keys = batch["key"].to_numpy()
            is_new = ~np.isin(keys, used_keys)
            for teacher, student in (VIEWS, VIEWS[::-1]):
                margin = np.abs(logits[teacher])
                sign = np.sign(logits[teacher])
                is_eligible = (
                    is_new
                    & (margin >= min_logit)
                    & (sign * logits[student] > -min_logit)
                )
                label = (sign > 0).astype(np.int64)
                ranked = np.flatnonzero(is_eligible)[
                    np.lexsort((keys[is_eligible], margin[is_eligible]))[::-1]
                ]
                _, top_idx = np.unique(
                    (label * num_buckets + keys % num_buckets)[ranked],
                    return_index=True,
                )
                yield (
                    batch.append_column("student", pa.repeat(student, len(batch)))
                    .append_column("label", pa.array(label))
                    .append_column("sureness", pa.array(margin))
                    .take(ranked[top_idx])
                )

    schema = (
        f"key long, {ENCODED_VIEWS_SCHEMA}, student string, label long, sureness double"
    )
    return (
        map_batches(candidates, select_top_per_bucket, schema)
        .groupBy("student", "label", F.pmod("key", F.lit(num_buckets)))
        .agg(F.max(F.struct("sureness", "key", *VIEWS)).alias("best"))
        .select("student", "label", "best.*")
        .toArrow()
        .sort_by("key")
    )


def _fit_calibrated_model(
    labelled: pa.Table, pseudo_labels: dict[str, pa.Table]
) -> QualityModel:
    """Platt-scale each view on out-of-fold scores for the labelled rows, then stack both views."""
    is_positive = labelled["label"].to_numpy() == 1
    smoothed = np.where(
        is_positive,
        (is_positive.sum() + 1) / (is_positive.sum() + 2),
        1 / ((~is_positive).sum() + 2),
    )
    targets = np.column_stack([1 - smoothed, smoothed])
    folds = np.arange(len(labelled)) % FOLDS
    calibrations, calibrated_logits = [], []
    for view in VIEWS:
        oof_logits = np.zeros((len(labelled), 1))
        for fold in np.unique(folds):
            model = _fit_view_classifier(
                view, labelled.filter(folds != fold), pseudo_labels[view]
            )
            oof_logits[folds == fold, 0] = model.log_odds(
                _decode_features(labelled.filter(folds == fold), view)
            )
        calibrations.append(SoftmaxModel.fit(oof_logits, targets))
        calibrated_logits.append(calibrations[-1].log_odds(oof_logits))
    classifiers = tuple(
        _fit_view_classifier(view, labelled, pseudo_labels[view]) for view in VIEWS
    )
    combination = SoftmaxModel.fit(np.column_stack(calibrated_logits), targets)
    return QualityModel(classifiers, tuple(calibrations), combination)


def _fit_view_classifier(view: str, *examples: pa.Table) -> SoftmaxModel:
    rows = pa.concat_tables(examples)
    return SoftmaxModel.fit(
        _decode_features(rows, view), np.eye(2)[rows["label"].to_numpy()], ridge=0.01
    )


def _decode_features(rows: pa.Table | pa.RecordBatch, view: str) -> np.ndarray:
    return from_blobs(rows[view], np.float16).astype(np.float32)


def _input_columns(docs: DataFrame) -> list[Column]:
    values = (F.col(tag) if tag in docs.columns else F.lit(None) for tag in TAG_COLUMNS)
    hashes = (F.xxhash64(value).alias(tag) for tag, value in zip(TAG_COLUMNS, values))
    return [text_or_empty().alias("text"), *hashes]


def _encode_views(texts: pa.Array, *tags: pa.Array) -> pa.Array:
    return as_struct(
        **dict(zip(VIEWS, map(as_blobs, _build_views(texts, Words.of(texts), tags))))
    )


def _build_views(
    texts: pa.Array, words: Words, tags: tuple[pa.Array, ...]
) -> list[np.ndarray]:
    data, offsets = get_utf8_buffers(texts)
    pages = np.split(data, offsets[1:-1])
    views = _extract_content_features(pages, words), _extract_metadata_features(
        pages, tags
    )
    return [view.astype(np.float16) for view in views]


def _extract_content_features(pages: list[np.ndarray], words: Words) -> np.ndarray:
    """Compute byte and word histograms and repetition features.

    Coarse features are scaled up and fine-grained ones down. Under the ridge penalty, fine-grained
    features then need more labels to have an effect, so noise does not dominate very short texts.
    """
    byte_freqs = np.array(
        [np.bincount(page, minlength=256) / max(len(page), 1) for page in pages]
    )
    char_class_freqs = np.column_stack(
        [byte_freqs[:, chars].sum(axis=1) for chars in CHARACTER_CLASSES]
    )
    repeats_previous = (words.hashes == np.roll(words.hashes, 1)) & (
        expand_runs(words.counts)[1] > 0
    )
    adjacent_repeats = words.profile(repeats_previous, 2)[:, 1]
    repetition = []
    for shingles in map(words.shingles, (1, 3)):
        max_repeats = np.maximum.reduceat(shingles.weights - 1, shingles.bounds[:-1])
        repetition += [
            np.diff(shingles.bounds) / shingles.totals,
            max_repeats / shingles.totals,
        ]
    length_hist = words.profile(np.minimum(words.lengths, LENGTH_BINS), LENGTH_BINS)
    word_hist = words.profile(words.hashes, WORD_BINS)
    coarse = [2 * np.sqrt(char_class_freqs), np.sqrt(byte_freqs), adjacent_repeats]
    return np.column_stack(
        [*coarse, np.column_stack(repetition) / 2, length_hist / 4, word_hist / 4]
    )


def _extract_metadata_features(
    pages: list[np.ndarray], tags: tuple[pa.Array, ...]
) -> np.ndarray:
    compressor = zstandard.ZstdCompressor(level=1)
    page_stats = []
    for page in pages:
        lines = [len(line) for line in page.tobytes().split(b"\n")]
        page_stats.append(
            (len(page), len(compressor.compress(page)), len(lines), max(lines))
        )
    size, compressed_size, lines, max_line_length = np.log1p(page_stats).T
    # Center near 0 for a page of a few kilobytes. Interaction terms let a ratio depend on the size.
    scaled = np.column_stack(
        [
            size / 4 - 2,
            compressed_size - size + 1,
            lines / 2 - 1,
            max_line_length / 2 - 3,
        ]
    )
    interactions = (scaled[:, :, None] * scaled[:, None, :]).reshape(len(pages), -1)
    one_hot = (np.eye(TAG_BINS)[tag.to_numpy() % TAG_BINS] / 4 for tag in tags)
    return np.column_stack([scaled, interactions, *one_hot])
