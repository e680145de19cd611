"""Language identification by kernel ridge regression on a string kernel.

Similarity is the blended-spectrum presence kernel: the number of distinct character n-grams (n up
to three) that two texts share, normalised so that self-similarity is 1. The kernel is approximated
with a few landmark documents (Nystroem method), and a one-vs-rest regression is fit per language.
Executors aggregate the normal equations; only that small system is solved on the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.columns import (
    valid_utf8_text,
    nest_input_columns,
    hash_uniform,
    unnest_input_columns,
    text_or_empty,
)
from tallymill.llm.tasks import as_lists, as_struct, map_batches, make_text_udf
from tallymill.sources.scratch import materialize, scratch_folder

UNDETERMINED = "und"
MAX_LANGUAGES = 1024
MATRIX_CELLS = 1 << 22
# Three 21-bit code points pack into one 63-bit code, so n-grams never collide.
ORDER, POINT_BITS = 3, 21


@dataclass(frozen=True)
class Landmarks:
    """The sorted n-gram vocabulary of the landmarks, and each landmark's indices into it."""

    ngrams: np.ndarray
    members: list[np.ndarray]

    def presence(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each batch's slice and normalised presence matrix of shape (n-grams, texts)."""
        batch_size = max(MATRIX_CELLS // len(self.ngrams), 1)
        for start in range(0, len(texts), batch_size):
            batch = texts[start : start + batch_size]
            matrix = np.zeros((len(batch), len(self.ngrams)), np.float32)
            for vector, text in zip(matrix, batch):
                codes = spectrum(text.as_py())
                indices = self.ngrams.searchsorted(codes)
                known_indices = indices[self.ngrams.take(indices, mode="clip") == codes]
                vector[known_indices] = max(len(codes), 1) ** -0.5
            yield slice(start, start + batch_size), matrix.T

    def kernel(self, presence: np.ndarray) -> np.ndarray:
        """Compute the kernel matrix between the landmarks (rows) and a batch of texts (columns)."""
        presence = np.ascontiguousarray(presence)
        rows = [
            presence[indices].sum(axis=0) / len(indices) ** 0.5
            for indices in self.members
        ]
        return np.array(rows, float)

    def own_kernel(self) -> np.ndarray:
        """Compute the pairwise kernel matrix of the landmarks."""
        sizes = np.array([len(indices) for indices in self.members])
        all_indices = np.concatenate(self.members)
        starts = np.cumsum(sizes) - sizes
        overlaps = [
            np.add.reduceat(np.isin(all_indices, indices), starts)
            for indices in self.members
        ]
        return np.array(overlaps) / np.sqrt(np.outer(sizes, sizes))

    def ngram_weights(self, coefficients: np.ndarray) -> np.ndarray:
        """Convert landmark coefficients to n-gram weights, so scoring is one matrix product."""
        weights = np.zeros((coefficients.shape[1], len(self.ngrams)), np.float32)
        for indices, row in zip(self.members, coefficients):
            weights[:, indices] += row[:, None] / len(indices) ** 0.5
        return weights


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier with one row of n-gram weights per language; empty if untrained."""

    languages: tuple[str, ...] = ()
    landmarks: Landmarks | None = None
    weights: np.ndarray | None = None

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and ``score``, its regression output clipped to [0, 1].

        Only the text column is used. Ties are broken by language name. Texts with no letters get
        ``und`` with score 0, as does every text if the model is untrained.
        """
        prediction = F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
        if self.languages:
            model_bc = docs.sparkSession.sparkContext.broadcast(self)
            predict_udf = make_text_udf(
                docs.sparkSession,
                lambda texts: model_bc.value._best(texts),
                "lang_pred string, score double",
            )
            prediction = F.when(
                _has_letter(), predict_udf(valid_utf8_text())
            ).otherwise(prediction)
        return unnest_input_columns(
            nest_input_columns(docs, guess=prediction).select("row", "guess.*"),
            "lang_pred",
            "score",
        )

    def _best(self, texts: pa.Array) -> pa.Array:
        scores = np.hstack(
            [self.weights @ batch for _, batch in self.landmarks.presence(texts)]
        )
        return as_struct(
            lang_pred=pa.array(self.languages).take(scores.argmax(axis=0)),
            score=scores.max(axis=0).clip(0, 1).astype(float),
        )


def spectrum(text: str) -> np.ndarray:
    """Return the distinct lowercase character n-grams of a whole text as sorted integer codes."""
    code_points = (
        np.frombuffer(text.lower().encode("utf-32-le"), "<u4").astype(np.int64) + 1
    )
    padded = np.concatenate([code_points, np.zeros(ORDER - 1, np.int64)])
    codes = code_points
    for offset in range(1, ORDER):
        codes = codes << POINT_BITS | padded[offset : offset + len(code_points)]
    # Every shorter n-gram is a prefix of a full-length one, encoded with the low bits zeroed.
    codes, shifts = _unique_sorted(codes), range(0, ORDER * POINT_BITS, POINT_BITS)
    return _unique_sorted(np.concatenate([codes >> shift << shift for shift in shifts]))


def train_language_identifier(
    docs: DataFrame,
    landmarks: int = 256,
    rows_per_language: int = 10_000,
    ridge: float = 0.01,
    landmark_chars: int = 20_000,
) -> LanguageIdentifier:
    """Train on documents with a non-null ``lang`` and at least one letter in ``text``.

    Larger languages are downsampled to about ``rows_per_language`` rows by hashing id and text, so
    different texts with the same or a null id are sampled independently. The ``landmarks`` are
    split evenly across languages. To keep the model small, a text longer than ``landmark_chars``
    becomes a landmark only if there is no shorter candidate. Raises ``ValueError`` if there are
    more than 1,024 languages.
    """
    labelled_df = docs.filter(F.col("lang").isNotNull()).select(
        "doc_id", "lang", "text"
    )
    lang_counts = dict(
        labelled_df.groupBy("lang").count().orderBy("lang").head(MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
    if not lang_counts:
        return LanguageIdentifier()
    lang_count = F.create_map(
        *(F.lit(part) for entry in lang_counts.items() for part in entry)
    )[F.col("lang")]
    is_sampled = (
        hash_uniform(F.col("doc_id"), F.col("text"), F.lit("language")) * lang_count
        < rows_per_language
    )
    sample_df = labelled_df.filter(is_sampled & _has_letter()).select(
        "lang", valid_utf8_text().alias("text")
    )
    with scratch_folder(docs.sparkSession) as scratch:
        # Rebalance and materialize the sample so later passes don't scale with corpus size.
        sample_df = materialize(sample_df.hint("rebalance"), scratch)
        landmark_table = _choose_landmarks(
            sample_df, max(landmarks // len(lang_counts), 1), landmark_chars
        )
        return _fit_identifier(sample_df, landmark_table, ridge)


def _fit_identifier(
    sample_df: DataFrame, landmark_table: pa.Table, ridge: float
) -> LanguageIdentifier:
    if not len(landmark_table):
        return LanguageIdentifier()
    languages = tuple(sorted(set(landmark_table["lang"].to_pylist())))
    spectra = [codes.values.to_numpy() for codes in landmark_table["spectrum"]]
    ngrams = _unique_sorted(np.concatenate(spectra))
    basis = Landmarks(ngrams, [ngrams.searchsorted(codes) for codes in spectra])

    gram, moments = np.hsplit(
        _build_normal_equations(sample_df, basis, languages), [len(spectra)]
    )
    coefficients = np.linalg.lstsq(
        gram + ridge * basis.own_kernel(), moments, rcond=1e-12
    )[0]
    return LanguageIdentifier(languages, basis, basis.ngram_weights(coefficients))


def _choose_landmarks(
    sample_df: DataFrame, per_language: int, max_chars: int
) -> pa.Table:
    """Select one text per language and hash bucket, and return their n-gram spectra."""

    def compute_spectra(texts: pa.Array) -> pa.Array:
        return pa.array(
            [spectrum(text.as_py()) for text in texts], pa.list_(pa.int64())
        )

    text_hash = F.xxhash64("text")
    spectrum_udf = make_text_udf(sample_df.sparkSession, compute_spectra, "array<long>")
    return (
        sample_df.groupBy("lang", F.pmod(text_hash, F.lit(per_language)).alias("lane"))
        .agg(
            F.min_by("text", F.struct(F.length("text") > max_chars, text_hash)).alias(
                "text"
            )
        )
        .select("lang", "lane", spectrum_udf("text").alias("spectrum"))
        .toArrow()
        .sort_by([("lang", "ascending"), ("lane", "ascending")])
    )


def _build_normal_equations(
    sample_df: DataFrame, basis: Landmarks, languages: tuple[str, ...]
) -> np.ndarray:
    """Sum ``[K @ K.T | K @ Y]`` over all rows, for landmark kernel K and one-vs-rest targets Y."""
    basis_bc = sample_df.sparkSession.sparkContext.broadcast(basis)
    shape = (len(basis.members), len(basis.members) + len(languages))

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            class_ids = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            targets = class_ids[:, None] == np.arange(len(languages))
            for row_slice, presence in basis_bc.value.presence(batch["text"]):
                kernel = basis_bc.value.kernel(presence)
                sums += kernel @ np.hstack([kernel.T, targets[row_slice]])
        if sums.any():
            yield pa.record_batch({"sums": as_lists(sums.reshape(1, -1))})

    cells_df = map_batches(
        sample_df, compute_partial_sums, "sums array<double>"
    ).select(F.posexplode("sums"))
    totals = (
        cells_df.groupBy("pos")
        .agg(F.sum("col").alias("total"))
        .toArrow()
        .sort_by("pos")
    )
    return totals["total"].to_numpy().reshape(shape)


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _unique_sorted(codes: np.ndarray) -> np.ndarray:
    codes = np.sort(codes)
    return np.concatenate([codes[:1], codes[1:][codes[1:] != codes[:-1]]])
