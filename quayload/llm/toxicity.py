"""A toxicity classifier on character n-grams scaled by naive Bayes log-count ratios (Wang and Manning, 2012).

Character n-grams need no vocabulary or tokenizer, and generalize to inflected and misspelled words. The ratios come
from counts aggregated on the executors over all labelled texts. A logistic regression is then fitted to the scaled
n-grams of a bounded sample, which corrects for naive Bayes treating overlapping n-grams as independent evidence.
Feature hashing keeps the model size fixed, and scoring is a single pass with no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, xxhash64

from quayload.llm.frames import (
    clean_labels,
    sample_labelled_docs,
    prepare_for_join,
    select_texts,
)
from quayload.llm.hashing import to_code_points
from quayload.llm.logistic import fit_ridge, sigmoid
from quayload.llm.tasks import Batches, map_texts, sum_over_texts
from quayload.session import materialize

NGRAM_SIZES = range(3, 9)
HASH_BITS = 21

_BUCKETS = 1 << HASH_BITS
# Multipliers taken from xxHash and MurmurHash3.
_ROLL = np.uint32(0x9E3779B1)
_SPREAD = np.uint32(0x85EBCA6B)


@dataclass(frozen=True)
class ToxicityModel:
    """The selected hashed n-grams with their naive Bayes log-count ratios and regression weights."""

    intercept: float
    ngrams: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability that the full text is toxic, for each row of ``docs``.

        Null and empty texts have no n-grams, so their score depends only on the intercept. Duplicate rows and null ids
        are scored normally, other columns are ignored, and an empty corpus produces no rows.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def score_batches(batches: Batches) -> Batches:
            model = broadcast_model.value
            coefficients = np.zeros(_BUCKETS, np.float32)
            coefficients[model.ngrams] = model.ratios * model.weights
            for batch in batches:
                code_points, offsets = to_code_points(batch["text"].to_pylist())
                position_scores = sum(
                    coefficients.take(ngrams)
                    for ngrams in hashed_ngrams(code_points, offsets)
                )
                totals = np.add.reduceat(
                    position_scores, offsets[:-1], dtype=np.float64
                )
                scores = sigmoid(
                    model.intercept + totals * length_scale(np.diff(offsets))
                )
                yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

        return map_texts(select_texts(docs), score_batches, "doc_id long, score double")


def train(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 20_000,
    max_entries: int = 4_000_000,
    min_ratio: float = 1.0,
    min_g_statistic: float = 15.0,
    l2_penalty: float = 1.0,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``label``).

    An n-gram is selected if its absolute log-count ratio is at least ``min_ratio`` and its G-statistic is at least
    ``min_g_statistic``. The regression is fitted on at most ``max_rows`` documents, or fewer if their feature vectors
    exceed ``max_entries`` nonzero entries in total. Null labels and ids are ignored. If no n-gram is selected, for
    example when one class is missing, the model predicts the smoothed prior of label 1 for every document.
    """
    toxic, clean = _document_frequencies(
        select_texts(docs).join(prepare_for_join(clean_labels(labels)), "doc_id")
    )
    prior_log_odds = math.log((toxic[0] + 1) / (clean[0] + 1))
    ngrams = (
        np.flatnonzero(toxic + clean)[1:]
        if toxic[1:].any() and clean[1:].any()
        else np.arange(0)
    )
    ratios, g_statistics = log_count_ratios(toxic[ngrams], clean[ngrams])
    is_selected = (np.abs(ratios) >= min_ratio) & (g_statistics >= min_g_statistic)
    ngrams, ratios = ngrams[is_selected], ratios[is_selected]
    if not len(ngrams):
        return ToxicityModel(prior_log_odds, ngrams, ratios, np.zeros(0))

    sample = _count_vectors(
        sample_labelled_docs(docs, labels, max_rows, seed), ngrams, max_entries
    )
    row_idx = sample["features"].combine_chunks().value_parent_indices().to_numpy()
    feature_idx, values = (
        sample[name].combine_chunks().flatten().to_numpy()
        for name in ("features", "values")
    )
    feature_idx, values = feature_idx.astype(np.intp), values * ratios[feature_idx]
    intercept, weights = fit_ridge(
        lambda weights: np.bincount(
            row_idx, values * weights.take(feature_idx), len(sample)
        ),
        lambda residuals: np.bincount(
            feature_idx, values * residuals.take(row_idx), len(ngrams)
        ),
        sample["label"].to_numpy(),
        l2_penalty / len(sample),
    )
    return ToxicityModel(intercept, ngrams, ratios, weights)


def log_count_ratios(
    toxic_counts: np.ndarray, clean_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute smoothed log-count ratios and G-statistics from per-class n-gram counts.

    Smoothing is proportional to class size, so rare n-grams are not biased towards the minority class.
    """
    toxic_share = (toxic_counts.sum() + 1) / (
        toxic_counts.sum() + clean_counts.sum() + 2
    )
    ratios = np.log(
        (toxic_counts / toxic_share + 2) / (clean_counts / (1 - toxic_share) + 2)
    )
    g_statistics = sum(
        2
        * counts
        * np.log(
            np.maximum(counts, 1) / ((toxic_counts + clean_counts) * expected_share)
        )
        for counts, expected_share in (
            (toxic_counts, toxic_share),
            (clean_counts, 1 - toxic_share),
        )
    )
    return ratios, g_statistics


def hashed_ngrams(code_points: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """For each n-gram size, yield the hash bucket at every position, or 0 where the n-gram runs past its text."""
    rolling_hash = code_points.copy()
    for size in range(2, NGRAM_SIZES.stop):
        rolling_hash *= _ROLL
        rolling_hash[: 1 - size] += code_points[size - 1 :]
        rolling_hash ^= rolling_hash >> np.uint32(15)
        if size in NGRAM_SIZES:
            buckets = rolling_hash * _SPREAD >> np.uint32(32 - HASH_BITS)
            buckets[np.maximum(offsets[1:, None] - np.arange(1, size), 0)] = 0
            yield buckets


def length_scale(lengths: np.ndarray) -> np.ndarray:
    """Return length normalization factors for n-gram counts, so chance matches do not make long texts score toxic."""
    return (1000 / (lengths + 100)) ** 0.75


def _document_frequencies(labelled_docs: DataFrame) -> Sequence[np.ndarray]:
    """Return n-gram document frequencies for the toxic and clean classes. Bucket 0 holds the document count."""

    def add_batch(total: np.ndarray, batch: pa.RecordBatch) -> None:
        code_points, offsets = to_code_points(batch["text"].to_pylist())
        ngrams = np.stack(list(hashed_ngrams(code_points, offsets)))
        counts_by_label = total.reshape(2, _BUCKETS)
        for label, start, end in zip(
            batch["label"].to_pylist(), offsets[:-1], offsets[1:], strict=True
        ):
            # NumPy increments a repeated index only once, so each n-gram counts once per document.
            counts_by_label[label][ngrams[:, start:end]] += 1

    clean_counts, toxic_counts = sum_over_texts(
        labelled_docs, add_batch, 2 * _BUCKETS
    ).reshape(2, _BUCKETS)
    return toxic_counts, clean_counts


def _count_vectors(sample: DataFrame, ngrams: np.ndarray, max_entries: int) -> pa.Table:
    """Collect ``label``, ``features`` (indices into ``ngrams``) and ``values`` (scaled counts) per sampled document."""
    broadcast_ngrams = sample.sparkSession.sparkContext.broadcast(ngrams)

    def vectorize(batches: Batches) -> Batches:
        bucket_to_feature = np.full(_BUCKETS, -1, np.int32)
        bucket_to_feature[broadcast_ngrams.value] = np.arange(
            len(broadcast_ngrams.value)
        )
        for batch in batches:
            code_points, text_offsets = to_code_points(batch["text"].to_pylist())
            position_to_row = np.repeat(np.arange(len(batch)), np.diff(text_offsets))
            features_by_size = (
                bucket_to_feature.take(buckets)
                for buckets in hashed_ngrams(code_points, text_offsets)
            )
            entries = np.concatenate(
                [
                    position_to_row[idx >= 0] * _BUCKETS + idx[idx >= 0]
                    for idx in features_by_size
                ]
            )
            entries, counts = np.unique(entries, return_counts=True)
            row_idx, feature_idx = np.divmod(entries, _BUCKETS)
            offsets = np.searchsorted(row_idx, np.arange(len(batch) + 1)).astype(
                np.int32
            )
            values = (counts * length_scale(np.diff(text_offsets))[row_idx]).astype(
                np.float32
            )
            vectors = batch.select(["doc_id", "label"])
            vectors = vectors.append_column(
                "features",
                pa.ListArray.from_arrays(offsets, feature_idx.astype(np.int32)),
            )
            yield vectors.append_column(
                "values", pa.ListArray.from_arrays(offsets, values)
            )

    vectors = map_texts(
        sample,
        vectorize,
        "doc_id long, label int, features array<int>, values array<float>",
    )
    vector = F.min(struct("label", "features", "values")).alias("vector")
    vectors = materialize(
        vectors.groupBy(xxhash64("doc_id").alias("draw"))
        .agg(vector)
        .select("draw", "vector.*")
    )
    id_hashes, sizes = np.array(
        sorted(vectors.select("draw", F.size("features")).collect())
    ).T
    hash_cutoff = id_hashes[
        max(np.searchsorted(np.cumsum(sizes), max_entries, side="right"), 1) - 1
    ]
    return vectors.filter(col("draw") <= int(hash_cutoff)).toArrow().sort_by("draw")
