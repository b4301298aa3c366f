"""Latent semantic analysis of passages using distributed randomized SVD (Halko, Martinsson and Tropp, 2011).

The TF-IDF matrix ``A`` has one row per corpus passage and one column per hashed term, and is never materialized. The
first pass counts document frequencies and multiplies ``A'`` by a sparse random sign matrix. The product's orthonormal
basis ``Q`` approximately spans the leading singular vectors. A second pass accumulates ``(AQ)'(AQ)``, whose
eigenvectors rotate ``Q`` onto those vectors. Each task returns only a fixed-size matrix.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quayload.llm.frames import select_texts
from quayload.llm.hashing import (
    GOLDEN_RATIO_64,
    HashedWords,
    expand_counts,
    hash_words,
    mix64,
)
from quayload.llm.tasks import sum_over_texts

# Words per block. Passages are sliding windows of two blocks with a stride of one block.
BLOCK_WORDS = 16


class Passages(NamedTuple):
    """A batch of passages, each with its ``text`` index, word offset and two row indices into ``blocks``."""

    text: np.ndarray
    start: np.ndarray
    halves: np.ndarray
    blocks: np.ndarray

    @classmethod
    def cut(cls, words: HashedWords, terms: int) -> Passages:
        """Split texts into passages, deduplicating terms within each block so that repeated words cannot dominate.

        Term 0 is the padding term. It replaces duplicates, pads each text's last block, and fills a sentinel block.
        """
        lengths = np.diff(words.bounds)
        block_counts = -(-lengths // BLOCK_WORDS)
        block_offsets = np.cumsum(block_counts) - block_counts
        blocks = np.zeros((block_counts.sum() + 1, BLOCK_WORDS), np.int64)
        shift = np.repeat(block_offsets * BLOCK_WORDS - words.bounds[:-1], lengths)
        blocks.ravel()[np.arange(len(shift)) + shift] = hashes_to_terms(
            words.hashes, terms
        )
        blocks.sort(axis=1)
        blocks[:, 1:][blocks[:, 1:] == blocks[:, :-1]] = 0
        text_idx, passage_idx = expand_counts(
            np.where(block_counts > 1, block_counts - 1, block_counts)
        )
        first_block = block_offsets[text_idx] + passage_idx
        second_block = np.where(
            block_counts[text_idx] > 1, first_block + 1, len(blocks) - 1
        )
        return cls(
            text_idx,
            passage_idx * BLOCK_WORDS,
            np.column_stack([first_block, second_block]),
            blocks,
        )

    def terms(self) -> np.ndarray:
        return self.blocks[self.halves].reshape(-1, 2 * BLOCK_WORDS)

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply the passage term counts by ``matrix``, which has one row per term."""
        sums = np.zeros((len(self.blocks), matrix.shape[1]), matrix.dtype)
        for offset in range(0, len(sums), 64):
            matrix.take(self.blocks[offset : offset + 64].T, axis=0).sum(
                axis=0, out=sums[offset : offset + 64]
            )
        return sums[self.halves[:, 0]] + sums[self.halves[:, 1]]


@dataclass(frozen=True)
class LatentSpace:
    """A fitted latent space: the IDF and embedding of each term, and the singular values in descending order."""

    idf: np.ndarray
    term_vectors: np.ndarray
    singular_values: np.ndarray

    def embed(self, words: HashedWords) -> tuple[Passages, np.ndarray]:
        """Split texts into passages and return them with their L2-normalized embeddings."""
        passages = Passages.cut(words, len(self.idf))
        return passages, _normalize_rows(passages.times(self.term_vectors))


def hashes_to_terms(hashes: np.ndarray, terms: int) -> np.ndarray:
    """Map each word hash to a term id from 1 to ``terms - 1``."""
    return ((hashes >> np.uint64(32)).astype(np.int64) * (terms - 1) >> 32) + 1


def fit_latent_space(
    docs: DataFrame,
    *,
    rank: int = 256,
    oversampling: int = 16,
    power_iterations: int = 0,
    terms: int = 1 << 14,
    seed: int = 0,
) -> LatentSpace:
    """Fit a latent space on all passages of ``docs``, using two passes plus one per power iteration.

    Power iterations improve the accuracy of the leading vectors at the expense of rare words that identify a passage.
    Truncation shrinks rare-word vectors the most, so each term vector is rescaled to a norm equal to its IDF.
    The space has fewer than ``rank`` dimensions if the corpus has fewer linearly independent passages, and zero
    dimensions if it has no words.
    """
    docs = select_texts(docs)
    width = min(rank + oversampling, terms)
    idf, basis = _compute_idf_and_sketch(docs, terms, width, seed)
    basis = _weighted_basis(basis, idf)
    for _ in range(power_iterations):
        basis = _weighted_basis(_multiply_by_gram(docs, basis), idf)
    eigvals, eigvecs = np.linalg.eigh(_projected_gram(docs, basis))
    top_idx = np.flatnonzero(eigvals > 1e-6 * eigvals[-1])[::-1][:rank]
    term_vectors = _normalize_rows(basis @ eigvecs[:, top_idx].astype(np.float32))
    term_vectors *= idf[:, None]
    return LatentSpace(idf, term_vectors, np.sqrt(eigvals[top_idx]))


def _weighted_basis(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Compute the basis ``Q`` for the columns of ``counts``, scaled by IDF so it applies directly to raw term counts.

    Modifies ``counts`` in place. If it is rank-deficient, the missing dimensions are returned as zero columns.
    """
    counts *= idf[:, None]
    eigvals, eigvecs = np.linalg.eigh(counts.T @ counts)
    counts *= idf[:, None]
    eigvecs /= np.sqrt(np.where(eigvals > 1e-12 * eigvals[-1], eigvals, np.inf))
    return np.concatenate(
        [(chunk @ eigvecs).astype(np.float32) for chunk in np.array_split(counts, 16)]
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-9)


def _extract_passages(batch: pa.RecordBatch, terms: int) -> Passages:
    return Passages.cut(
        hash_words(batch["text"].to_pylist(), keep_punctuation=False), terms
    )


def _compute_idf_and_sketch(
    docs: DataFrame, terms: int, width: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute term IDFs and a CountSketch that adds each passage's term counts to a random column with a random sign."""

    def accumulate_batch(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        passages = _extract_passages(batch, terms)
        term_ids = np.sort(passages.terms(), axis=1)
        # The padding term is never counted, so its slot stores the passage count.
        acc[0] += len(term_ids)
        acc[:terms] += np.bincount(
            term_ids[np.diff(term_ids, prepend=0) > 0], minlength=terms
        )
        ids = batch["doc_id"].fill_null(0).to_numpy().view(np.uint64)
        hashes = mix64(
            mix64(ids + np.uint64(seed))[passages.text]
            + passages.start.view(np.uint64) * GOLDEN_RATIO_64
        ).view(np.int64)
        flat_idx = term_ids * width + (hashes % width)[:, None]
        np.add.at(
            acc[terms:],
            flat_idx.ravel(),
            np.repeat(np.where(hashes < 0, -1.0, 1.0), term_ids.shape[1]),
        )

    total = sum_over_texts(docs, accumulate_batch, terms * (1 + width))
    idf = np.log((2 + total[0]) / (1 + total[:terms]))
    idf[0] = 0
    return idf, total[terms:].reshape(terms, width)


def _projected_gram(docs: DataFrame, matrix: np.ndarray) -> np.ndarray:
    """Compute ``(CM)'(CM)``, where ``C`` holds the passage term counts and ``M`` is ``matrix``."""
    terms, width = matrix.shape
    matrix_bc = docs.sparkSession.sparkContext.broadcast(matrix)

    def accumulate_batch(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        projected = _extract_passages(batch, terms).times(matrix_bc.value)
        acc += (projected.T @ projected).ravel()

    try:
        return sum_over_texts(docs, accumulate_batch, width * width).reshape(
            width, width
        )
    finally:
        matrix_bc.unpersist()


def _multiply_by_gram(docs: DataFrame, matrix: np.ndarray) -> np.ndarray:
    """Compute ``C'(CM)``, where ``C`` holds the passage term counts and ``M`` is ``matrix``."""
    terms, width = matrix.shape
    matrix_bc = docs.sparkSession.sparkContext.broadcast(matrix)

    def accumulate_batch(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        passages = _extract_passages(batch, terms)
        term_ids = passages.terms()
        for column, values in enumerate(passages.times(matrix_bc.value).T):
            acc[column::width] += np.bincount(
                term_ids.ravel(), np.repeat(values, term_ids.shape[1]), terms
            )

    try:
        return sum_over_texts(docs, accumulate_batch, terms * width).reshape(
            terms, width
        )
    finally:
        matrix_bc.unpersist()
