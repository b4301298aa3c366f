"""Detect benchmark contamination in a corpus, including edited and paraphrased items.

Candidates are found by cosine similarity between document passages and benchmark passages, in a latent semantic space
fitted on the corpus. Each candidate is verified by aligning the item with the surrounding document window using longest
common subsequence (LCS), and by searching that window for the item's answer. The benchmark is broadcast in blocks of
bounded size, so the documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    make_valid_utf8,
    struct,
)

from quayload.llm.frames import select_texts
from quayload.llm.hashing import HashedWords, hash_words
from quayload.llm.latent_space import (
    BLOCK_WORDS,
    LatentSpace,
    fit_latent_space,
    hashes_to_terms,
)
from quayload.llm.tasks import Batches, arrow_schema, map_texts
from quayload.session import create_empty_df, materialize

# Match kinds, ordered from weakest to strongest.
MATCH_KINDS = ("excerpt", "paraphrase", "edited", "verbatim")

_SCHEMA = (
    "doc_id long, item_id long, kind string, lcs_share double, answer_found boolean, cosine double, "
    "first_word long, end_word long"
)
_TRAILING_WORDS = 3
_QUERY_BATCH_SIZE = 2048


@dataclass(frozen=True)
class MatchCriteria:
    """Thresholds for classifying candidates with a cosine similarity of at least ``min_cosine``.

    The LCS share is the fraction of an item that appears in order in a document. It is the minimum of the word-count
    and IDF-weighted fractions, so common words alone do not produce a match. A complete, contiguous match is
    ``verbatim``; a share of at least ``edited_share`` is ``edited``; at least ``paraphrase_share`` with the answer
    nearby is a ``paraphrase``; and a shared n-gram of ``excerpt_words`` words is an ``excerpt``. Items shorter than
    ``min_item_words`` are skipped because they can occur by chance.
    """

    min_cosine: float = 0.35
    edited_share: float = 0.65
    paraphrase_share: float = 0.45
    excerpt_words: int = 13
    min_item_words: int = 8


class Match(NamedTuple):
    """A benchmark item matched at word offsets ``[first_word, end_word)`` of a document."""

    item_id: int | None
    kind: str
    lcs_share: float
    answer_found: bool
    cosine: float
    first_word: int
    end_word: int


def find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: MatchCriteria | None = None,
    *,
    space: LatentSpace | None = None,
    block_chars: int = 4 << 20,
) -> DataFrame:
    """Return ``doc_id`` and the fields of the best ``Match`` for each matching document and benchmark item.

    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``. If an item has no answer, its last words are used
    instead. Each benchmark block of ``block_chars`` characters requires one pass over ``docs``. Matching ignores case
    and punctuation.

    Texts are never truncated, and ties go to the earliest position. Null and empty texts in either input never match.
    Duplicate rows and null ids are processed normally, and extra columns are ignored. The result is empty if either
    input is empty.
    """
    spark = docs.sparkSession
    space_bc = spark.sparkContext.broadcast(space or fit_latent_space(docs))
    block_matches = [
        materialize(
            _search_block(
                select_texts(docs),
                _BenchmarkBlock.of(block, space_bc.value),
                space_bc,
                criteria or MatchCriteria(),
            )
        )
        for block in _iter_benchmark_blocks(benchmark, block_chars)
    ]
    return reduce(DataFrame.union, block_matches, create_empty_df(spark, _SCHEMA))


def summarize_matches(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the best match, if any, for each row of ``docs``."""
    best_match = F.min(struct(-col("lcs_share"), *Match._fields))
    hits = matches.groupBy(col("doc_id").alias("hit")).agg(
        count("*").alias("n_items"), best_match.alias("best")
    )
    joined = docs.select("doc_id").join(
        hits, col("doc_id").eqNullSafe(col("hit")), "left"
    )
    return joined.select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        *[col("best")[name].alias(name) for name in Match._fields],
    )


def align_lcs(item: Sequence[int], window: Sequence[int]) -> list[tuple[int, int]]:
    """Return a longest common subsequence as pairs of indices into ``item`` and ``window``.

    Uses the bit-parallel algorithm of Crochemore et al. (2001). Each row of the dynamic programming table is stored as
    one integer, with a 0 bit at each item position where the LCS length increases.
    """
    word_masks: dict[int, int] = {}
    for position, word in enumerate(item):
        word_masks[word] = word_masks.get(word, 0) | 1 << position
    shared_positions = [
        position for position, word in enumerate(window) if word in word_masks
    ]
    rows = [(1 << len(item)) - 1]
    for position in shared_positions:
        matched = rows[-1] & word_masks[window[position]]
        rows.append((rows[-1] + matched | rows[-1] - matched) & rows[0])

    pairs = []
    row = len(shared_positions)
    column = len(item) - 1
    while row and column >= 0:
        if rows[row] >> column & 1:
            column -= 1
            continue
        row -= 1
        if rows[row] >> column & 1:
            pairs.append((column, shared_positions[row]))
            column -= 1
    return pairs[::-1]


class _BenchmarkBlock(NamedTuple):
    """A block of benchmark items, with the item index, word offset and embedding of each passage."""

    ids: list[int | None]
    words: HashedWords
    answers: HashedWords
    owners: np.ndarray
    starts: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, rows: Sequence[Row], space: LatentSpace) -> _BenchmarkBlock:
        ids, texts, answers = zip(*rows, strict=True)
        words, answer_words = (
            hash_words(column, keep_punctuation=False) for column in (texts, answers)
        )
        passages, vectors = space.embed(words)
        return cls(
            list(ids), words, answer_words, passages.text, passages.start, vectors
        )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_chars: int
) -> Iterator[list[Row]]:
    """Yield benchmark items in blocks, fetching about one block at a time to bound driver memory."""
    answer = (
        col("answer").cast("string") if "answer" in benchmark.columns else lit(None)
    )
    text, answer = (
        make_valid_utf8(coalesce(column, lit(""))) for column in (col("text"), answer)
    )
    items = benchmark.select(
        col("item_id").cast("long"), text.alias("text"), answer.alias("answer")
    )
    total_chars = (
        items.agg(F.sum(length("text") + length("answer") + 1)).first()[0] or 0
    )
    block, size = [], 0
    for item in items.repartition(total_chars // block_chars + 1).toLocalIterator():
        block.append(item)
        size += len(item.text) + len(item.answer) + 1
        if size >= block_chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def _search_block(
    docs: DataFrame,
    block: _BenchmarkBlock,
    space_bc: Broadcast[LatentSpace],
    criteria: MatchCriteria,
) -> DataFrame:
    items_bc = docs.sparkSession.sparkContext.broadcast(block)
    schema = arrow_schema(_SCHEMA)

    def search_batches(batches: Batches) -> Batches:
        space, items = space_bc.value, items_bc.value
        for batch in batches:
            ids, words = batch["doc_id"].to_pylist(), hash_words(
                batch["text"].to_pylist(), keep_punctuation=False
            )
            rows = []
            for (doc_idx, item_idx), candidates in groupby(
                _find_candidates(words, items, space, criteria), key=lambda c: c[:2]
            ):
                cosines = {start: cosine for _, _, start, cosine in candidates}
                results = (
                    _verify_candidate(
                        words.of(doc_idx),
                        *candidate,
                        items,
                        item_idx,
                        space.idf,
                        criteria,
                    )
                    for candidate in cosines.items()
                )
                if matches := [match for match in results if match]:
                    best_match = max(
                        matches,
                        key=lambda match: (
                            MATCH_KINDS.index(match.kind),
                            match.lcs_share,
                        ),
                    )
                    rows.append({"doc_id": ids[doc_idx], **best_match._asdict()})
            yield pa.RecordBatch.from_pylist(rows, schema)

    return map_texts(docs, search_batches, _SCHEMA)


def _find_candidates(
    words: HashedWords,
    items: _BenchmarkBlock,
    space: LatentSpace,
    criteria: MatchCriteria,
) -> list[tuple]:
    """Return sorted ``(document index, item index, estimated item start, cosine)`` tuples for similar passage pairs."""
    passages, vectors = space.embed(words)
    candidates = []
    for offset in range(0, len(items.vectors), _QUERY_BATCH_SIZE):
        cosines = vectors @ items.vectors[offset : offset + _QUERY_BATCH_SIZE].T
        passage_idx, query_idx = np.divmod(
            np.flatnonzero(cosines >= criteria.min_cosine), cosines.shape[1]
        )
        starts = passages.start[passage_idx] - items.starts[offset + query_idx]
        columns = (
            passages.text[passage_idx],
            items.owners[offset + query_idx],
            starts,
            cosines[passage_idx, query_idx],
        )
        candidates += zip(*(column.tolist() for column in columns), strict=True)
    return sorted(candidates)


def _verify_candidate(
    doc_words: np.ndarray,
    start: int,
    cosine: float,
    items: _BenchmarkBlock,
    item_idx: int,
    idf: np.ndarray,
    criteria: MatchCriteria,
) -> Match | None:
    item = items.words.of(item_idx).tolist()
    margin = 2 * BLOCK_WORDS + len(item) // 4
    window_start = max(0, start - margin)
    window = doc_words[window_start : start + len(item) + margin].tolist()
    min_overlap = min(
        criteria.excerpt_words,
        min(criteria.paraphrase_share, criteria.edited_share) * len(item),
    )
    window_vocab = set(window)
    if len(item) < criteria.min_item_words or sum(
        word in window_vocab for word in item
    ) < max(min_overlap, 1):
        return None
    if len(pairs := align_lcs(item, window)) < min_overlap:
        return None

    weights = idf[hashes_to_terms(items.words.of(item_idx), len(idf))]
    lcs_share = min(
        len(pairs) / len(item),
        float(weights[[position for position, _ in pairs]].sum() / weights.sum()),
    )
    answer = items.answers.of(item_idx).tolist() or item[-_TRAILING_WORDS:]
    answer_found = _find_shared_ngram(answer, window, len(answer)) is not None
    first, end = pairs[0][1], pairs[-1][1] + 1
    if (
        len(pairs) == len(item)
        and (offset := _find_shared_ngram(item, window, len(item))) is not None
    ):
        kind = "verbatim"
        first = offset
        end = offset + len(item)
    elif lcs_share >= criteria.edited_share:
        kind = "edited"
    elif lcs_share >= criteria.paraphrase_share and answer_found:
        kind = "paraphrase"
    elif _find_shared_ngram(item, window, criteria.excerpt_words) is not None:
        kind = "excerpt"
    else:
        return None
    return Match(
        items.ids[item_idx],
        kind,
        lcs_share,
        answer_found,
        cosine,
        window_start + first,
        window_start + end,
    )


def _find_shared_ngram(
    words: Sequence[int], window: Sequence[int], n: int
) -> int | None:
    """Return the offset of the first n-gram in ``window`` that also occurs in ``words``, or ``None``."""
    ngrams = {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}
    first_words = {ngram[0] for ngram in ngrams}
    offsets = (
        i
        for i, word in enumerate(window)
        if word in first_words and tuple(window[i : i + n]) in ngrams
    )
    return next(offsets, None)
