"""Test the latent space against a dense SVD, LCS alignment against a reference DP, and detection of injected leaks."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from quayload.llm import queries
from quayload.llm.decontamination import (
    MatchCriteria,
    align_lcs,
    find_matches,
    summarize_matches,
)
from quayload.llm.hashing import hash_words
from quayload.llm.latent_space import Passages, fit_latent_space
from quayload.sources.tables import read_tables
from tests.helpers import assert_rows_equal
from tests.llm.corpus import make_edge_case_rows, create_corpus, generate_prose, words

ITEMS_SCHEMA = "item_id long, text string, answer string"


def hidden(seed: int, leaked_words: list[str], num_prefix_words: int = 70) -> str:
    return f"{generate_prose(seed, num_prefix_words)} {' '.join(leaked_words)} {generate_prose(seed + 1, 50)}"


@given(
    st.lists(st.integers(0, 4), max_size=14), st.lists(st.integers(0, 5), max_size=14)
)
def test_alignment_is_a_longest_common_subsequence(item, window):
    lcs_lengths = np.zeros((len(item) + 1, len(window) + 1), int)
    for row, column in itertools.product(range(len(item)), range(len(window))):
        diagonal = lcs_lengths[row, column] + (item[row] == window[column])
        lcs_lengths[row + 1, column + 1] = max(
            diagonal, lcs_lengths[row, column + 1], lcs_lengths[row + 1, column]
        )
    pairs = align_lcs(item, window)
    assert len(pairs) == lcs_lengths[-1, -1] and all(
        item[i] == window[j] for i, j in pairs
    )
    assert all(a < c and b < d for (a, b), (c, d) in itertools.pairwise(pairs))


def test_singular_values_match_dense_svd(spark):
    rng = random.Random(0)
    texts = [" ".join(rng.choices(words(seed % 5, 25), k=90)) for seed in range(150)]
    space = fit_latent_space(
        create_corpus(spark, enumerate(texts)), rank=5, power_iterations=2, terms=512
    )
    counts = Passages.cut(hash_words(texts, keep_punctuation=False), 512).times(
        np.eye(512)
    )[:, 1:]
    idf = np.log((2 + len(counts)) / (1 + (counts > 0).sum(axis=0)))
    assert space.idf[1:] == pytest.approx(idf)
    assert space.singular_values == pytest.approx(
        np.linalg.svdvals(counts * idf)[:5], rel=1e-3
    )


def test_classifies_each_match_kind(spark):
    item, answer = words(900, 48), ["forty", "two"]

    def mask_words(keep_offsets: set[int], period: int) -> list[str]:
        return [
            word if index % period in keep_offsets else "so"
            for index, word in enumerate(item)
        ]

    rows = [(doc_id, generate_prose(doc_id)) for doc_id in range(100, 400)]
    rows += [
        (1, hidden(1, [word.upper() + "," for word in item])),
        (2, hidden(3, mask_words({0, 1, 2, 3}, 5))),
        (3, hidden(5, mask_words({0, 1, 2}, 5) + answer)),
        (4, hidden(7, mask_words({0, 1, 2}, 5))),
        (5, hidden(9, item[:20])),
        (6, hidden(11, item[::-1] + answer)),
    ]
    matches = find_matches(
        create_corpus(spark, rows),
        spark.createDataFrame([(7, " ".join(item), "Forty-two.")], ITEMS_SCHEMA),
    )
    expected = [
        (1, 7, "verbatim", False),
        (2, 7, "edited", False),
        (3, 7, "paraphrase", True),
        (5, 7, "excerpt", False),
    ]
    assert_rows_equal(
        matches.select("doc_id", "item_id", "kind", "answer_found"), expected
    )
    assert_rows_equal(
        matches.filter("doc_id = 1").select("first_word", "end_word"), [(70, 118)]
    )


def test_cosine_search_recall_against_exhaustive_alignment(spark):
    rng = random.Random(0)
    items = [words(900 + item_id, 20 + 4 * item_id) for item_id in range(10)]
    rows = [(doc_id, generate_prose(doc_id)) for doc_id in range(1000, 1300)]
    for doc_id in range(300):
        leaked_words = list(items[doc_id % 10])
        for index in rng.sample(
            range(len(leaked_words) - 3), len(leaked_words) * (doc_id % 3) // 5
        ):
            leaked_words[index] = words(rng.randrange(1 << 30), 1)[0]
        rows.append(
            (
                doc_id,
                hidden(
                    2 * doc_id,
                    leaked_words if doc_id % 3 else leaked_words[:16],
                    rng.randrange(40, 100),
                ),
            )
        )
    docs = create_corpus(spark, rows)
    benchmark = spark.createDataFrame(
        [(item_id, " ".join(item), None) for item_id, item in enumerate(items)],
        ITEMS_SCHEMA,
    )
    space = fit_latent_space(docs)

    matched_pairs = {
        row[:2] for row in find_matches(docs, benchmark, space=space).collect()
    }
    exhaustive_matches = find_matches(
        docs, benchmark, MatchCriteria(min_cosine=-1), space=space
    ).collect()
    assert matched_pairs <= {row[:2] for row in exhaustive_matches}
    for kind in ("edited", "paraphrase", "excerpt"):
        recalled = [
            row[:2] in matched_pairs for row in exhaustive_matches if row.kind == kind
        ]
        assert len(recalled) > 30 and np.mean(recalled) >= 0.9, kind


def test_handles_edge_case_rows_with_multi_block_benchmark(spark):
    suffix, middle, prefix = (
        " ".join(part)
        for part in (words(4, 60_000)[-20:], words(5, 80)[40:], words(7, 30))
    )
    items = [
        (1, suffix, None),
        (2, middle, ""),
        (None, prefix, None),
        (4, None, None),
        (5, "", ""),
        (6, "the", None),
    ]
    docs = create_corpus(spark, make_edge_case_rows())
    report = summarize_matches(
        docs,
        find_matches(docs, spark.createDataFrame(items, ITEMS_SCHEMA), block_chars=200),
    )
    clean = [(doc_id, False, None) for doc_id in (1, 2, 3, -8)]
    contaminated = [
        (4, True, 1),
        (5, True, 2),
        (5, True, 2),
        (6, True, 2),
        (None, True, None),
    ]
    assert_rows_equal(
        report.select("doc_id", "contaminated", "item_id"), clean + contaminated
    )


def test_empty_inputs_return_no_matches(spark):
    benchmark = spark.createDataFrame([(1, generate_prose(1), None)], ITEMS_SCHEMA)
    assert find_matches(create_corpus(spark, []), benchmark).collect() == []
    assert find_matches(create_corpus(spark, [(1, None)]), benchmark).collect() == []
    assert (
        find_matches(
            create_corpus(spark, [(1, generate_prose(1))]), benchmark.limit(0)
        ).collect()
        == []
    )
    assert (
        find_matches(create_corpus(spark, [(1, generate_prose(1))]), benchmark).count()
        == 1
    )


def test_query_flags_exactly_the_documents_containing_a_benchmark_item(
    spark, sample_dir
):
    def normalize(text: str) -> str:
        return " " + " ".join(re.findall(r"[^\W_]+", text.casefold())) + " "

    docs, benchmark = (
        table.collect()
        for table in read_tables(spark, sample_dir, "documents", "benchmark")
    )
    items = [normalize(item.text) for item in benchmark]
    expected = [
        (doc.doc_id, any(map(normalize(doc.text).__contains__, items))) for doc in docs
    ]
    assert_rows_equal(
        queries.latent_decontamination(spark, sample_dir).select(
            "doc_id", "contaminated"
        ),
        expected,
    )
