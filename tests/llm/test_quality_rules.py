"""Test text counts against a brute-force reference and the label model against known accuracies."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from quayload.llm import queries
from quayload.llm.quality_rules import (
    ABSTAIN,
    BAD,
    BASE_COUNTS,
    GOOD,
    assess_quality,
    fit_label_model,
)
from quayload.llm.quality_rules_sql import BASE_TEXT_COUNTS
from quayload.llm.text_statistics import SIGNALS, required_counts, with_counts
from quayload.sources.tables import read_table
from tests.helpers import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import (
    make_edge_case_rows,
    create_corpus,
    generate_prose,
    uses_python_udf,
    words,
)


def compute_expected_base_counts(text: str | None) -> tuple:
    text = text or ""
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    counts = (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return (
        *counts,
        len(repeated_positions),
        len(tokens) < 20 or 100 * len(repeated_positions) > 30 * len(tokens),
    )


def test_base_counts_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "a ", "b\n", "#🙂\v", "\r\n", " "]
    random_texts = [
        "".join(rng.choices(fragments[: rng.randint(1, 7)], k=rng.randint(0, 90)))
        for _ in range(300)
    ]
    rows = [
        *make_edge_case_rows(),
        (9, "x " * 8),
        (10, "x " * 9),
        (11, "x " * 50_000),
        *enumerate(random_texts, start=20),
    ]
    assessed = assess_quality(create_corpus(spark, rows)).select(
        "doc_id", *BASE_COUNTS, "base_failed"
    )
    assert_rows_equal(
        assessed,
        [(doc_id, *compute_expected_base_counts(text)) for doc_id, text in rows],
    )


def test_query_matches_sql_and_labels(spark, sample_dir):
    assessed = queries.weak_quality_rules(spark, sample_dir)
    assert_matches_sql(
        assessed.select("doc_id", *BASE_COUNTS, "base_failed"),
        sample_dir,
        BASE_TEXT_COUNTS,
    )
    assert assessed.filter("base_failed AND kept").isEmpty()
    base_passed_rows = (
        assessed.filter("NOT base_failed")
        .join(read_table(spark, sample_dir, "labels"), "doc_id")
        .collect()
    )
    assert sum(row.kept == row.quality for row in base_passed_rows) > 0.98 * len(
        base_passed_rows
    )


def test_label_model_recovers_accuracies_without_labels():
    rng = random.Random(1)
    accuracies = (0.95, 0.9, 0.85, 0.75, 0.6)
    pattern_counts = Counter()
    for _ in range(20_000):
        true_label = GOOD if rng.random() < 0.7 else BAD
        votes = [
            (
                ABSTAIN
                if rng.random() < 0.2
                else true_label if rng.random() < accuracy else -true_label
            )
            for accuracy in accuracies
        ]
        pattern_counts[tuple(votes)] += 1
    model = fit_label_model(pattern_counts, len(accuracies))
    assert model.good_share == pytest.approx(0.7, abs=0.03)
    assert model.accuracy_on_good == pytest.approx(accuracies, abs=0.03)
    assert model.accuracy_on_bad == pytest.approx(accuracies, abs=0.07)


def test_tolerates_one_bad_vote_but_rejects_on_several(spark):
    hashtag_text = generate_prose(1).replace(" ", " #", 14)
    uppercase_rows = [
        (500 + seed, "!! ".join(words(seed, 80)).upper()) for seed in range(15)
    ]
    docs = create_corpus(
        spark,
        [
            *((seed, generate_prose(seed)) for seed in range(100)),
            (200, hashtag_text),
            *uppercase_rows,
        ],
    )
    assessed = {row.doc_id: row for row in assess_quality(docs).collect()}
    assert assessed[200].kept and assessed[200].votes.count(BAD) == 1
    assert {doc_id for doc_id, row in assessed.items() if not row.kept} == dict(
        uppercase_rows
    ).keys()


def test_keeps_all_documents_in_clean_corpus(spark):
    assert (
        assess_quality(
            create_corpus(
                spark, [(seed, generate_prose(seed, 60 + seed)) for seed in range(200)]
            )
        )
        .filter("NOT kept")
        .isEmpty()
    )


def test_empty_corpus_returns_no_rows(spark):
    assert assess_quality(create_corpus(spark, [])).collect() == []


def test_text_counts_use_no_python_udf(spark):
    assert not uses_python_udf(
        with_counts(create_corpus(spark, [(1, "a")]), required_counts(SIGNALS), "found")
    )
