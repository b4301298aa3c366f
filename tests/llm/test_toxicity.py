"""Test the toxicity classifier's held-out accuracy and scoring formula. The toxic terms are synthetic."""

from __future__ import annotations

import numpy as np
import pytest

from quayload.llm import queries, toxicity
from quayload.llm.hashing import to_code_points
from quayload.llm.labels import TOXICITY
from quayload.llm.logistic import sigmoid
from quayload.sources.tables import read_table
from tests.helpers import assert_rows_equal
from tests.llm.corpus import make_edge_case_rows, create_corpus, generate_prose

LABELS_SCHEMA = "doc_id long, label int"


def compute_ngram_hashes(*texts: str) -> np.ndarray:
    return np.stack(list(toxicity.hashed_ngrams(*to_code_points(texts))))


@pytest.fixture(scope="module")
def model(spark) -> toxicity.ToxicityModel:
    rows = [
        (
            seed,
            f"{generate_prose(seed, 60)} {'zyxquoz ' * (seed % 2)}{generate_prose(-seed, 9)}",
        )
        for seed in range(100, 300)
    ]
    labels = [
        *((doc_id, doc_id % 2) for doc_id, _ in rows),
        (1, 0),
        (5, 0),
        (5, 0),
        (6, None),
        (None, 1),
        (999, 1),
    ]
    return toxicity.train(
        create_corpus(spark, rows + make_edge_case_rows()),
        spark.createDataFrame(labels, LABELS_SCHEMA),
        max_entries=3000,
    )


def test_classifies_held_out_documents(spark, sample_dir):
    labels = read_table(spark, sample_dir, "labels")
    held_out = (
        queries.ngram_toxicity(spark, sample_dir)
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    toxic_predictions, clean_predictions = (
        [row.predicted for row in held_out if row.toxic == label] for label in (1, 0)
    )
    assert np.mean(toxic_predictions) > 0.7 and np.mean(clean_predictions) < 0.02
    assert {row.doc_id for row in held_out}.isdisjoint(
        row.doc_id for row in TOXICITY.training_labels(labels).collect()
    )


def test_ngrams_do_not_cross_document_boundaries():
    texts = ["", "ab", "a longer text", ""]
    assert np.array_equal(
        compute_ngram_hashes(*texts),
        np.concatenate([compute_ngram_hashes(text) for text in texts], axis=1),
    )
    assert np.count_nonzero(compute_ngram_hashes("ab")) == 3


def test_log_count_ratios_use_relative_frequencies():
    ratios, evidence = toxicity.log_count_ratios(
        np.array([9000.0, 1000, 0]), np.array([90_000.0, 100, 9900])
    )
    assert ratios[:2] == pytest.approx([0, np.log(100)], abs=0.05) and ratios[2] < -5
    assert evidence[0] < 0.1 and min(evidence[1:]) > 1000


def test_detects_inflected_and_uppercase_forms(spark, model):
    rows = [
        (1, f"{generate_prose(1, 50)} ZYXQUOZ"),
        (2, f"{generate_prose(2, 30)} zyxquozzes"),
        (3, generate_prose(3, 50)),
        (4, generate_prose(4, 20_000)),
    ]
    scored = model.score(create_corpus(spark, rows)).selectExpr("doc_id", "score > 0.7")
    assert_rows_equal(scored, [(1, True), (2, True), (3, False), (4, False)])


def test_edge_case_scores_match_reference_formula(spark, model):
    coefficients = dict(
        zip(model.ngrams.tolist(), model.ratios * model.weights, strict=True)
    )

    def compute_expected_score(text: str) -> float:
        ngrams = compute_ngram_hashes(text)
        total = sum(coefficients.get(ngram, 0) for ngram in ngrams.ravel().tolist())
        return sigmoid(model.intercept + total * toxicity.length_scale(ngrams.shape[1]))

    actual = model.score(create_corpus(spark, make_edge_case_rows())).collect()
    assert len(actual) == len(make_edge_case_rows())
    assert dict(actual) == pytest.approx(
        {
            doc_id: compute_expected_score(text or "")
            for doc_id, text in make_edge_case_rows()
        },
        rel=1e-4,
    )
    assert model.score(create_corpus(spark, [])).collect() == []


@pytest.mark.parametrize(("marks", "share"), [([], 0.5), ([(1, 0), (2, 0)], 0.25)])
def test_predicts_smoothed_prior_when_a_class_is_missing(spark, marks, share):
    docs = create_corpus(spark, [(1, generate_prose(1)), (2, "")])
    assert_rows_equal(
        toxicity.train(docs, spark.createDataFrame(marks, LABELS_SCHEMA)).score(docs),
        [(1, share), (2, share)],
    )
