"""Test the rule ensemble's held-out accuracy and check that its compiled expression matches its rules."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from quayload.llm import queries
from quayload.llm.labels import QUALITY
from quayload.llm.logistic import fit_lasso, sigmoid
from quayload.llm.quality_classifier import (
    FEATURES,
    Condition,
    RuleEnsemble,
    fit_rules,
    train,
)
from quayload.sources.tables import read_table
from tests.helpers import assert_rows_equal
from tests.llm.corpus import (
    make_edge_case_rows,
    create_corpus,
    generate_prose,
    uses_python_udf,
    words,
)

LABELS_SCHEMA = "doc_id long, label int"


def test_classifies_held_out_documents(spark, sample_dir):
    labels = read_table(spark, sample_dir, "labels")
    scored = queries.rule_ensemble_quality(spark, sample_dir)
    held_out = scored.filter("held_out").join(labels, "doc_id").collect()
    assert sum(row.predicted == row.quality for row in held_out) > 0.95 * len(held_out)
    assert (
        scored.filter("held_out")
        .join(QUALITY.training_labels(labels), "doc_id")
        .isEmpty()
    )
    assert not uses_python_udf(scored)


def test_learns_conjunction_with_few_rules():
    features = np.random.default_rng(0).random((2000, len(FEATURES)))
    labels = ((features[:, 1] > 0.5) & (features[:, 2] <= 0.3)).astype(float)
    model = fit_rules(features, labels, trees=40, depth=3, penalty=2e-3, seed=0)
    (top_rule, _), *other_rules = model.rules
    assert {
        (condition.signal, condition.above, round(condition.threshold, 1))
        for condition in top_rule
    } == {
        (FEATURES[1], True, 0.5),
        (FEATURES[2], False, 0.3),
    }
    assert len(other_rules) < 10


def test_lasso_converges_to_optimum():
    rng = np.random.default_rng(1)
    design_matrix = rng.random((500, 12)) < 0.4
    labels = (
        rng.random(500) < sigmoid(3.0 * design_matrix[:, 0] - 2.0 * design_matrix[:, 1])
    ).astype(float)
    intercept, weights = fit_lasso(design_matrix, labels, np.full(12, 0.02))
    gradient = (
        design_matrix.T @ (sigmoid(intercept + design_matrix @ weights) - labels) / 500
    )
    assert gradient[weights != 0] == pytest.approx(
        -0.02 * np.sign(weights[weights != 0]), abs=1e-5
    )
    assert (
        np.all(np.abs(gradient[weights == 0]) <= 0.02) and np.count_nonzero(weights) < 6
    )


def test_compiled_rules_produce_expected_scores(spark):
    is_long = Condition("words", True, 2)
    has_few_capitals = Condition("capital_share", False, 0.5)
    model = RuleEnsemble(-1.0, (((is_long, has_few_capitals), 3.0), ((is_long,), 0.5)))
    scored = model.score(
        create_corpus(spark, [(1, "a b"), (2, "a b c"), (3, "A B c"), (4, None)])
    )
    log_odds = {1: -1.0, 2: 2.5, 3: -0.5, 4: -1.0}
    assert_rows_equal(
        scored.select("doc_id", "score"),
        [(doc_id, 1 / (1 + math.exp(-logit))) for doc_id, logit in log_odds.items()],
    )
    assert "+3.00 if words > 2 and capital_share <= 0.5" in str(model)


def test_trains_and_scores_on_edge_case_rows(spark):
    examples = [
        (100 + seed, generate_prose(seed) if seed % 2 else "## ".join(words(seed, 50)))
        for seed in range(40)
    ]
    labels = [
        *((doc_id, doc_id % 2) for doc_id, _ in examples),
        (1, 0),
        (5, 1),
        (5, 0),
        (6, None),
        (None, 1),
        (999, 0),
    ]
    docs = create_corpus(spark, [*make_edge_case_rows(), *examples])
    scored = train(docs, spark.createDataFrame(labels, LABELS_SCHEMA)).score(docs)
    rows = scored.collect()
    scores = {row.doc_id: row.score for row in rows}
    assert (
        scored.columns == docs.columns
        and len(rows) == docs.count()
        and all(row._counts == "mine" for row in rows)
    )
    assert scores[1] == scores[2] and scores[5] == scores[6] > 0.9 > 0.1 > scores[100]


@pytest.mark.parametrize(("marks", "share"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_predicts_smoothed_prior_when_a_class_is_missing(spark, marks, share):
    docs = create_corpus(spark, [(1, generate_prose(1)), (2, "")])
    model = train(docs, spark.createDataFrame(marks, LABELS_SCHEMA))
    assert_rows_equal(model.score(docs).select("score"), [(share,), (share,)])
    assert model.score(create_corpus(spark, [])).collect() == []


def test_training_sample_is_capped_at_max_rows(spark):
    docs = create_corpus(
        spark, [(seed, generate_prose(seed, 20)) for seed in range(50)]
    )
    model = train(docs, docs.select("doc_id", lit(1).alias("label")), max_rows=9)
    assert model.intercept == pytest.approx(math.log(10))
