"""An interpretable, rule-based quality classifier (RuleFit; Friedman and Popescu, 2008).

Shallow boosted trees are trained on text statistics from a bounded sample of labelled documents. Each root-to-node path
is a conjunctive rule. Lasso logistic regression selects a sparse subset, which is compiled into one column expression.
Scoring is a single pass with no Python UDFs or shuffle, and computes only the statistics that the rules reference.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, lit, when

from quayload.llm.frames import unique_column_name, sample_labelled_docs
from quayload.llm.logistic import fit_lasso, sigmoid
from quayload.llm.text_statistics import SIGNALS, required_counts, signal, with_counts

# repeat_word_share costs as much as all other signals combined and is redundant with the distinct word and line ratios.
FEATURES = tuple(name for name in SIGNALS if name != "repeat_word_share")

_LEARNING_RATE = 0.5
_ROWS_PER_TREE = 8000
_MIN_LEAF_ROWS = 2


class Condition(NamedTuple):
    """A threshold predicate on a signal: ``>`` if ``above`` is true, otherwise ``<=``."""

    signal: str
    above: bool
    threshold: float

    def holds(self, value: Column | np.ndarray) -> Column | np.ndarray:
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.signal} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model whose log-odds of label 1 are the intercept plus the weights of all matching rules."""

    intercept: float
    rules: tuple[tuple[Rule, float], ...] = ()

    def compile(self, counts: Column) -> Column:
        """Build a column expression for the probability of label 1 from a struct of text counts."""
        log_odds = lit(self.intercept)
        for rule, weight in self.rules:
            matches = reduce(
                operator.and_,
                (
                    condition.holds(signal(counts, condition.signal))
                    for condition in rule
                ),
            )
            log_odds += when(matches, weight).otherwise(0.0)
        return 1 / (1 + exp(-log_odds))

    def score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add the probability of label 1 to ``docs`` as ``output_col``, replacing any existing column of that name.

        A score depends only on the row's full text, so duplicate rows get equal scores, as do null and empty texts.
        """
        used_signals = sorted(
            {
                "words",
                *(condition.signal for rule, _ in self.rules for condition in rule),
            }
        )
        counts_col = unique_column_name(docs, "counts")
        docs_with_counts = with_counts(docs, required_counts(used_signals), counts_col)
        return docs_with_counts.withColumn(
            output_col, self.compile(col(counts_col))
        ).drop(counts_col)

    def __str__(self) -> str:
        lines = [
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in self.rules
        ]
        return "\n".join([f"{self.intercept:+.2f} always", *lines])


def train(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 30_000,
    trees: int = 60,
    depth: int = 3,
    penalty: float = 5e-4,
    seed: int = 0,
) -> RuleEnsemble:
    """Train on up to ``max_rows`` documents labelled 0 or 1 in ``labels`` (``doc_id``, ``label``).

    A higher ``penalty`` selects fewer rules. Null labels and ids are ignored, and duplicate ids count once. If the
    sample is empty or contains only one class, the model predicts the smoothed positive rate for every document.
    """
    sample = with_counts(
        sample_labelled_docs(docs, labels, max_rows, seed),
        required_counts(FEATURES),
        "counts",
    )
    example = array(
        col("label").cast("double"), *[signal(col("counts"), name) for name in FEATURES]
    )
    rows = sorted(sample.groupBy("doc_id").agg(F.min(example)).collect())
    train_data = np.array([values for _, values in rows]).reshape(-1, len(FEATURES) + 1)
    return fit_rules(
        train_data[:, 1:],
        train_data[:, 0],
        trees=trees,
        depth=depth,
        penalty=penalty,
        seed=seed,
    )


def fit_rules(
    values: np.ndarray,
    labels: np.ndarray,
    *,
    trees: int,
    depth: int,
    penalty: float,
    seed: int,
) -> RuleEnsemble:
    """Fit an ensemble to a matrix with one row per example and one column for each of the ``FEATURES``."""
    n_pos = float(labels.sum())
    paths = (
        _boosted_paths(values, labels, trees, depth, np.random.default_rng(seed))
        if 0 < n_pos < len(labels)
        else ()
    )
    # Deduplicate rules that match the same examples, keeping the shortest.
    rules_by_mask = {
        np.packbits(_rule_mask(rule, values)).tobytes(): rule
        for rule in sorted(paths, key=len, reverse=True)
    }
    if not rules_by_mask:
        return RuleEnsemble(math.log((n_pos + 1) / (len(labels) - n_pos + 1)))
    rules = list(rules_by_mask.values())
    design_matrix = np.column_stack([_rule_mask(rule, values) for rule in rules])
    intercept, weights = fit_lasso(
        design_matrix, labels, penalty * np.sqrt([len(rule) for rule in rules])
    )
    selected_indices = np.argsort(-np.abs(weights), kind="stable")[
        : np.count_nonzero(weights)
    ]
    return RuleEnsemble(
        intercept,
        tuple((rules[index], float(weights[index])) for index in selected_indices),
    )


def _rule_mask(rule: Rule, values: np.ndarray) -> np.ndarray:
    return np.logical_and.reduce(
        [
            condition.holds(values[:, FEATURES.index(condition.signal)])
            for condition in rule
        ]
    )


def _boosted_paths(
    values: np.ndarray,
    labels: np.ndarray,
    trees: int,
    depth: int,
    rng: np.random.Generator,
) -> Iterator[Rule]:
    """Fit gradient-boosted trees with row and feature subsampling, and yield every root-to-node path."""
    log_odds = np.full(len(labels), math.log(labels.mean() / (1 - labels.mean())))
    for _ in range(trees):
        residual = labels - sigmoid(log_odds)
        sampled_rows = rng.integers(len(labels), size=min(len(labels), _ROWS_PER_TREE))
        features = rng.permutation(len(FEATURES))[: len(FEATURES) // 2]
        paths = list(
            _grow_tree(
                (), values[sampled_rows], residual[sampled_rows], features, depth
            )
        )
        for leaf in sorted(set(paths) - {path[:-1] for path in paths}):
            mask = _rule_mask(leaf, values)
            log_odds[mask] += 4 * _LEARNING_RATE * residual[mask].mean()
        yield from paths


def _grow_tree(
    path: Rule,
    values: np.ndarray,
    residual: np.ndarray,
    features: Sequence[int],
    depth: int,
) -> Iterator[Rule]:
    if len(path) == depth or len(residual) < 2 * _MIN_LEAF_ROWS:
        return
    gain, threshold, feature = max(
        (*_find_best_split(values[:, feature], residual), feature)
        for feature in features
    )
    if gain <= 1e-9:
        return
    for above in (False, True):
        condition = Condition(FEATURES[feature], above, threshold)
        mask = condition.holds(values[:, feature])
        yield (*path, condition)
        yield from _grow_tree(
            (*path, condition), values[mask], residual[mask], features, depth
        )


def _find_best_split(values: np.ndarray, residual: np.ndarray) -> tuple[float, float]:
    """Return the best split's reduction in squared error and its threshold, the midpoint of two adjacent values."""
    order = np.argsort(values, kind="stable")
    values = values[order]
    left_sum = np.cumsum(residual[order] - residual.mean())[:-1]
    n_left = np.arange(1, len(values))
    n_right = len(values) - n_left
    is_valid = (values[:-1] < values[1:]) & (
        np.minimum(n_left, n_right) >= _MIN_LEAF_ROWS
    )
    gains = np.where(is_valid, left_sum**2 * len(values) / (n_left * n_right), 0.0)
    best_idx = gains.argmax()
    return float(gains[best_idx]), float(values[best_idx : best_idx + 2].mean())
