"""Quality filtering by weak supervision.

Each rule votes a document good or bad, or abstains. Expectation-maximisation estimates the rules' accuracies from their
agreement, without labels (Dawid and Skene, 1979), and a document is kept if it is more likely good than bad.
Unlike a filter that requires every rule to pass, a single outlier signal does not automatically reject a document.

Texts are read once, never shuffled, and processed only with built-in functions. Fitting needs only the document count
per vote pattern, and there are at most ``3 ** len(rules)`` patterns regardless of corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, lit, when

from quayload.llm.frames import select_texts
from quayload.llm.text_statistics import required_counts, signal, with_counts
from quayload.session import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Priors on rule accuracy: a rule rarely rejects a good document and detects half of the bad ones. The prior's weight is
# a fraction of the corpus size, so that a corpus with no low-quality documents is not forced into two classes.
_BELIEVED_ON_GOOD = 0.95
_BELIEVED_ON_BAD = 0.5
_BELIEF_SHARE = 0.01
_MAX_STEPS, _TOLERANCE = 500, 1e-9


@dataclass(frozen=True)
class VotingRule:
    """A labelling function that votes good if a signal is within ``usual`` and bad if it is outside ``tolerated``.

    Both ranges are inclusive. The rule abstains in between, and on texts with fewer than ``min_words`` words.
    """

    signal: str
    usual: tuple[float, float]
    tolerated: tuple[float, float]
    min_words: int = 1

    def vote(self, counts: Column) -> Column:
        value = signal(counts, self.signal)
        return (
            when(counts["n_words"] < self.min_words, ABSTAIN)
            .when(value.between(*self.usual), GOOD)
            .when(value.between(*self.tolerated), ABSTAIN)
            .otherwise(BAD)
        )


PROSE_RULES = (
    VotingRule("mean_word_length", usual=(3.5, 6.5), tolerated=(3, 10)),
    VotingRule("symbols_per_word", usual=(0, 0.02), tolerated=(0, 0.1)),
    VotingRule("capital_share", usual=(0, 0.1), tolerated=(0, 0.3)),
    VotingRule("non_letter_share", usual=(0, 0.08), tolerated=(0, 0.2)),
    VotingRule(
        "stop_word_share", usual=(0.15, 0.6), tolerated=(0.08, 0.8), min_words=20
    ),
    VotingRule(
        "sentences_per_word", usual=(0.03, 0.2), tolerated=(0.015, 0.4), min_words=20
    ),
    VotingRule("distinct_word_share", usual=(0.3, 1), tolerated=(0.1, 1), min_words=20),
    VotingRule("dup_line_share", usual=(0, 0.1), tolerated=(0, 0.3)),
    VotingRule("repeat_word_share", usual=(0, 0.1), tolerated=(0, 0.25), min_words=20),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents, and each rule's accuracy on good and on bad documents."""

    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    def evidence(self) -> list[dict[int, float]]:
        """Return each rule's log-likelihood ratio (good vs. bad) per vote. Rules worse than chance contribute zero."""
        return [
            {
                GOOD: max(0.0, math.log(tpr / (1 - tnr))),
                ABSTAIN: 0.0,
                BAD: min(0.0, math.log((1 - tpr) / tnr)),
            }
            for tpr, tnr in zip(
                self.accuracy_on_good, self.accuracy_on_bad, strict=True
            )
        ]

    def prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is good, given its array of votes."""
        log_odds = lit(self.prior_log_odds())
        for i, weights in enumerate(self.evidence()):
            log_odds += (
                when(votes[i] == GOOD, weights[GOOD])
                .when(votes[i] == BAD, weights[BAD])
                .otherwise(0.0)
            )
        return 1 / (1 + exp(-log_odds))


def assess_quality(
    docs: DataFrame,
    rules: Sequence[VotingRule] = PROSE_RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, the ``BASE_COUNTS``, ``base_failed``, ``kept`` and scoring details for each row of ``docs``.

    ``base_failed`` flags texts that are too short or repetitive to keep regardless of the votes. ``votes`` has one
    entry per rule, and ``quality_probability`` is the resulting posterior. ``min_probability`` is inclusive.

    Null and empty texts have counts of 0, get no votes and fail the base checks. Long texts are not truncated. Duplicate
    rows and null ids are assessed like any other, other columns are ignored, and empty input returns no rows.
    """
    count_names = [*BASE_COUNTS, *required_counts(rule.signal for rule in rules)]
    counts = col("counts")
    doc_votes = materialize(
        with_counts(select_texts(docs), count_names, "counts").select(
            "doc_id",
            *[counts[name].alias(name) for name in BASE_COUNTS],
            array(*[rule.vote(counts) for rule in rules])
            .cast("array<tinyint>")
            .alias("votes"),
        )
    )
    pattern_counts = {
        tuple(votes): count
        for votes, count in doc_votes.groupBy("votes").count().collect()
    }
    probability = fit_label_model(pattern_counts, len(rules)).posterior(col("votes"))
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return doc_votes.select(
        "doc_id",
        *BASE_COUNTS,
        base_failed.alias("base_failed"),
        (~base_failed & (probability >= min_probability)).alias("kept"),
        probability.alias("quality_probability"),
        "votes",
    )


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int], rule_count: int
) -> LabelModel:
    """Estimate the rules' accuracies from the document count of each vote pattern."""
    patterns = sorted(pattern_counts.items())
    model = LabelModel(
        0.5, (_BELIEVED_ON_GOOD,) * rule_count, (_BELIEVED_ON_BAD,) * rule_count
    )
    posteriors = _e_step(model, patterns)
    for _ in range(_MAX_STEPS):
        model = _m_step(patterns, posteriors, rule_count)
        prev_posteriors, posteriors = posteriors, _e_step(model, patterns)
        if all(
            abs(old - new) < _TOLERANCE
            for old, new in zip(prev_posteriors, posteriors, strict=True)
        ):
            break
    return model


def _e_step(
    model: LabelModel, patterns: Sequence[tuple[tuple[int, ...], int]]
) -> list[float]:
    evidence = model.evidence()
    prior = model.prior_log_odds()
    log_odds = (
        prior
        + sum(weights[vote] for weights, vote in zip(evidence, votes, strict=True))
        for votes, _ in patterns
    )
    return [(1 + math.tanh(logit / 2)) / 2 for logit in log_odds]


def _m_step(
    patterns: Sequence[tuple[tuple[int, ...], int]],
    posteriors: Sequence[float],
    rule_count: int,
) -> LabelModel:
    total = sum(count for _, count in patterns)
    prior_weight = max(2.0, _BELIEF_SHARE * total)
    good_counts = [
        (votes, count * p)
        for (votes, count), p in zip(patterns, posteriors, strict=True)
    ]
    bad_counts = [
        (votes, count * (1 - p))
        for (votes, count), p in zip(patterns, posteriors, strict=True)
    ]

    def estimate_accuracy(
        counts: Sequence[tuple[tuple[int, ...], float]],
        rule: int,
        label: int,
        prior: float,
    ) -> float:
        correct_votes = sum(weight for votes, weight in counts if votes[rule] == label)
        total_votes = sum(weight for votes, weight in counts if votes[rule] != ABSTAIN)
        return (correct_votes + prior_weight * prior) / (total_votes + prior_weight)

    return LabelModel(
        (sum(weight for _, weight in good_counts) + prior_weight / 2)
        / (total + prior_weight),
        tuple(
            estimate_accuracy(good_counts, rule, GOOD, _BELIEVED_ON_GOOD)
            for rule in range(rule_count)
        ),
        tuple(
            estimate_accuracy(bad_counts, rule, BAD, _BELIEVED_ON_BAD)
            for rule in range(rule_count)
        ),
    )
