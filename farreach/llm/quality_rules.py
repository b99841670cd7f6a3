"""A quality filter that people can read: an ordered list of threshold rules, learned from labelled documents.

Rules are found by sequential covering with reduced-error pruning (Fürnkranz and Widmer, 1994; Cohen, 1995), and
applied as one ``CASE WHEN`` expression. Judging a corpus needs neither Python on the executors nor a shuffle.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farreach.llm.statistics import (
    FEATURES,
    TrainingExamples,
    feature,
    collect_quality_examples,
    compute_text_counts,
)

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Every third example of each class is kept from growing a rule, and prunes it.
_PRUNING_STRIDE = 3


class Condition(NamedTuple):
    """A feature lies above a threshold, or does not."""

    name: str
    above: bool
    threshold: float

    def test(self, values):
        """The outcome for the feature's values, given as an array or as a column."""
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.name} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Rules that each reject the documents that meet all their conditions. The first that applies is the reason."""

    rules: tuple[Rule, ...] = ()

    def reason(self) -> Column:
        """Why a row of ``text_counts`` is rejected, or null. The two fixed rules come before the learned ones."""
        reason = F.when(_is_too_short(), "too short").when(
            _is_repetitive(), "repetitive"
        )
        for rule in self.rules:
            applies = reduce(
                and_, [condition.test(feature(condition.name)) for condition in rule]
            )
            reason = reason.when(applies, " and ".join(map(str, rule)))
        return reason


def learn_rules(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    min_precision: float = 0.8,
) -> DecisionList:
    """Learn from at most ``max_rows`` documents that have a ``quality`` in ``labels``, where 1 is good.

    Documents that the fixed rules reject teach nothing and are left out. Without bad examples the list is empty.
    """
    return fit_decision_list(
        collect_quality_examples(documents, labels, max_rows, ~_fails_base_rules()),
        min_precision,
    )


def apply_quality_rules(documents: DataFrame, rules: DecisionList) -> DataFrame:
    """Per row, ``doc_id``, the counts of ``text_counts``, ``base_failed`` by a fixed rule, ``kept`` and ``reason``.

    Null and empty texts have no words, so they are too short. Long texts are counted whole. Each row is judged alone,
    other columns are ignored, and no rows give no rows.
    """
    judged = compute_text_counts(documents, "doc_id").withColumns(
        {"base_failed": _fails_base_rules(), "reason": rules.reason()}
    )
    return judged.withColumn("kept", F.col("reason").isNull())


def filter_documents(documents: DataFrame, rules: DecisionList) -> DataFrame:
    """The rows that no rule rejects, with all their columns unchanged. Null and empty texts go."""
    counted = compute_text_counts(
        documents.select(F.struct("*").alias("row"), "text"), "row"
    )
    return counted.filter(rules.reason().isNull()).select("row.*")


def fit_decision_list(
    examples: TrainingExamples, min_precision: float = 0.8, min_share: float = 0.002
) -> DecisionList:
    """Grow and prune a rule, set aside what it covers, and go on until a rule is not worth keeping.

    A rule must catch ``min_share`` of all examples, two at least, and be right in ``min_precision`` of its cases,
    both overall and among those that it was not grown on.
    """
    features, bad = examples.features, ~examples.good
    min_caught = max(2, min_share * len(bad))
    rules = []
    while bad.any():
        pruning = np.where(bad, bad.cumsum(), (~bad).cumsum()) % _PRUNING_STRIDE == 0
        rule = _prune_rule(
            _grow_rule(features[~pruning], bad[~pruning]),
            features[pruning],
            bad[pruning],
        )
        covered = _coverage_mask(rule, features)
        precise = all(
            bad[part].sum() >= min_precision * part.sum()
            for part in (covered, covered & pruning)
        )
        if not rule or not precise or bad[covered].sum() < min_caught:
            break
        rules.append(rule)
        features, bad = features[~covered], bad[~covered]
    return DecisionList(tuple(rules))


def _grow_rule(features: np.ndarray, bad: np.ndarray) -> Rule:
    """Add the most informative condition until no good example is left or nothing helps."""
    rule = ()
    while not bad.all() and (condition := _find_best_condition(features, bad)):
        rule = (*rule, condition)
        covered = _coverage_mask((condition,), features)
        features, bad = features[covered], bad[covered]
    return rule


def _find_best_condition(features: np.ndarray, bad: np.ndarray) -> Condition | None:
    """The threshold of highest FOIL gain. Of equally good ones, that in the widest gap between examples wins."""
    offers = []
    for name, values in zip(FEATURES, features.T):
        levels, level = np.unique(values, return_inverse=True)
        if len(levels) < 2:
            continue
        bad_below = np.bincount(level, bad).cumsum()[:-1]
        all_below = np.bincount(level).cumsum()[:-1]
        gaps = np.diff(levels) / (levels[-1] - levels[0])
        sides = (False, bad_below, all_below), (
            True,
            bad.sum() - bad_below,
            len(bad) - all_below,
        )
        for above, caught, covered in sides:
            gains = caught * np.log2(np.maximum(caught, 1) / covered / bad.mean())
            best = np.lexsort((gaps, gains))[-1]
            offers.append(
                (
                    gains[best],
                    gaps[best],
                    Condition(name, above, float(levels[best : best + 2].mean())),
                )
            )
    gain, _, condition = max(offers, default=(0, 0, None))
    return condition if gain > 0 else None


def _prune_rule(rule: Rule, features: np.ndarray, bad: np.ndarray) -> Rule:
    """The shortest beginning of the rule that catches the most bad examples beyond the good ones it costs."""
    beginnings = [rule[:length] for length in range(1, len(rule) + 1)]
    return max(
        beginnings,
        key=lambda part: np.where(bad, 1, -1)[_coverage_mask(part, features)].sum(),
        default=(),
    )


def _coverage_mask(rule: Rule, features: np.ndarray) -> np.ndarray:
    columns = dict(zip(FEATURES, features.T))
    return reduce(
        and_,
        [condition.test(columns[condition.name]) for condition in rule],
        np.ones(len(features), bool),
    )


def _is_too_short() -> Column:
    return F.col("n_words") < MIN_WORDS


def _is_repetitive() -> Column:
    return 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")


def _fails_base_rules() -> Column:
    return _is_too_short() | _is_repetitive()
