"""Learn an ordered list of threshold rules by sequential covering, based on Cohen's RIPPER (ICML 1995).

Each rule is grown on two thirds of the examples not covered by earlier rules, adding one condition at a time by FOIL
information gain, then pruned on the remaining third. The model is human-readable and runs as one ``CASE`` expression.
"""

import functools
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

# Margins between a split and the negative examples, in standard deviations, tried in order. Without a margin, a small
# sample yields thresholds very close to the negatives, which causes false positives on similar unseen examples.
SPLIT_MARGINS = (2.0, 0.0)


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the condition on either a pandas DataFrame or a mapping of Spark columns."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _rule_coverage_mask(rule: Rule, features):
    return functools.reduce(
        operator.and_, (condition.holds(features) for condition in rule)
    )


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of rules in which the first rule whose conditions all hold fires."""

    rules: Sequence[Rule] = ()

    def descriptions(self) -> list[str]:
        return [" AND ".join(map(str, rule)) for rule in self.rules]

    def fired(self, features: Mapping[str, Column]) -> Column:
        """Return the description of the first matching rule, or null if none matches."""
        case_expr = when(lit(False), lit(""))
        for rule, description in zip(self.rules, self.descriptions()):
            case_expr = case_expr.when(_rule_coverage_mask(rule, features), description)
        return case_expr


def _find_best_condition(
    features: pd.DataFrame, target: np.ndarray, margin: float
) -> Condition | None:
    """Find the condition with the highest gain, splitting midway between two values. Ties go to the widest gap."""
    best, best_score = None, (1e-9, 0.0)
    for name in features:
        for above in (True, False):
            values = features[name].to_numpy()
            values = (
                values + ~target * (1 if above else -1) * margin * values[~target].std()
            )
            order = np.argsort(-values if above else values, kind="stable")
            values = values[order]
            true_positives = np.cumsum(target[order])
            splits = np.flatnonzero(
                (values[:-1] != values[1:]) & (true_positives[:-1] > 0)
            )
            if len(splits):
                gains = true_positives[splits] * np.log2(
                    true_positives[splits] / (splits + 1) / target.mean()
                )
                last_covered, first_uncovered = values[splits[gains.argmax()] :][:2]
                score = (
                    gains.max(),
                    abs(last_covered - first_uncovered) / values.std(),
                )
                if score > best_score:
                    best = Condition(
                        name, above, float(last_covered + first_uncovered) / 2
                    )
                    best_score = score
    return best


def _grow_rule(features: pd.DataFrame, target: np.ndarray, margin: float) -> Rule:
    rule = ()
    while (
        target.any()
        and not target.all()
        and (condition := _find_best_condition(features, target, margin))
    ):
        covered = condition.holds(features).to_numpy()
        rule = (*rule, condition)
        features = features[covered]
        target = target[covered]
    return rule


def _prune_rule(rule: Rule, features: pd.DataFrame, target: np.ndarray) -> Rule:
    """Prune a rule to the shortest prefix that maximizes true positives minus false positives on the holdout set."""

    def score_prefix(prefix: Rule) -> int:
        covered_labels = target[_rule_coverage_mask(prefix, features)]
        return 2 * covered_labels.sum() - len(covered_labels)

    best_prefix = max(
        (rule[:length] for length in range(1, len(rule) + 1)), key=score_prefix
    )
    # Keep the last condition for each feature and direction, since it has the tightest threshold.
    return tuple(
        {
            (condition.feature, condition.above): condition for condition in best_prefix
        }.values()
    )


def learn_decision_list(
    features: pd.DataFrame,
    target: np.ndarray,
    min_support: int = 3,
    min_precision: float = 0.8,
) -> DecisionList:
    """Learn rules that cover the positive examples. The examples must be in random order.

    Training stops when no rule is found that covers ``min_support`` positives with a precision of ``min_precision``,
    so isolated label noise produces no rules. Single-class input yields an empty list.
    """

    def learn_next_rule() -> Rule:
        is_holdout = np.where(target, np.cumsum(target), np.cumsum(~target)) % 3 == 0
        for margin in SPLIT_MARGINS:
            if grown_rule := _grow_rule(
                features[~is_holdout], target[~is_holdout], margin
            ):
                pruned_rule = _prune_rule(
                    grown_rule, features[is_holdout], target[is_holdout]
                )
                covered_labels = target[_rule_coverage_mask(pruned_rule, features)]
                if covered_labels.sum() >= max(
                    min_support, min_precision * len(covered_labels)
                ):
                    return pruned_rule
        return ()

    rules = []
    while rule := learn_next_rule():
        rules.append(rule)
        uncovered = ~_rule_coverage_mask(rule, features).to_numpy()
        features, target = features[uncovered], target[uncovered]
    return DecisionList(tuple(rules))
