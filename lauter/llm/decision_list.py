"""Ordered threshold rules, learned by sequential covering (Fürnkranz and Widmer, ICML 1994).

Each rule is grown on two thirds of the examples, one threshold at a time, and pruned on the other
third. The examples that it covers are removed before the next rule is grown.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

from lauter.functions.columns import all_of

Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Threshold:
    """The condition that a feature is above a value, or that it is not."""

    feature: str
    above: bool
    value: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.value}"

    def holds(self, features: Examples | Mapping[str, Column]) -> np.ndarray | Column:
        """The condition on arrays of examples, or as an expression on columns."""
        values = features[self.feature]
        return values > self.value if self.above else values <= self.value


Rule = tuple[Threshold, ...]


@dataclass(frozen=True)
class DecisionList:
    """Conjunctions of thresholds that each pick out the positive class, in their order."""

    rules: tuple[Rule, ...] = ()

    @classmethod
    def learn(
        cls,
        examples: Examples,
        positive: np.ndarray,
        least_precision: float = 0.8,
        least_support: int = 3,
    ) -> "DecisionList":
        """Add rules until the next is too weak.

        A rule must cover ``least_support`` positive examples, and reach ``least_precision`` both on
        those that it was grown on and on those held out. Without examples of both classes there are
        no rules. Equal gains go to the earlier feature, so the same examples give the same list.
        """
        held_out = np.arange(len(positive)) % 3 == 2
        uncovered = np.ones(len(positive), bool)
        rules = []
        while grown := _grow_rule(examples, positive, uncovered & ~held_out):
            rule = _prune_rule(grown, examples, positive, uncovered & held_out)
            covered = uncovered & _covers(rule, examples)
            parts = (positive[covered & held_out], positive[covered & ~held_out])
            precise = all(
                len(part) and part.mean() >= least_precision for part in parts
            )
            if not precise or positive[covered].sum() < least_support:
                break
            rules.append(rule)
            uncovered &= ~covered
        return cls(tuple(rules))

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """A ``CASE`` expression for the text of the first rule that holds; null if none does."""
        case = when(lit(False), lit(None).cast("string"))
        for rule in self.rules:
            case = case.when(_covers(rule, features), " and ".join(map(str, rule)))
        return case


def _covers(
    rule: Sequence[Threshold], features: Examples | Mapping[str, Column]
) -> np.ndarray | Column:
    return all_of(threshold.holds(features) for threshold in rule)


def _grow_rule(examples: Examples, positive: np.ndarray, covered: np.ndarray) -> Rule:
    """Add the threshold with the best gain until no negative example is left or none helps."""
    rule: list[Threshold] = []
    while 0 < positive[covered].sum() < covered.sum():
        options = [
            _find_best_threshold(name, above, values[covered], positive[covered])
            for name, values in examples.items()
            for above in (True, False)
        ]
        gain, threshold = max(options, key=lambda option: option[0])
        if gain <= 0:
            break
        rule.append(threshold)
        covered = covered & threshold.holds(examples)
    return tuple(rule)


def _find_best_threshold(
    name: str, above: bool, values: np.ndarray, positive: np.ndarray
) -> tuple[float, Threshold | None]:
    """The cut with the highest FOIL gain: positives kept, times the rise in log precision."""
    levels, level_of = np.unique(values, return_inverse=True)
    if len(levels) < 2:
        return 0.0, None
    kept = np.cumsum(np.bincount(level_of))[:-1]
    hits = np.cumsum(np.bincount(level_of, positive))[:-1]
    if above:
        kept = len(values) - kept
        hits = positive.sum() - hits
    gains = hits * np.log(np.maximum(hits, 1) / kept / positive.mean())
    best = int(np.argmax(gains))
    return gains[best], Threshold(
        name, above, _round_number_between(*levels[best : best + 2])
    )


def _round_number_between(low: float, high: float) -> float:
    """The number with the fewest digits in the middle half of the gap."""
    middle = (low + high) / 2
    rounded = (float(f"{middle:.{digits}g}") for digits in range(1, 18))
    inside = (
        one for one in rounded if abs(one - middle) <= (high - low) / 4 and one < high
    )
    return next(inside, float(low))


def _prune_rule(
    rule: Rule, examples: Examples, positive: np.ndarray, held_out: np.ndarray
) -> Rule:
    """The shortest beginning of the rule that gets the most held-out examples right."""

    def merit(beginning: Rule) -> int:
        covered = positive[held_out & _covers(beginning, examples)]
        return 2 * covered.sum() - len(covered)

    return max((rule[:length] for length in range(1, len(rule) + 1)), key=merit)
