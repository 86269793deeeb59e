"""Decision lists learned by sequential covering, with rules grown by FOIL gain and pruned on a holdout set.

Implements incremental reduced error pruning (Fürnkranz and Widmer 1994; Cohen 1995).
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

_PRUNING_SHARE = 1 / 3


@dataclass(frozen=True)
class Threshold:
    """A condition on one feature: ``statistic > value`` if ``above`` is true, otherwise ``statistic <= value``."""

    statistic: str
    above: bool
    value: float

    def holds(self, features: Mapping[str, Column | np.ndarray]) -> Column | np.ndarray:
        """Evaluate the condition on Spark columns or NumPy arrays."""
        feature = features[self.statistic]
        return feature > self.value if self.above else feature <= self.value

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.value!r}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of thresholds, with the number of examples it covered and how many of those were positive."""

    thresholds: tuple[Threshold, ...]
    n_covered: int = 0
    n_flagged: int = 0

    def __str__(self) -> str:
        return " AND ".join(map(str, self.thresholds))


def first_match(rules: Sequence[Rule], features: Mapping[str, Column]) -> Column:
    """Build a ``CASE WHEN`` expression that returns the first matching rule as a string, or null if none matches."""
    case_expr = when(lit(False), lit(""))
    for rule in rules:
        case_expr = case_expr.when(
            _apply_thresholds(rule.thresholds, features, lit(True)), str(rule)
        )
    return case_expr


def learn_rules(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    min_precision: float = 0.8,
    min_support: int = 3,
) -> list[Rule]:
    """Learn rules that predict the positive examples, fitting each to the examples not covered by earlier rules.

    Learning stops at the first rule that covers fewer than ``min_support`` positive examples or whose precision is
    below ``min_precision``. Ties between thresholds are broken by the widest gap between feature values, then by
    feature order.
    """
    rules = []
    remaining = np.ones(len(labels), bool)
    rng = np.random.default_rng(0)
    while (labels & remaining).sum() >= min_support:
        holdout = np.zeros(len(labels), bool)
        for indices in np.flatnonzero(remaining & labels), np.flatnonzero(
            remaining & ~labels
        ):
            holdout[rng.permutation(indices)[: int(len(indices) * _PRUNING_SHARE)]] = (
                True
            )
        thresholds = _prune_rule(
            _grow_rule(features, labels, remaining & ~holdout),
            features,
            labels,
            holdout,
        )
        covered = _apply_thresholds(thresholds, features, remaining)
        rule = Rule(tuple(thresholds), int(covered.sum()), int(labels[covered].sum()))
        if not thresholds or rule.n_flagged < max(
            min_support, min_precision * rule.n_covered
        ):
            break
        rules.append(rule)
        remaining = remaining & ~covered
    return rules


def _apply_thresholds(
    thresholds: Sequence[Threshold], features: Mapping, mask: Column | np.ndarray
) -> Column | np.ndarray:
    for threshold in thresholds:
        mask = mask & threshold.holds(features)
    return mask


def _grow_rule(
    features: Mapping[str, np.ndarray], labels: np.ndarray, covered: np.ndarray
) -> list[Threshold]:
    """Greedily add the highest-gain threshold until only positives are covered or no split has a positive gain."""
    thresholds = []
    while 0 < labels[covered].sum() < covered.sum():
        splits = [
            split
            for name in features
            for split in _best_splits(name, features[name][covered], labels[covered])
        ]
        if not splits:
            break
        thresholds.append(max(splits, key=lambda split: split[0])[1])
        covered = covered & thresholds[-1].holds(features)
    return thresholds


def _best_splits(
    name: str, values: np.ndarray, labels: np.ndarray
) -> list[tuple[tuple[float, float], Threshold]]:
    """Return the best split in each direction that has a positive gain, as ``((gain, normalised gap), threshold)``."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    n_below = np.cumsum(np.bincount(inverse))[:-1]
    n_positive_below = np.cumsum(np.bincount(inverse, labels))[:-1]
    counts_by_direction = {
        False: (n_positive_below, n_below),
        True: (labels.sum() - n_positive_below, len(values) - n_below),
    }
    splits = []
    for above, (n_positive, n_covered) in counts_by_direction.items():
        gains = n_positive * np.log2(
            np.maximum(n_positive, 1) / n_covered / labels.mean()
        )
        if gains.max(initial=0) > 0:
            low, high = unique_values[gains.argmax() :][:2].tolist()
            score = (gains.max(), (high - low) / values.std())
            splits.append((score, Threshold(name, above, _round_between(low, high))))
    return splits


def _round_between(low: float, high: float) -> float:
    """Return a value near the midpoint with the fewest significant digits, to keep rules readable."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (
            value
            for value in candidates
            if abs(value - midpoint) <= (high - low) / 8 and value < high
        ),
        low,
    )


def _prune_rule(
    thresholds: list[Threshold],
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    holdout: np.ndarray,
) -> list[Threshold]:
    """Return the shortest prefix of a rule that minimises errors on the holdout set."""

    def score_prefix(length: int) -> int:
        covered = _apply_thresholds(thresholds[:length], features, holdout)
        return 2 * labels[covered].sum() - covered.sum()

    return thresholds[: max(range(1, len(thresholds) + 1), key=score_prefix, default=0)]
