"""Sparse rule ensembles (Friedman and Popescu, 2008), fitted in NumPy and applied as Spark columns.

Shallow boosted trees generate candidate rules: each path from a root is a conjunction of threshold
conditions. A lasso logistic regression then selects a sparse subset of the rules.
"""

import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_NUM_THRESHOLDS = 128
_MIN_ROWS_PER_LEAF = 3
_FEATURE_FRACTION = 0.6
_SHRINKAGE = 0.3
_RELAXATION = 0.1
_LASSO_ITERATIONS = 1000


class Condition(NamedTuple):
    """A threshold test on one feature: ``>`` if ``above`` is true, otherwise ``<=``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the condition on a dict of arrays or a struct column, both indexed by name."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


type Rule = tuple[Condition, ...]
type Features = dict[str, np.ndarray]


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log odds of label 1 as the intercept plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    @classmethod
    def fit(
        cls,
        features: Features,
        labels: np.ndarray,
        num_trees: int = 30,
        max_depth: int = 3,
        l1_penalty: float = 0.12,
    ) -> "RuleEnsemble":
        """Fit on 0/1 labels, falling back to the smoothed prior if either class is missing.

        ``l1_penalty`` is divided by the square root of the row count to scale with sampling noise.
        """
        prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        if len(np.unique(labels)) < 2:
            return cls(prior, {})
        rules_by_mask: dict[bytes, Rule] = {}
        for rule in sorted(
            _Booster(features, labels, prior).paths(num_trees, max_depth), key=len
        ):
            rules_by_mask.setdefault(
                np.packbits(_evaluate_rule(rule, features)).tobytes(), rule
            )
        rules = list(rules_by_mask.values())
        columns = [
            np.ones(len(labels), bool),
            *(_evaluate_rule(rule, features) for rule in rules),
        ]
        # Penalize longer rules slightly more to favor the simpler of two equally predictive rules.
        penalty_factors = np.array([0, *(1 + len(rule) / 10 for rule in rules)])
        penalties = penalty_factors * l1_penalty / np.sqrt(len(labels))
        design_matrix = np.column_stack(columns)
        coefficients = _fit_lasso(design_matrix, labels, penalties)
        # Relaxed lasso: L1 also shrinks the selected weights, so refit them with a weaker penalty.
        selected = (coefficients != 0) | (penalty_factors == 0)
        coefficients[selected] = _fit_lasso(
            design_matrix[:, selected], labels, penalties[selected] * _RELAXATION
        )
        intercept, *weights = coefficients.tolist()
        return cls(
            intercept, {rule: weight for rule, weight in zip(rules, weights) if weight}
        )

    def probability(self, features: Column) -> Column:
        """Return the probability of label 1 as a native Spark expression over a feature struct."""
        terms = [
            F.when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + F.exp(-_balanced_sum([F.lit(self.intercept), *terms])))

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        lines = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        ]
        return "\n".join([f"{self.intercept:+.3f}", *lines])


class _Booster:
    """Gradient-boosted trees with logistic loss and histogram-based split finding."""

    def __init__(self, features: Features, labels: np.ndarray, prior: float) -> None:
        self._features, self._labels = features, labels
        self._margins = np.full(len(labels), prior)
        quantile_levels = np.linspace(0, 1, _NUM_THRESHOLDS)
        self._bins = {
            name: np.searchsorted(np.quantile(values, quantile_levels), values)
            for name, values in features.items()
        }

    def paths(self, num_trees: int, max_depth: int) -> Iterator[Rule]:
        """Grow the trees and yield the decision path to every non-root node."""
        rng = np.random.default_rng(0)
        feature_names = list(self._features)
        for _ in range(num_trees):
            sampled_features = rng.permutation(feature_names)[
                : max(1, round(_FEATURE_FRACTION * len(feature_names)))
            ]
            yield from self._grow(
                (), np.arange(len(self._labels)), sampled_features.tolist(), max_depth
            )

    def _grow(
        self,
        path: Rule,
        rows: np.ndarray,
        feature_names: list[str],
        remaining_depth: int,
    ) -> Iterator[Rule]:
        probabilities = _sigmoid(self._margins[rows])
        residuals = self._labels[rows] - probabilities
        hessians = probabilities * (1 - probabilities)
        splits = [
            self._best_split(name, rows, residuals, hessians)
            for name in feature_names
            if remaining_depth
        ]
        gain, name, split_bin = max(splits, default=(0, "", 0))
        if gain <= residuals.sum() ** 2 / (hessians.sum() + 1):
            self._margins[rows] += _SHRINKAGE * residuals.sum() / (hessians.sum() + 1)
            return
        values = self._features[name][rows]
        above = self._bins[name][rows] > split_bin
        threshold = float(values[~above].max() + values[above].min()) / 2
        for side in (False, True):
            child_path = (*path, Condition(name, side, threshold))
            yield child_path
            yield from self._grow(
                child_path, rows[above == side], feature_names, remaining_depth - 1
            )

    def _best_split(
        self, name: str, rows: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
    ) -> tuple[float, str, int]:
        bins = self._bins[name][rows]
        cum_count, cum_residual, cum_hessian = (
            np.cumsum(np.bincount(bins, w)) for w in (None, residuals, hessians)
        )
        gains = cum_residual**2 / (cum_hessian + 1) + (
            cum_residual[-1] - cum_residual
        ) ** 2 / (cum_hessian[-1] - cum_hessian + 1)
        gains[np.minimum(cum_count, len(rows) - cum_count) < _MIN_ROWS_PER_LEAF] = 0
        return gains.max(), name, gains.argmax()


def _fit_lasso(
    design_matrix: np.ndarray, labels: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Minimize mean logistic loss plus weighted L1 penalties by accelerated proximal gradient.

    The first column is the intercept. Duplicate rows are merged and columns centered for speed.
    """
    packed_rows = np.packbits(design_matrix, axis=1)
    _, unique_indices, group_ids = np.unique(
        packed_rows, return_index=True, return_inverse=True, axis=0
    )
    sample_weights = np.bincount(group_ids) / len(labels)
    positive_weights = np.bincount(group_ids, labels) / len(labels)
    means = np.append(0, design_matrix[:, 1:].mean(axis=0))
    matrix = np.subtract(design_matrix[unique_indices], means, dtype=np.float32)
    matrix *= np.sqrt(sample_weights)[:, None]
    step_size = 4 / np.linalg.eigvalsh(matrix.T @ matrix)[-1]
    matrix /= np.sqrt(sample_weights)[:, None]
    weights = lookahead = np.zeros(len(penalties))
    for iteration in range(_LASSO_ITERATIONS):
        errors = (
            sample_weights * _sigmoid(matrix @ lookahead.astype(np.float32))
            - positive_weights
        )
        updated = lookahead - step_size * (errors.astype(np.float32) @ matrix)
        thresholded = np.sign(updated) * np.maximum(
            np.abs(updated) - step_size * penalties, 0
        )
        weights, lookahead = thresholded, thresholded + iteration / (iteration + 3) * (
            thresholded - weights
        )
    weights[0] -= means @ weights
    return weights


def _evaluate_rule(rule: Rule, features):
    return reduce(operator.and_, (condition.holds(features) for condition in rule))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _balanced_sum(terms: Sequence[Column]) -> Column:
    """Sum columns as a balanced expression tree to limit recursion depth in the optimizer."""
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]
