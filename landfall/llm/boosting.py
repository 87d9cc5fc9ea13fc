"""Gradient-boosted trees that are fitted on a bounded sample and applied as a SQL expression."""

from dataclasses import dataclass

import numpy as np

from landfall.llm.logistic import sigmoid

_MAX_SPLIT_CANDIDATES = 31
_L2_PENALTY = 1.0
_MIN_GAIN = 0.1


@dataclass(frozen=True)
class Leaf:
    """A leaf node that adds ``value`` to the margin of each row that reaches it."""

    value: float

    def margins(self, features: np.ndarray) -> np.ndarray:
        return np.full(len(features), self.value)

    def sql(self, features: str) -> str:
        return f"{self.value!r}D"


@dataclass(frozen=True)
class Split:
    """A split node that routes rows to ``low`` if ``feature`` is at most ``cut``, else ``high``."""

    feature: int
    cut: float
    low: "Split | Leaf"
    high: "Split | Leaf"

    def margins(self, features: np.ndarray) -> np.ndarray:
        is_low = features[:, self.feature] <= self.cut
        return np.where(is_low, self.low.margins(features), self.high.margins(features))

    def sql(self, features: str) -> str:
        is_low = f"{features}[{self.feature}] <= {self.cut!r}D"
        return f"if({is_low}, {self.low.sql(features)}, {self.high.sql(features)})"


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose outputs sum to a margin. A positive margin predicts ``True``."""

    trees: tuple[Split | Leaf, ...]

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the margin for each row of a feature matrix."""
        return sum(tree.margins(features) for tree in self.trees)

    def sql(self, features: str) -> str:
        """Return the margin as Spark SQL, given a SQL expression for an array of doubles."""
        tree_exprs = ", ".join(tree.sql(features) for tree in self.trees)
        return f"aggregate(array({tree_exprs}), 0D, (total, value) -> total + value)"


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 40,
    max_depth: int = 4,
    learning_rate: float = 0.4,
) -> BoostedTrees:
    """Fit trees by Newton boosting on logistic loss, with feature quantiles as split candidates."""
    quantiles = np.linspace(0, 1, _MAX_SPLIT_CANDIDATES)
    thresholds = [
        np.quantile(np.unique(col), quantiles, method="nearest") for col in features.T
    ]
    bins = np.column_stack(
        [np.searchsorted(t, col) for t, col in zip(thresholds, features.T)]
    )
    shape = features.shape[1], _MAX_SPLIT_CANDIDATES + 1
    flat_bins = bins + np.arange(shape[0]) * shape[1]

    def grow_tree(
        rows: np.ndarray, grad: np.ndarray, hess: np.ndarray, remaining_depth: int
    ) -> Split | Leaf:
        sum_grad = grad[rows].sum()
        sum_hess = hess[rows].sum()
        leaf = Leaf(float(-learning_rate * sum_grad / (sum_hess + _L2_PENALTY)))
        if not remaining_depth:
            return leaf
        low_grad, low_hess = (
            _cumulative_histogram(flat_bins[rows], v[rows], shape) for v in (grad, hess)
        )
        scores = _structure_score(low_grad, low_hess) + _structure_score(
            sum_grad - low_grad, sum_hess - low_hess
        )
        feature, split_bin = map(int, np.unravel_index(scores.argmax(), shape))
        if (
            scores[feature, split_bin] - _structure_score(sum_grad, sum_hess)
            < _MIN_GAIN
        ):
            return leaf
        is_low = bins[rows, feature] <= split_bin
        low, high = (
            grow_tree(rows[mask], grad, hess, remaining_depth - 1)
            for mask in (is_low, ~is_low)
        )
        return Split(feature, float(thresholds[feature][split_bin]), low, high)

    trees, margins = [], np.zeros(len(labels))
    for _ in range(n_trees):
        probs = sigmoid(margins)
        trees.append(
            grow_tree(
                np.arange(len(labels)), probs - labels, probs * (1 - probs), max_depth
            )
        )
        margins += trees[-1].margins(features)
    return BoostedTrees(tuple(trees))


def _cumulative_histogram(
    flat_bins: np.ndarray, values: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """For each feature and threshold, sum ``values`` over the rows at or below the threshold."""
    sums = np.bincount(
        flat_bins.ravel(), np.repeat(values, shape[0]), shape[0] * shape[1]
    )
    return sums.reshape(shape).cumsum(axis=1)


def _structure_score(sum_grad: np.ndarray, sum_hess: np.ndarray) -> np.ndarray:
    return sum_grad**2 / (sum_hess + _L2_PENALTY)
