"""Gradient-boosted trees for binary classification (Friedman 2001), using only DataFrame operations.

Rows with identical binned features are pre-aggregated. Each level of each tree then needs one aggregation of gradients
by node, feature and bin, and splits are chosen from the resulting histograms. A fitted model is a SQL expression.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    expr,
    floor,
    greatest,
    least,
    lit,
    posexplode,
)

from boardmood.scratch import materialized

NUM_BINS = 64
L2_PENALTY = 1.0
MIN_GAIN = 1e-3


@dataclass(frozen=True)
class Tree:
    """A binary decision tree rooted at node 1.

    A split ``(feature, bin)`` at node ``n`` routes a row to ``2n`` if ``feature <= bin``, otherwise to ``2n + 1``.
    """

    splits: dict[int, tuple[str, int]]
    values: dict[int, float]

    def _sql(self, leaf_to_sql, node: int = 1) -> str:
        if node not in self.splits:
            return leaf_to_sql(node)
        feature, threshold = self.splits[node]
        return f"IF(`{feature}` <= {threshold}, {self._sql(leaf_to_sql, 2 * node)}, {self._sql(leaf_to_sql, 2 * node + 1)})"

    def leaf(self) -> Column:
        """Return the ID of the leaf node that each row is routed to."""
        return expr(self._sql(str))

    def value(self) -> Column:
        """Return the tree's contribution to each row's log odds."""
        return expr(self._sql(lambda node: f"{self.values[node]:.9f}D"))


@dataclass(frozen=True)
class BoostedTrees:
    """An additive tree ensemble, with ``bias`` as the initial log odds."""

    bias: float
    trees: tuple[Tree, ...] = ()

    def probability(self) -> Column:
        """Return the positive-class probability predicted from the feature columns."""
        return 1 / (
            1 + exp(-sum((tree.value() for tree in self.trees), lit(self.bias)))
        )


def bin_feature(value: Column, max_value: float) -> Column:
    """Assign a value to one of ``NUM_BINS`` equal-width bins from 0 to ``max_value``. Nulls go to the first bin."""
    return least(
        greatest(floor(value * (NUM_BINS / max_value)), lit(0)), lit(NUM_BINS - 1)
    ).cast("int")


def _find_best_split(histograms: dict[str, list[tuple[int, float, float]]]):
    """Return the highest-gain split with its left and right (gradient, hessian) sums, or None. Ties keep the first."""

    def leaf_score(gradient: float, hessian: float) -> float:
        return gradient**2 / (hessian + L2_PENALTY)

    best_split, best_gain = None, MIN_GAIN
    for feature, bins in histograms.items():
        total = (sum(entry[1] for entry in bins), sum(entry[2] for entry in bins))
        left = (0.0, 0.0)
        for (current_bin, gradient, hessian), (next_bin, _, _) in zip(bins, bins[1:]):
            left = (left[0] + gradient, left[1] + hessian)
            right = (total[0] - left[0], total[1] - left[1])
            gain = leaf_score(*left) + leaf_score(*right) - leaf_score(*total)
            if gain > best_gain * (1 + 1e-6):
                best_split = ((feature, (current_bin + next_bin - 1) // 2), left, right)
                best_gain = gain
    return best_split


def _grow_tree(
    counts_df: DataFrame,
    feature_cols: Sequence[str],
    model: BoostedTrees,
    depth: int,
    learning_rate: float,
) -> Tree:
    probability = col("chance")
    residuals_df = counts_df.withColumn("chance", model.probability()).withColumns(
        {
            "gradient": col("n_true") - col("n") * probability,
            "curvature": col("n") * probability * (1 - probability),
        }
    )
    tree = Tree({}, {1: 0.0})
    for level in range(depth):
        histogram_df = (
            residuals_df.withColumn("node", tree.leaf())
            .filter(col("node") >= 1 << level)
            .select(
                "node",
                posexplode(array(*feature_cols)).alias("feature", "bin"),
                "gradient",
                "curvature",
            )
            .groupBy("node", "feature", "bin")
            .sum("gradient", "curvature")
        )
        histograms = defaultdict(lambda: defaultdict(list))
        for node, feature_index, *entry in sorted(histogram_df.collect()):
            histograms[node][feature_cols[feature_index]].append(entry)
        best_splits = {
            node: best
            for node, by_feature in histograms.items()
            if (best := _find_best_split(by_feature))
        }
        if not best_splits:
            break
        for node, (split, *child_sums) in best_splits.items():
            tree.splits[node] = split
            for child, (gradient, hessian) in enumerate(child_sums, 2 * node):
                tree.values[child] = learning_rate * gradient / (hessian + L2_PENALTY)
    return tree


def fit_boosted_trees(
    df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    n_trees: int,
    depth: int,
    learning_rate: float,
) -> BoostedTrees:
    """Fit a boolean label by Newton boosting on the log loss, using all rows and features from :func:`bin_feature`.

    Each tree level collects at most ``2 ** depth * len(feature_cols) * NUM_BINS`` aggregates to the driver.
    An empty input yields a model that predicts 0.5.
    """
    aggregated_df = df.groupBy(*feature_cols).agg(
        count(label_col).alias("n"), count_if(label_col).alias("n_true")
    )
    with materialized(aggregated_df.hint("rebalance"), "feature_cells") as counts_df:
        n, n_true = (
            total or 0 for total in counts_df.agg(F.sum("n"), F.sum("n_true")).first()
        )
        model = BoostedTrees(math.log((n_true + 1) / (n - n_true + 1)))
        for _ in range(n_trees):
            tree = _grow_tree(counts_df, feature_cols, model, depth, learning_rate)
            if not tree.splits:
                break
            model = BoostedTrees(model.bias, (*model.trees, tree))
    return model
