"""Gradient-boosted classification trees, trained with Spark aggregations and evaluated as a single expression.

Uses Newton boosting with logistic loss on binned features. Spark sums gradients per node, feature and
bin, and selects each node's best split; only those splits are collected to the driver.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, exp, expr, percentile_approx

from demandflow.operators.groups import top
from demandflow.session import checkpoint

_ROWS_PER_TASK = 100_000
_MIN_GAIN = 1e-6


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. ``l2`` is the L2 regularization strength for leaf values."""

    n_trees: int = 10
    max_depth: int = 3
    learning_rate: float = 0.6
    n_bins: int = 32
    l2: float = 1.0


@dataclass
class Tree:
    """A decision tree rooted at node 1. Node ``n`` routes values above its threshold to ``2n + 1``, others to ``2n``."""

    splits: dict[int, tuple[str, float]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def sql(self, leaf_values: Mapping[int, float] | None = None, node: int = 1) -> str:
        """Build a SQL expression for a row's leaf value, or for its leaf id if ``leaf_values`` is omitted."""
        if node not in self.splits:
            return str(node) if leaf_values is None else f"{leaf_values[node]!r}D"
        feature, threshold = self.splits[node]
        return f"if(`{feature}` > {threshold!r}D, {self.sql(leaf_values, 2 * node + 1)}, {self.sql(leaf_values, 2 * node)})"


@dataclass
class BoostedTrees:
    """A tree ensemble. The log-odds of label 1 are ``base`` plus the row's leaf value from each tree."""

    base: float
    trees: list[Tree] = field(default_factory=list)

    def probability(self) -> Column:
        """Return an expression that computes the probability of label 1 from the feature columns."""
        margin = " + ".join(
            [f"{self.base!r}D", *(tree.sql(tree.values) for tree in self.trees)]
        )
        return 1 / (1 + exp(-expr(margin)))


def fit_trees(
    examples: DataFrame,
    features: Sequence[str],
    settings: BoostingSettings = BoostingSettings(),
) -> BoostedTrees:
    """Train on all rows of ``examples``, which must have non-null numeric ``features`` and a ``label`` of 0 or 1.

    Rows with identical features are aggregated first. Single-class input produces no trees, and empty input gives
    a constant probability of 0.5. Ties between splits are broken by feature order, then by the lower threshold.
    """
    grouped = checkpoint(
        examples.groupBy(*features).agg(
            count("*").alias("n_rows"), F.sum("label").alias("n_ones")
        )
    )
    quantile_levels = [i / settings.n_bins for i in range(settings.n_bins)]
    quantiles = [
        percentile_approx(col(feature).cast("double"), quantile_levels)
        for feature in features
    ]
    n_distinct, n_rows, n_positive, *bin_edges = grouped.agg(
        count("*"), F.sum("n_rows"), F.sum("n_ones"), *quantiles
    ).first()
    if not n_distinct:
        return BoostedTrees(0.0)

    model = BoostedTrees(math.log((n_positive + 1) / (n_rows - n_positive + 1)))
    bin_edges = {
        feature: sorted(set(values)) for feature, values in zip(features, bin_edges)
    }
    grouped = grouped.coalesce(math.ceil(n_distinct / _ROWS_PER_TASK))
    while 0 < n_positive < n_rows and len(model.trees) < settings.n_trees:
        tree = _grow_tree(
            grouped.withColumn("probability", model.probability()), bin_edges, settings
        )
        if not tree.splits:
            break
        model.trees.append(tree)
    return model


def _grow_tree(
    df: DataFrame, bin_edges: Mapping[str, list[float]], settings: BoostingSettings
) -> Tree:
    """Fit one tree to the gradients at the current ``probability``, running one aggregation per level."""
    features = list(bin_edges)
    bins_sql = ", ".join(
        f"size(filter(array({', '.join(f'{edge!r}D' for edge in bin_edges[feature])}), bound -> `{feature}` > bound))"
        for feature in features
    )
    tree = Tree()
    for depth in range(settings.max_depth):
        binned = df.selectExpr(
            f"{tree.sql()} AS node",
            "n_rows * probability - n_ones AS gradient",
            "n_rows * probability * (1 - probability) AS hessian",
            f"posexplode(array({bins_sql})) AS (feature, bin)",
        )
        splits = _find_best_splits(binned.where(col("node") >= 1 << depth), settings.l2)
        for split in splits:
            feature = features[split.feature]
            tree.splits[split.node] = (feature, bin_edges[feature][split.bin])
            tree.values[2 * split.node] = settings.learning_rate * split.low_value
            tree.values[2 * split.node + 1] = settings.learning_rate * split.high_value
        if not splits:
            break
    return tree


def _find_best_splits(binned: DataFrame, l2: float) -> list[Row]:
    """Return each node's best split above the minimum gain: the feature, the last left bin and both child values."""
    histograms = binned.groupBy("node", "feature", "bin").agg(
        F.sum("gradient").alias("gradient"), F.sum("hessian").alias("hessian")
    )
    window = Window.partitionBy("node", "feature")
    gradient = F.sum("gradient").over(window)
    hessian = F.sum("hessian").over(window)
    left_gradient, left_hessian = (
        F.sum(column).over(window.orderBy("bin")) for column in ("gradient", "hessian")
    )
    left_value = -left_gradient / (left_hessian + l2)
    right_value = -(gradient - left_gradient) / (hessian - left_hessian + l2)
    gain = (
        -left_value * left_gradient
        - right_value * (gradient - left_gradient)
        - gradient**2 / (hessian + l2)
    )
    # Round the gain so that floating-point summation order does not break ties between splits.
    scored = histograms.withColumns(
        {"low_value": left_value, "high_value": right_value, "gain": gain.cast("float")}
    )
    return top(
        scored.where(col("gain") > _MIN_GAIN),
        ["node"],
        [desc("gain"), "feature", "bin"],
        1,
    ).collect()
