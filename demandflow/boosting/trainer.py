"""Distributed training of multiple gradient-boosted models using shared passes over the data.

Trees are grown as in PLANET (Panda, Herbach, Basu and Bayardo, VLDB 2009). Each tree level is split using
histograms aggregated across all partitions, without shuffling rows. Only when a node's rows are cheaper to
shuffle than its histograms are they sent to a single task that grows its subtree. Both strategies choose the
same splits, so the model is independent of partitioning and cluster size.
"""

import math
import time
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, avg, col, count, lit

from demandflow.boosting.bins import compute_value_counts
from demandflow.boosting.model import Model
from demandflow.boosting.passes import (
    TreeLevel,
    FrontierNode,
    TrainingSpec,
    TrainingRows,
    group_by_column,
)
from demandflow.boosting.settings import Settings
from demandflow.boosting.trees import Tree
from demandflow.functions.text import array_literal
from demandflow.session import default_options

# Maximum number of rows held by a single task: about 60 MB.
MAX_TASK_ROWS = 2_000_000
# Distributed passes continue while any node exceeds the first row count, or while there are fewer nodes than cores
# and any node exceeds the second. Below that, launching a pass takes longer than growing the subtree in one task.
ROWS_WORTH_A_PASS = 500_000
ROWS_WORTH_A_CORE = 50_000
# Each pass traverses the trees for every row. With this many levels left, even a node as large as one core's
# share of the rows is shuffled instead.
_SHUFFLE_COST_IN_PASSES = 10

_TRAINING_CONF = {
    # Shuffle files are never reused after their pass, so delete them without waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Small Arrow batches let Spark prepare the next batch while Python processes the current one.
    "spark.sql.execution.arrow.maxBytesPerBatch": "1m",
}


class NoExamplesError(ValueError):
    """Raised when a model has no training or validation examples."""


def fit(
    examples: DataFrame,
    settings: Mapping[str, Settings],
    task_rows: int = MAX_TASK_ROWS,
) -> dict[str, Model]:
    """Fit one model per run name in ``settings``.

    Args:
        examples: Rows with a ``label``, a ``features`` array of doubles (null for missing values), and a
            sampling ``key`` of any type. If there is a ``run_name`` column, each model is fitted only on
            its own rows; otherwise all models share a single copy of the data.
        settings: Hyperparameters by run name. Runs that share rows must use the same ``n_bins``.
        task_rows: Maximum number of rows in a node assigned to a single task.
    """
    models = {
        name: model
        for batch in fit_within(examples, settings, {}, task_rows)
        for name, model in batch.items()
    }
    return {name: models[name] for name in settings}


def fit_within(
    examples: DataFrame,
    settings: Mapping[str, Settings],
    seconds: Mapping[str, float],
    task_rows: int = MAX_TASK_ROWS,
) -> Iterator[dict[str, Model | None]]:
    """Like :func:`fit`, but yield runs as they finish, with None for any that hit their timeout in ``seconds``.

    Timeouts are checked before every pass, so one run can stop mid-tree while the others continue.
    """
    start_time = time.monotonic()
    run_names = list(settings)

    def has_time(model: int) -> bool:
        return time.monotonic() - start_time < seconds.get(run_names[model], math.inf)

    examples, specs, means = _prepare_training_data(examples, settings)
    ensembles: dict[int, list[Tree]] = defaultdict(list)

    def build_model(model: int, total_error: float) -> Model:
        params, dataset, n_rows, edges = specs[model]
        trees = [_bins_to_thresholds(tree, edges) for tree in ensembles.pop(model)]
        return Model(
            settings[run_names[model]],
            trees,
            len(edges),
            n_rows,
            means[dataset],
            total_error / n_rows,
            params.start,
        )

    active, round_no = list(range(len(run_names))), 0
    with default_options(examples.sparkSession, _TRAINING_CONF), closing(
        TrainingRows(examples, specs)
    ) as rows:
        while active:
            trees = _grow_trees(
                rows,
                {model: specs[model] for model in active},
                round_no,
                task_rows,
                has_time,
            )
            rows.subtract(trees)
            round_no += 1
            for model, tree in trees.items():
                ensembles[model].append(tree)
            results = {run_names[model]: None for model in active if model not in trees}
            active = [
                model for model in trees if round_no < specs[model].settings.n_rounds
            ]
            if completed := trees.keys() - active:
                errors = rows.absolute_errors(completed)
                results |= {
                    run_names[model]: build_model(model, errors[model])
                    for model in sorted(completed)
                }
            if results:
                yield results


def _prepare_training_data(
    examples: DataFrame, settings: Mapping[str, Settings]
) -> tuple[DataFrame, list[TrainingSpec], dict[int, float]]:
    """Return the examples with a ``dataset`` id, a spec per run with its base score resolved, and the label means."""
    if "run_name" in examples.columns:
        dataset_ids = range(len(settings))
        dataset_col = (
            array_position(array_literal(settings, "string"), col("run_name")) - 1
        )
    elif len({params.n_bins for params in settings.values()}) == 1:
        dataset_ids = [0] * len(settings)
        dataset_col = lit(0)
    else:
        raise ValueError(
            "Runs that are fitted together on the same rows must have the same n_bins"
        )
    examples = examples.select(
        dataset_col.alias("dataset"),
        F.hash("key").alias("key"),
        col("label").cast("double"),
        "features",
    ).where("dataset >= 0")

    summaries = examples.groupBy("dataset").agg(count("*"), avg("label")).collect()
    sizes, means = ({row[0]: row[column] for row in summaries} for column in (1, 2))
    value_counts = compute_value_counts(examples)
    specs = []
    for (name, params), index in zip(settings.items(), dataset_ids):
        if index not in sizes:
            raise NoExamplesError(f"There is no usable training row for {name}")
        # Round to float32 so that the summation order of the labels does not affect the model.
        params = replace(
            params,
            start=float(
                np.float32(means[index]) if params.start is None else params.start
            ),
        )
        specs.append(
            TrainingSpec(
                params,
                index,
                sizes[index],
                [counts.edges(params.n_bins) for counts in value_counts[index]],
            )
        )
    return examples, specs, means


def _grow_trees(
    rows: TrainingRows,
    specs: Mapping[int, TrainingSpec],
    round_no: int,
    task_rows: int,
    has_time: Callable[[int], bool],
) -> dict[int, Tree]:
    """Grow the next tree for each model that has not timed out.

    Large nodes take one distributed pass per level. A final pass grows all remaining subtrees.
    """
    trees = dict.fromkeys(specs, Tree.of_leaves())
    levels = {
        model: TreeLevel(*np.array([[0], [spec.n_rows], [-1], [0]]))
        for model, spec in specs.items()
    }
    frontier, depth, rows_per_core = (
        [],
        0,
        sum(spec.n_rows for spec in specs.values()) / rows.n_cores,
    )
    while levels := {
        model: level
        for model, level in levels.items()
        if len(level.node) and has_time(model)
    }:
        for model, choices in group_by_column(
            rows.choose_splits(trees, levels, round_no).sort_by("node"), "model"
        ):
            is_split = choices["n_left"].to_numpy() > 0
            frontier += _build_frontier_nodes(
                levels[model], ~is_split, model, depth, is_bud=False
            )
            trees[model], levels[model] = _split(
                trees[model], levels[model].n_rows[is_split], choices.filter(is_split)
            )
        depth += 1
        can_grow = {model: depth < specs[model].settings.max_depth for model in levels}
        max_node_rows = max(
            level.n_rows.max(initial=0) * can_grow[model]
            for model, level in levels.items()
        )
        n_nodes = sum(node.is_bud for node in frontier) + sum(
            len(level.node) for level in levels.values()
        )
        levels_left = max(specs[model].settings.max_depth for model in levels) - depth
        shuffle_threshold = max(
            ROWS_WORTH_A_PASS,
            rows_per_core * min(1, levels_left / _SHUFFLE_COST_IN_PASSES),
        )
        needs_pass = max_node_rows > min(
            task_rows,
            ROWS_WORTH_A_CORE if n_nodes < rows.n_cores else shuffle_threshold,
        )
        for model, level in levels.items():
            in_next_pass = (
                level.n_rows > min(task_rows, rows.histogram_rows(model))
            ) & (needs_pass and can_grow[model])
            frontier += _build_frontier_nodes(
                level, ~in_next_pass, model, depth, is_bud=can_grow[model]
            )
            levels[model] = TreeLevel(*(array[in_next_pass] for array in level))

    active = set(filter(has_time, trees))
    if not active:
        return {}
    subtrees = rows.grow_branches(
        trees, [node for node in frontier if node.model in active], round_no
    ).sort_by("node")
    return {
        model: trees[model].graft(
            group["node"].to_numpy(), [*map(Tree.unpack, group["branch"].to_pylist())]
        )
        for model, group in group_by_column(subtrees, "model")
    }


def _build_frontier_nodes(
    level: TreeLevel, mask: np.ndarray, model: int, depth: int, is_bud: bool
) -> list[FrontierNode]:
    return [
        FrontierNode(is_bud, n_rows, model, node, depth)
        for node, n_rows in zip(level.node[mask], level.n_rows[mask])
    ]


def _split(tree: Tree, n_rows: np.ndarray, choices: pa.Table) -> tuple[Tree, TreeLevel]:
    """Apply the chosen splits to nodes with row counts ``n_rows``, and return the new tree and the child level."""
    node, *split, n_left = (
        choices[name].to_numpy()
        for name in ("node", "feature", "bin", "gain", "n_left")
    )
    new_tree = tree.split(node, *split)
    sizes = np.column_stack([n_left, n_rows - n_left]).ravel()
    return new_tree, TreeLevel(
        np.arange(tree.size, new_tree.size),
        sizes,
        np.repeat(node, 2),
        np.repeat(n_rows, 2),
    )


def _bins_to_thresholds(tree: Tree, edges: Sequence[np.ndarray]) -> Tree:
    """Return the tree with each split's bin index replaced by that bin's upper edge."""
    threshold = tree.threshold.copy()
    for feature, upper_edges in enumerate(edges):
        split_mask = np.isfinite(tree.threshold) & (tree.feature == feature)
        threshold[split_mask] = upper_edges[tree.threshold[split_mask].astype(int)]
    return tree._replace(threshold=threshold)
