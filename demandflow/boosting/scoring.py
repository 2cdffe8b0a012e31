"""Batch scoring of DataFrames that have a ``features`` array column.

Deep trees grow with the data, so their size is measured first and they are broadcast in groups of bounded size.
Each additional group takes another pass over the rows, with a checkpoint in between, so an executor holds one
group at a time and the result is bit-for-bit identical regardless of the grouping.
"""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    concat,
    isnotnull,
    lit,
    map_from_arrays,
    try_element_at,
    when,
)

from demandflow.boosting.model import Model, to_list_array, to_matrix
from demandflow.boosting.trees import Tree
from demandflow.functions.text import array_literal
from demandflow.session import checkpoint

MAX_GROUP_BYTES = 128 << 20

_TRACE_TYPE = "array<struct<node: bigint, before: double, step: double>>"


class TreeGroup:
    """Consecutive trees from one or more models, held in a single broadcast variable."""

    def __init__(self, trees: Broadcast, n_features: Mapping[str, int]) -> None:
        self._trees, self.n_features = trees, n_features

    def trees(self, run_name: str) -> Iterator[Tree]:
        """Return this group's trees for the given run."""
        return map(Tree._make, self._trees.value[run_name])

    def advance(
        self, run_name: str, matrix: np.ndarray, partial_predictions: np.ndarray | float
    ) -> np.ndarray:
        """Return ``partial_predictions`` plus the contributions of this group's trees."""
        if matrix.shape[1] != self.n_features[run_name]:
            raise ValueError(
                f"The model takes {self.n_features[run_name]} features, not {matrix.shape[1]}"
            )
        return sum(
            (tree.value[tree.leaves(matrix)] for tree in self.trees(run_name)),
            partial_predictions,
        )


class Scorer:
    """Broadcast models, keyed by run name, that can be reused to score multiple DataFrames."""

    def __init__(self, spark: SparkSession, models: Mapping[str, Model]) -> None:
        self._starts = {name: model.start for name, model in models.items()}
        self.groups = [
            TreeGroup(
                spark.sparkContext.broadcast(trees),
                {name: models[name].n_features for name in trees},
            )
            for trees in _group_trees(models)
        ]

    def score(
        self,
        df: DataFrame,
        run_name: Column | str = "run_name",
        output: str = "prediction",
    ) -> DataFrame:
        """Add ``output``, predicted by each row's named model; null if ``features`` is null or the model is unknown."""
        run_names = array_literal(self._starts, "string")
        base_scores = map_from_arrays(
            run_names, array_literal(self._starts.values(), "double")
        )
        df = df.withColumn(
            output, when(isnotnull("features"), try_element_at(base_scores, run_name))
        )
        return self._by_group(
            df,
            lambda group: {
                output: _make_predict_udf(group)(run_name, "features", output)
            },
        )

    def trace(self, df: DataFrame, run_name: str) -> DataFrame:
        """Add ``steps``: per tree, the row's leaf ``node``, the prediction ``before`` it, and its value, ``step``."""
        last_step = try_element_at("steps", lit(-1))
        partial_prediction = coalesce(
            last_step["before"] + last_step["step"], lit(self._starts[run_name])
        )
        return self._by_group(
            df.withColumn("steps", array().cast(_TRACE_TYPE)),
            lambda group: {
                "steps": concat(
                    "steps",
                    _make_trace_udf(group, run_name)("features", partial_prediction),
                )
            },
        )

    def _by_group(
        self, df: DataFrame, build_columns: Callable[[TreeGroup], dict[str, Column]]
    ) -> DataFrame:
        for index, group in enumerate(self.groups):
            df = (checkpoint(df) if index else df).withColumns(build_columns(group))
        return df


def with_prediction(df: DataFrame, model: Model) -> DataFrame:
    """Add a ``prediction`` column from a single model; null where ``features`` is null."""
    return Scorer(df.sparkSession, {"": model}).score(df, lit(""))


def _group_trees(models: Mapping[str, Model]) -> Iterator[dict[str, list[tuple]]]:
    """Yield all trees in order, as plain tuples, in groups of at most ``MAX_GROUP_BYTES`` or one oversized tree."""
    group, n_bytes = {}, 0
    for name, model in models.items():
        for tree in map(Tree.compact, model.trees):
            if group and n_bytes + tree.nbytes > MAX_GROUP_BYTES:
                yield group
                group, n_bytes = {}, 0
            group.setdefault(name, []).append(tuple(tree))
            n_bytes += tree.nbytes
    if group:
        yield group


def _make_predict_udf(group: TreeGroup) -> Callable[..., Column]:
    @arrow_udf("double")
    def predict(
        run_names: pa.Array, features: pa.Array, partial_predictions: pa.Array
    ) -> pa.Array:
        runs = run_names.fill_null("").dictionary_encode()
        is_valid = partial_predictions.is_valid().to_numpy(zero_copy_only=False)
        predictions = partial_predictions.fill_null(0).to_numpy().copy()
        for index, name in enumerate(runs.dictionary.to_pylist()):
            row_indices = np.flatnonzero(is_valid & (runs.indices.to_numpy() == index))
            if len(row_indices) and name in group.n_features:
                predictions[row_indices] = group.advance(
                    name,
                    to_matrix(features.take(row_indices)),
                    predictions[row_indices],
                )
        return pa.array(predictions, mask=~is_valid)

    return predict


def _make_trace_udf(group: TreeGroup, run_name: str) -> Callable[..., Column]:
    @arrow_udf(_TRACE_TYPE)
    def trace(features: pa.Array, partial_predictions: pa.Array) -> pa.Array:
        matrix = to_matrix(features)
        trees = list(group.trees(run_name))
        nodes = np.column_stack([tree.leaves(matrix) for tree in trees])
        leaf_values = np.column_stack(
            [tree.value[node] for tree, node in zip(trees, nodes.T)]
        )
        prefix_sums = np.column_stack(
            [partial_predictions.to_numpy(), leaf_values[:, :-1]]
        ).cumsum(axis=1)
        entries = pa.StructArray.from_arrays(
            [nodes.ravel(), prefix_sums.ravel(), leaf_values.ravel()],
            ["node", "before", "step"],
        )
        return to_list_array(entries, len(trees))

    return trace
