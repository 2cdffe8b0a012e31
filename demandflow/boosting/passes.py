"""The cached DataFrame of training rows, and the distributed training passes over it."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from demandflow.boosting.bins import assign_bins
from demandflow.boosting.blocks import (
    BLOCK_SCHEMA,
    HISTOGRAM_COLUMNS,
    Block,
    BinnedRows,
    merge_histograms,
    serialize_chunks,
    accumulate_histograms,
    deserialize_chunks,
    pack_histograms,
    read_blocks,
    sampled,
)
from demandflow.boosting.model import to_matrix
from demandflow.boosting.settings import Settings
from demandflow.boosting.trees import (
    SparseHistograms,
    Tree,
    find_best_splits,
    compute_bin_offsets,
    grow_subtree,
    compute_leaf_values,
)
from demandflow.session import cores
from demandflow.sources.files import ScratchFolder

# Maximum number of histogram cells (about 30 bytes each) collected to the driver across all passes of a fit.
MAX_COLLECTED_CELLS = 1_000_000
# At this many rows per core or more, storing a level's histograms is faster than computing both siblings in the next.
ROWS_WORTH_STORING = 1_000_000
# Completed trees are applied on the fly until the cost exceeds this many rows per core per pass.
MAX_REPLAYED_ROWS = 100_000
# After this many cached updates, the rows are written to shared storage to truncate their lineage.
MAX_CACHED_UPDATES = 5

_ROWS_PER_TASK = 500_000
_ROWS_PER_PARTITION = 4_000_000
_MIN_TASK_HISTOGRAMS = 128
_MAX_TASK_HISTOGRAMS = 1024
# Rows are few and very wide, so a task holds multiple copies of a whole row group when writing or reading it.
_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": False,
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}
_NODE_KEY_COLUMNS = "model bigint, node bigint"
_HISTOGRAM_SCHEMA = f"{_NODE_KEY_COLUMNS}, {HISTOGRAM_COLUMNS}"
_SPLIT_SCHEMA = (
    f"{_NODE_KEY_COLUMNS}, feature bigint, bin bigint, gain double, n_left bigint"
)
_LEVEL_SCHEMA = f"{_SPLIT_SCHEMA}, {HISTOGRAM_COLUMNS}"
_CHUNK_SCHEMA = f"task int, {_NODE_KEY_COLUMNS}, depth bigint, n_rows bigint, total double, bins binary, residuals binary, sampled binary"

TreesByModel = Mapping[int, Tree]
ModelBatches = Iterator[tuple[int, BinnedRows]]


class TrainingSpec(NamedTuple):
    """A model's hyperparameters, and the id, row count and bin edges of its training dataset."""

    settings: Settings
    dataset: int
    n_rows: int
    edges: Sequence[np.ndarray]


class TreeLevel(NamedTuple):
    """One model's nodes at one depth, in ascending order, their parents (-1 for the root), and row counts for both."""

    node: np.ndarray
    n_rows: np.ndarray
    parent: np.ndarray
    parent_rows: np.ndarray


class FrontierNode(NamedTuple):
    """A node where the distributed passes stopped. If ``is_bud``, a task grows its subtree; otherwise it is a leaf."""

    is_bud: bool
    n_rows: int
    model: int
    node: int
    depth: int


class TrainingRows:
    """Training rows and current residuals for several models, each identified by its index in ``specs``."""

    def __init__(self, examples: DataFrame, specs: Sequence[TrainingSpec]) -> None:
        self._spark = examples.sparkSession
        self._n_rows = sum(spec.n_rows for spec in specs)
        self.n_cores = cores(self._spark)
        self._settings = [spec.settings for spec in specs]
        self._widths = np.array(
            [[len(bounds) + 1 for bounds in spec.edges] for spec in specs]
        )
        self._unapplied: list[TreesByModel] = []
        self._last_level: pa.Table | ScratchFolder | None = None
        self._n_collected = 0
        self._cached: list[DataFrame] = []
        self._folder: ScratchFolder | None = None
        models_by_dataset = self._models_of = {}
        for model, spec in enumerate(specs):
            models_by_dataset.setdefault(spec.dataset, []).append(model)

        def pack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for dataset, group in group_by_column(batch, "dataset"):
                    models = models_by_dataset[dataset]
                    bins = assign_bins(
                        to_matrix(group["features"]), specs[models[0]].edges
                    ).astype(np.uint8)
                    base_scores = np.array(
                        [specs[model].settings.start for model in models]
                    )
                    residuals = group["label"].to_numpy()[:, None] - base_scores
                    yield from Block(
                        group["key"].to_numpy(), bins, residuals
                    ).to_batches(dataset)

        # Repartition once to remove skew: hundreds of passes follow, each as slow as its largest partition.
        self._n_partitions = self.n_cores * math.ceil(
            self._n_rows / self.n_cores / _ROWS_PER_PARTITION
        )
        self._store(
            examples.mapInArrow(pack_blocks, BLOCK_SCHEMA).repartition(
                self._n_partitions
            )
        )

    def _store(self, blocks_df: DataFrame) -> None:
        """Write the blocks to shared storage, so the cache can be rebuilt if an executor is lost."""
        folder = ScratchFolder(self._spark, "training-rows")
        blocks_df.write.options(**_PARQUET_OPTIONS).parquet(folder.path)
        self.close()
        stored_df = (
            self._spark.read.schema(BLOCK_SCHEMA)
            .parquet(folder.path)
            .coalesce(self._n_partitions)
        )
        self._folder, self._cached = folder, [stored_df.persist()]

    def close(self) -> None:
        """Release the caches and scratch files that hold the rows and their histograms."""
        while self._cached:
            self._cached.pop().unpersist()
        if self._folder is not None:
            self._folder.remove()
            self._folder = None
        self._keep_level(None)

    def _keep_level(self, histograms: pa.Table | ScratchFolder | None) -> None:
        if isinstance(self._last_level, ScratchFolder):
            self._last_level.remove()
        self._last_level = histograms

    def histogram_rows(self, model: int) -> int:
        """Return the row count roughly equal in bytes to one node's partial histograms from all partitions."""
        return int(self._widths[model].sum()) * self._n_partitions

    def _current_blocks(
        self,
    ) -> Callable[[Iterable[pa.RecordBatch]], Iterator[tuple[int, Block]]]:
        """Return a function that reads a task's blocks and applies the pending trees to their residuals."""
        models_by_dataset = self._models_of
        pending_trees = list(self._unapplied)

        def read_updated_blocks(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[tuple[int, Block]]:
            for dataset, block in read_blocks(batches):
                for model, residuals in zip(
                    models_by_dataset[dataset], block.residuals.T
                ):
                    for tree in (
                        trees[model] for trees in pending_trees if model in trees
                    ):
                        residuals -= tree.value.take(
                            tree.look_up(block.bins, np.arange(tree.size))
                        )
                yield dataset, block

        return read_updated_blocks

    def _map(
        self,
        work: Callable[[ModelBatches], Iterable[pa.RecordBatch]],
        schema: str,
        models: Iterable[int],
        round_no: int,
    ) -> DataFrame:
        """Apply ``work`` to each partition, passing it the rows for each of ``models`` one block at a time."""
        read_updated_blocks, models_by_dataset, settings, models = (
            self._current_blocks(),
            self._models_of,
            self._settings,
            {*models},
        )

        def iter_model_batches(batches: Iterable[pa.RecordBatch]) -> ModelBatches:
            for dataset, (keys, bins, residuals) in read_updated_blocks(batches):
                for model, model_residuals in zip(
                    models_by_dataset[dataset], residuals.T
                ):
                    if model in models:
                        yield model, BinnedRows(
                            bins,
                            model_residuals,
                            sampled(keys, settings[model], round_no),
                        )

        blocks_df = self._cached[-1]
        datasets = [
            dataset
            for dataset, model_ids in models_by_dataset.items()
            if models.intersection(model_ids)
        ]
        if len(datasets) < len(models_by_dataset):
            blocks_df = blocks_df.where(f"dataset IN ({', '.join(map(str, datasets))})")
        return blocks_df.mapInArrow(
            lambda batches: work(iter_model_batches(batches)), schema
        )

    def subtract(self, trees: TreesByModel) -> None:
        """Subtract the predictions of completed trees from the residuals."""
        self._unapplied.append({model: tree.compact() for model, tree in trees.items()})
        if self._n_rows * len(self._unapplied) <= MAX_REPLAYED_ROWS * cores(
            self._spark
        ):
            return
        read_updated_blocks, self._unapplied = self._current_blocks(), []

        def update_residuals(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for dataset, block in read_updated_blocks(batches):
                yield from block.to_batches(dataset)

        updated_df = self._cached[-1].mapInArrow(update_residuals, BLOCK_SCHEMA)
        if len(self._cached) > MAX_CACHED_UPDATES:
            self._store(updated_df)
            return
        if len(self._cached) > 1:
            self._cached[-2].unpersist()
        self._cached.append(updated_df.persist())

    def absolute_errors(self, models: Iterable[int]) -> dict[int, float]:
        """Return each model's sum of absolute residuals."""

        def sum_errors(model_batches: ModelBatches) -> Iterator[pa.RecordBatch]:
            for model, rows in model_batches:
                yield pa.record_batch(
                    {"model": [model], "error": [np.abs(rows.residuals).sum()]}
                )

        return dict(
            self._map(sum_errors, "model bigint, error double", models, 0)
            .groupBy("model")
            .sum("error")
            .collect()
        )

    def choose_splits(
        self, trees: TreesByModel, levels: Mapping[int, TreeLevel], round_no: int
    ) -> pa.Table:
        """Return the best split for each node in ``levels``; ``n_left`` is 0 if the node should not be split.

        Training rows are not shuffled. Each task builds partial histograms per node, which are shuffled to tasks
        that merge them and select the splits. The first ``MAX_COLLECTED_CELLS`` cells of a fit are collected to the
        driver instead, so small fits avoid the shuffle. If the parent level's histograms were stored, only the
        smaller sibling's histogram is computed, and the other is derived by subtracting it from the parent's.
        """
        settings, widths = self._settings, self._widths
        parent_histograms = (
            None
            if any(level.parent[0] < 0 for level in levels.values())
            else self._last_level
        )
        plans = {
            model: (
                level.node,
                level.parent,
                (
                    level.node
                    if parent_histograms is None
                    else _select_smaller_siblings(level, trees[model])
                ),
            )
            for model, level in levels.items()
        }

        def compute_splits(partials: pa.Table) -> pa.Table:
            model = partials["model"][0].as_py()
            present_nodes, merged_stats = merge_histograms(
                partials, widths[model].sum()
            )
            node, parent, source = (
                array[np.isin(plans[model][-1], present_nodes)]
                for array in plans[model]
            )
            stats = merged_stats[:, np.searchsorted(present_nodes, source)]
            is_derived = source != node
            stats[:, is_derived] = (
                merged_stats[:, np.searchsorted(present_nodes, parent[is_derived])]
                - stats[:, is_derived]
            )
            return pa.table(
                _select_splits(model, node, stats, widths[model], settings[model])
                | pack_histograms(stats)
            )

        source_nodes = {
            model: np.unique(source) for model, (_, _, source) in plans.items()
        }
        partials_df = self._count(trees, source_nodes, round_no)
        self._n_collected += sum(
            len(nodes) * self.histogram_rows(model)
            for model, nodes in source_nodes.items()
        )
        if self._n_collected <= MAX_COLLECTED_CELLS:
            histograms = (
                [partials_df.toArrow()]
                if parent_histograms is None
                else [partials_df.toArrow(), parent_histograms]
            )
            histograms = pa.concat_tables(
                table.select(_names(_HISTOGRAM_SCHEMA)) for table in histograms
            )
            self._keep_level(
                pa.concat_tables(
                    compute_splits(group)
                    for model, group in group_by_column(histograms, "model")
                    if model in plans
                )
            )
            return self._last_level.select(_names(_SPLIT_SCHEMA))

        if parent_histograms is not None:
            parents_df = self._kept_level().where(col("model").isin(*plans))
            partials_df = partials_df.union(
                parents_df.select(
                    *_names(_HISTOGRAM_SCHEMA), col("node").alias("parent")
                )
            )
        n_partials = sum(map(len, source_nodes.values())) * self._n_partitions
        n_tasks = 1 + max(
            min(self.n_cores - 1, n_partials // _MIN_TASK_HISTOGRAMS),
            n_partials // _MAX_TASK_HISTOGRAMS,
        )
        partials_df = partials_df.selectExpr(
            "*", f"pmod(hash(model, parent), {n_tasks}) AS task"
        ).repartitionById(n_tasks, "task")
        splits_df = partials_df.groupBy("task", "model").applyInArrow(
            compute_splits, _LEVEL_SCHEMA
        )
        if (
            sum(level.n_rows.sum() for level in levels.values())
            < ROWS_WORTH_STORING * self.n_cores
        ):
            splits = splits_df.select(*_names(_SPLIT_SCHEMA)).toArrow()
            self._keep_level(None)
            return splits
        folder = ScratchFolder(self._spark, "histograms")
        try:
            splits_df.write.options(**_PARQUET_OPTIONS).parquet(folder.path)
        finally:
            self._keep_level(folder)
        return self._kept_level().select(*_names(_SPLIT_SCHEMA)).toArrow()

    def _kept_level(self) -> DataFrame:
        if isinstance(self._last_level, ScratchFolder):
            return self._spark.read.schema(_LEVEL_SCHEMA).parquet(self._last_level.path)
        return self._spark.createDataFrame(self._last_level)

    def _count(
        self, trees: TreesByModel, nodes: Mapping[int, np.ndarray], round_no: int
    ) -> DataFrame:
        """Return each partition's non-empty partial histograms for ``nodes``, with each node's ``parent``."""
        widths = self._widths

        def build_histograms(model_batches: ModelBatches) -> Iterator[pa.RecordBatch]:
            stats = {
                model: np.zeros((3, len(node_ids), widths[model].sum()))
                for model, node_ids in nodes.items()
            }
            for model, rows in model_batches:
                accumulate_histograms(
                    rows, trees[model], nodes[model], widths[model], stats[model]
                )
            for model, node_ids in nodes.items():
                columns = {
                    "model": np.full(len(node_ids), model),
                    "node": node_ids,
                    **pack_histograms(stats[model]),
                }
                packed = pa.record_batch(
                    columns | {"parent": trees[model].parents()[node_ids]}
                )
                yield packed.filter(stats[model][0].any(axis=1))

        return self._map(
            build_histograms, f"{_HISTOGRAM_SCHEMA}, parent bigint", nodes, round_no
        )

    def grow_branches(
        self, trees: TreesByModel, frontier: Sequence[FrontierNode], round_no: int
    ) -> pa.Table:
        """Return the serialized subtree for each frontier node.

        The rows of a node to be expanded are shuffled to one task. For a leaf, only row counts and residual sums are.
        """
        settings, widths = self._settings, self._widths
        # Assign the largest subtrees to the tasks that start first.
        is_expandable, row_counts, models, nodes, depths = np.array(
            sorted(frontier, reverse=True)
        ).T
        n_tasks = min(
            len(frontier),
            max(self.n_cores, math.ceil(row_counts @ is_expandable / _ROWS_PER_TASK)),
        )
        tasks = np.arange(len(frontier), dtype=np.int32) % n_tasks
        routes = pa.record_batch(
            {
                "task": tasks,
                "model": models,
                "node": nodes,
                "depth": depths,
                "is_bud": is_expandable,
            }
        )
        routes_by_model = dict(group_by_column(routes.sort_by("node"), "model"))

        def partition_by_node(model: int, rows: BinnedRows) -> pa.RecordBatch:
            frontier_nodes = routes_by_model[model]["node"].to_numpy()
            _, present_nodes, slots = rows.within(trees[model], frontier_nodes)
            node_routes = routes_by_model[model].take(
                np.searchsorted(frontier_nodes, present_nodes)
            )
            needs_shuffle = node_routes["is_bud"].to_numpy()
            n_rows = np.bincount(slots)
            shuffle_indices = np.flatnonzero(needs_shuffle[slots])
            order = np.argsort(
                slots[shuffle_indices].astype(np.min_scalar_type(len(present_nodes))),
                kind="stable",
            )
            shuffle_arrays = rows.take(shuffle_indices[order])._asdict()
            return pa.record_batch(
                {name: node_routes[name] for name in ("task", "model", "node", "depth")}
                | {"n_rows": n_rows, "total": np.bincount(slots, rows.residuals)}
                | {
                    name: serialize_chunks(array, n_rows * needs_shuffle)
                    for name, array in shuffle_arrays.items()
                }
            )

        def build_subtree(chunks: pa.Table) -> pa.Table:
            model, node, depth = (
                chunks[name][0].as_py() for name in ("model", "node", "depth")
            )
            if chunks["sampled"][0].as_buffer().size:
                subtree = grow_subtree(
                    *deserialize_chunks(chunks), widths[model], settings[model], depth
                )
            else:
                residual_sum, n_rows = (
                    chunks[name].to_numpy().sum(keepdims=True)
                    for name in ("total", "n_rows")
                )
                subtree = Tree.of_leaves()._replace(
                    value=compute_leaf_values(residual_sum, n_rows, settings[model])
                )
            return pa.table(
                {"model": [model], "node": [node], "branch": [subtree.pack()]}
            )

        chunks_df = self._map(
            lambda model_batches: starmap(partition_by_node, model_batches),
            _CHUNK_SCHEMA,
            routes_by_model,
            round_no,
        )
        chunks_by_node = chunks_df.repartitionById(n_tasks, "task").groupBy(
            "task", "model", "node", "depth"
        )
        return chunks_by_node.applyInArrow(
            build_subtree, f"{_NODE_KEY_COLUMNS}, branch binary"
        ).toArrow()


def group_by_column(
    rows: pa.Table | pa.RecordBatch, column: str
) -> Iterator[tuple[int, pa.Table | pa.RecordBatch]]:
    """Group rows by a low-cardinality integer column, yielding ``(value, rows)`` pairs."""
    values = rows[column].to_numpy()
    return (
        (value, rows.filter(values == value)) for value in np.unique(values).tolist()
    )


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(",")]


def _select_smaller_siblings(level: TreeLevel, tree: Tree) -> np.ndarray:
    """For each node, return the node to compute a histogram for: itself or its sibling, whichever has fewer rows."""
    sibling = 2 * tree.left[level.parent] + 1 - level.node
    row_count_diff = 2 * level.n_rows - level.parent_rows
    is_larger = (row_count_diff > 0) | (row_count_diff == 0) & (level.node > sibling)
    return np.where(is_larger, sibling, level.node)


def _select_splits(
    model: int,
    nodes: np.ndarray,
    stats: np.ndarray,
    widths: np.ndarray,
    settings: Settings,
) -> dict[str, np.ndarray]:
    """Return the best splits as ``_SPLIT_SCHEMA`` columns, with one row per node."""
    n_rows, n_sampled, residual_sum = stats
    splits = find_best_splits(
        SparseHistograms.of(residual_sum + 1j * n_sampled), widths, settings
    )
    bin_offsets = compute_bin_offsets(widths)[splits.feature]
    prefix_sums = n_rows.cumsum(axis=1) - n_rows
    n_left = (
        prefix_sums[splits.slot, bin_offsets + splits.bin + 1]
        - prefix_sums[splits.slot, bin_offsets]
    ).astype(int)
    columns = {"model": np.full(len(nodes), model), "node": nodes}
    for name, values in {
        "feature": splits.feature,
        "bin": splits.bin,
        "gain": splits.gain,
        "n_left": n_left,
    }.items():
        columns[name] = np.zeros(len(nodes), values.dtype)
        columns[name][splits.slot] = values
    return columns
