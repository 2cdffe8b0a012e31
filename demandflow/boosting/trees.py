"""Task-local tree computations: histograms, split gains and leaf values."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from demandflow.boosting.settings import Settings

TREE_COLUMNS = "feature array<int>, threshold array<double>, left array<int>, value array<double>, gain array<double>"

# Maximum number of histograms processed at once. Each takes 16 bytes per bin per feature.
MAX_SLOTS = 1024

_CACHE_BLOCK_ROWS = 16_384
_MAX_MASKED_NODES = 768
_MIN_ROWS_PER_MASKED_NODE = 100
_KEPT_MASKS = 128
_MAX_JOINT_CELLS = 32_768
_MIN_ROWS_PER_JOINT_CELL = 8
_MIN_GAIN = 1e-6
_QUANTIZATION_SCALE = 2.0**20
_PACKED_SPLIT = np.dtype(
    [
        ("step", "i4"),
        ("feature", "i4"),
        ("threshold", "u1"),
        ("gain", "f8"),
        ("value", "f8"),
    ]
)


class Tree(NamedTuple):
    """A decision tree stored as one array per attribute, with the root at index 0.

    A row goes to node ``left``, or to ``left + 1`` if its ``feature`` value exceeds ``threshold``.
    Missing values therefore go left. A leaf points to itself and holds a ``value``. ``gain`` is a
    split's reduction in squared error.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    gain: np.ndarray

    @classmethod
    def of_leaves(cls, count: int = 1) -> Tree:
        """Create ``count`` unconnected leaves with value 0."""
        return cls(
            np.zeros(count, np.intp),
            np.full(count, np.inf),
            np.arange(count),
            *np.zeros((2, count)),
        )

    @classmethod
    def from_table(cls, table: pa.Table) -> list[Tree]:
        """Read one tree per row from a table with the ``TREE_COLUMNS`` schema."""
        dtypes = [array.dtype for array in cls.of_leaves()]
        rows = zip(*(table[name] for name in cls._fields))
        return [
            cls(
                *(
                    cell.values.to_numpy().astype(dtype)
                    for cell, dtype in zip(row, dtypes)
                )
            )
            for row in rows
        ]

    def to_row(self) -> dict[str, pa.Array]:
        """Convert the tree to a single row with the ``TREE_COLUMNS`` schema."""
        arrays = (
            array.astype(np.int32) if array.dtype.kind == "i" else array
            for array in self
        )
        return {
            name: pa.ListArray.from_arrays([0, self.size], array)
            for name, array in zip(self._fields, arrays)
        }

    def pack(self) -> bytes:
        """Serialize and losslessly compress a tree whose thresholds are bin indices.

        Siblings are adjacent, so listing the split nodes in child order encodes the tree structure. Feature,
        threshold and gain are stored only for split nodes, and values only for leaves.
        """
        splits = self.parents()[1::2]
        arrays = (
            np.diff(splits, prepend=0),
            self.feature[splits],
            self.threshold[splits],
            self.gain[splits],
        )
        leaf_values = np.delete(self.value, splits)
        records = np.rec.fromarrays([*arrays, leaf_values[1:]], dtype=_PACKED_SPLIT)
        # Bytes at the same offset are similar across records, so grouping them improves compression.
        byte_planes = (
            np.frombuffer(records.tobytes(), np.uint8)
            .reshape(-1, _PACKED_SPLIT.itemsize)
            .T
        )
        return zlib.compress(leaf_values[0].tobytes() + byte_planes.tobytes(), 1)

    @classmethod
    def unpack(cls, packed: bytes) -> Tree:
        """Deserialize a tree from the output of :meth:`pack`."""
        first_value, byte_planes = np.split(
            np.frombuffer(zlib.decompress(packed), np.uint8), [8]
        )
        records = np.frombuffer(
            byte_planes.reshape(_PACKED_SPLIT.itemsize, -1).T.tobytes(), _PACKED_SPLIT
        )
        tree = cls.of_leaves(2 * len(records) + 1)
        splits = records["step"].cumsum()
        for name in ("feature", "threshold", "gain"):
            getattr(tree, name)[splits] = records[name]
        tree.left[splits] = np.arange(1, tree.size, 2)
        tree.value[np.isinf(tree.threshold)] = np.append(
            first_value.view(np.float64), records["value"]
        )
        return tree

    @property
    def size(self) -> int:
        """The number of nodes."""
        return len(self.left)

    def compact(self) -> Tree:
        """Return a smaller tree to send to tasks, with 32-bit indices and no ``gain``."""
        return self._replace(
            feature=self.feature.astype(np.int32),
            left=self.left.astype(np.int32),
            gain=np.empty(0),
        )

    @property
    def nbytes(self) -> int:
        """The tree's memory usage in bytes."""
        return sum(array.nbytes for array in self)

    def parents(self) -> np.ndarray:
        """Return each node's parent index, or -1 for the root."""
        parent = np.full(self.size, -1)
        splits = np.flatnonzero(self.left != np.arange(self.size))
        parent[self.left[splits]] = parent[self.left[splits] + 1] = splits
        return parent

    def depth(self) -> int:
        """Return the number of splits on the longest root-to-leaf path."""
        depth, nodes = 0, np.zeros(1, np.intp)
        while len(left := self.left[nodes[self.left[nodes] != nodes]]):
            depth = depth + 1
            nodes = np.append(left, left + 1)
        return depth

    def leaves(self, matrix: np.ndarray) -> np.ndarray:
        """Return the leaf index for each row of a feature matrix."""
        leaf = np.zeros(len(matrix), np.intp)
        splits = (
            self.feature.astype(np.intp, copy=False),
            self.threshold,
            self.left.astype(np.intp, copy=False),
        )
        for block in _iter_cache_blocks(len(matrix)):
            values, node, prev_node = matrix[block].ravel(), leaf[block], None
            row_offsets = np.arange(0, len(values), matrix.shape[1])
            while not np.array_equal(node, prev_node):
                # Indices are always in bounds; "wrap" is used only because it is the fastest gather mode.
                feature, threshold, left = (
                    array.take(node, mode="wrap") for array in splits
                )
                prev_node, node = node, left + (
                    values.take(row_offsets + feature, mode="wrap") > threshold
                )
            leaf[block] = node
        return leaf

    def leaves_of_bins(self, bins: np.ndarray) -> np.ndarray:
        """Like :meth:`leaves`, but for bin indices, which are read in place and need no comparisons.

        Each node's transition is encoded as ``left * 256 + (255 - threshold)``. Adding a row's bin index
        carries into the right child if and only if the bin exceeds the threshold.
        """
        values = bins.ravel("A")
        row_stride, column_stride = (
            (1, len(bins)) if bins.flags.f_contiguous else (bins.shape[1], 1)
        )
        column_offsets = self.feature.astype(np.intp) * column_stride
        transitions = (
            self.left.astype(np.intp) * 256
            + 255
            - np.minimum(self.threshold, 255).astype(np.intp)
        )
        leaf = np.zeros(len(bins), np.intp)
        depth = self.depth()
        for block in _iter_cache_blocks(len(bins)):
            node = leaf[block]
            row_offsets = np.arange(block.start, block.start + len(node)) * row_stride
            index, encoded = np.empty((2, len(node)), np.intp)
            for _ in range(depth):
                np.add(
                    column_offsets.take(node, out=index, mode="wrap"),
                    row_offsets,
                    out=index,
                )
                np.add(
                    transitions.take(node, out=encoded, mode="wrap"),
                    values.take(index, mode="wrap"),
                    out=encoded,
                )
                np.right_shift(encoded, 8, out=node)
        return leaf

    def look_up(self, bins: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """Return ``numbers[self.leaves(bins)]`` for column-major ``bins`` and non-negative ``numbers``.

        Unless the tree is large, comparing whole columns and tracking each node's rows in a bitmask is faster
        than traversing the tree for every row.
        """
        if self.size > min(_MAX_MASKED_NODES, len(bins) // _MIN_ROWS_PER_MASKED_NODE):
            return numbers.take(self.leaves_of_bins(bins))
        flags = np.ones(len(bins), bool)
        root_mask = np.packbits(flags)

        @lru_cache(maxsize=_KEPT_MASKS)
        def get_split_mask(feature: int, threshold: float) -> np.ndarray:
            return np.packbits(np.greater(bins[:, feature], int(threshold), out=flags))

        feature, threshold, left, values = (
            array.tolist()
            for array in (self.feature, self.threshold, self.left, numbers)
        )
        stack = [(0, root_mask)]
        bit_planes = [np.zeros_like(root_mask) for _ in range(max(values).bit_length())]
        while stack:
            node, row_mask = stack.pop()
            if left[node] != node:
                right_mask = row_mask & get_split_mask(feature[node], threshold[node])
                stack += [
                    (left[node], row_mask ^ right_mask),
                    (left[node] + 1, right_mask),
                ]
                continue
            for bit, plane in enumerate(bit_planes):
                if values[node] >> bit & 1:
                    plane |= row_mask
        result = np.zeros(len(bins), np.min_scalar_type(max(values)))
        for plane in reversed(bit_planes):
            result += result
            result += np.unpackbits(plane, count=len(bins))
        return result

    def split(
        self,
        nodes: np.ndarray,
        feature: np.ndarray,
        threshold: np.ndarray,
        gain: np.ndarray,
    ) -> Tree:
        """Return a tree with each of ``nodes`` split into two new leaves, appended in order."""
        tree = self._followed_by([Tree.of_leaves(2 * len(nodes))])
        tree.feature[nodes], tree.threshold[nodes], tree.gain[nodes] = (
            feature,
            threshold,
            gain,
        )
        tree.left[nodes] = np.arange(self.size, tree.size, 2)
        return tree

    def graft(self, nodes: Sequence[int], subtrees: Sequence[Tree]) -> Tree:
        """Return a tree with each of ``nodes`` replaced by the corresponding subtree."""
        tree = self._followed_by(subtrees)
        roots = np.cumsum([self.size, *(subtree.size for subtree in subtrees)])[:-1]
        for array in tree:
            array[nodes] = array[roots]
        keep_idx = np.delete(np.arange(tree.size), roots)
        tree.left[nodes] = np.where(tree.left[nodes] == roots, nodes, tree.left[nodes])
        return Tree(
            *(
                array[keep_idx]
                for array in tree._replace(left=np.searchsorted(keep_idx, tree.left))
            )
        )

    def _followed_by(self, others: Sequence[Tree]) -> Tree:
        offsets = np.cumsum([self.size, *(other.size for other in others)])
        reindexed = [
            other._replace(left=other.left + offset)
            for other, offset in zip(others, offsets)
        ]
        return Tree(*map(np.concatenate, zip(self, *reindexed)))


class SparseHistograms(NamedTuple):
    """The non-empty cells of a batch of histograms, sorted by histogram ``slot`` and then by ``cell``."""

    slot: np.ndarray
    cell: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(cls, dense: np.ndarray) -> SparseHistograms:
        """Convert the dense output of :func:`histograms` to sparse form."""
        non_empty = np.nonzero(dense.imag > 0)
        return cls(*non_empty, dense[non_empty])

    def where(self, mask: np.ndarray) -> SparseHistograms:
        """Filter the cells by a boolean mask."""
        indices = np.flatnonzero(mask)
        return SparseHistograms(*(array.take(indices) for array in self))


class Splits(NamedTuple):
    """The feature, last left-side bin and gain for each splittable histogram, in ascending ``slot`` order."""

    slot: np.ndarray
    feature: np.ndarray
    bin: np.ndarray
    gain: np.ndarray
    right_is_smaller: np.ndarray


def compute_leaf_values(
    total: np.ndarray, n_rows: np.ndarray, settings: Settings
) -> np.ndarray:
    """Compute leaf values from residual sums and row counts, applying the L1 penalty and learning rate."""
    return (
        settings.eta
        * np.sign(total)
        * np.maximum(np.abs(total) - settings.alpha, 0)
        / n_rows
    )


def compute_bin_offsets(widths: np.ndarray) -> np.ndarray:
    """Return each feature's start offset in a histogram, given the number of bins per feature."""
    return widths.cumsum() - widths


def histograms(
    bins: np.ndarray,
    residuals: np.ndarray,
    slot: np.ndarray,
    n_slots: int,
    widths: np.ndarray,
) -> np.ndarray:
    """Build one histogram per slot, with a cell for each of the ``widths[f]`` bins of each feature ``f``.

    Cells are complex numbers, so one addition updates both the residual sum (real) and the row count
    (imaginary). Residuals are quantized so that sums are exact in any order. For large inputs, features with
    few bins are accumulated in a joint histogram, which is then marginalized per feature.
    """
    bundles = bundle_features(
        widths, min(len(bins) // _MIN_ROWS_PER_JOINT_CELL, _MAX_JOINT_CELLS) // n_slots
    )
    tables = [np.zeros((n_slots, *widths[bundle]), complex) for bundle in bundles]
    for block in _iter_cache_blocks(len(bins)):
        slots = slot[block]
        columns = bins[block].T
        stats = _pack_residual_stats(residuals[block])
        slots = slots.astype(np.min_scalar_type(max(table.size for table in tables)))
        for bundle, table in zip(bundles, tables):
            cell = slots
            for feature, width in zip(bundle, table.shape[1:]):
                cell = cell * width + columns[feature]
            np.add.at(table.ravel(), cell.astype(np.intp), stats)
    cells = {}
    for bundle, table in zip(bundles, tables):
        for feature in bundle[:-1]:
            cells[feature], table = table.reshape(n_slots, widths[feature], -1).sum(
                axis=2
            ), table.sum(axis=1)
        cells[bundle[-1]] = table
    return np.hstack([cells[feature] for feature in range(len(widths))])


def bundle_features(widths: np.ndarray, max_cells: int) -> list[list[int]]:
    """Group all features into bundles, each sorted by ascending bin count.

    Features share a bundle only if their joint histogram has at most ``max_cells`` cells.
    """
    bundles: list[list[int]] = []
    n_bins = widths.tolist()
    for feature in sorted(range(len(n_bins)), key=n_bins.__getitem__, reverse=True):
        for bundle in bundles:
            if (
                math.prod(n_bins[member] for member in bundle) * n_bins[feature]
                <= max_cells
            ):
                bundle.insert(0, feature)
                break
        else:
            bundles.append([feature])
    return bundles


def find_best_splits(
    cells: SparseHistograms, widths: np.ndarray, settings: Settings
) -> Splits:
    """Find the split with the highest L1-regularized gain in each histogram; ties go to the first cell."""

    def score(stats: np.ndarray) -> np.ndarray:
        return np.maximum(np.abs(stats.real) - settings.alpha, 0) ** 2 / stats.imag

    cell_to_feature = np.repeat(np.arange(len(widths)), widths)
    slot, cell, sums = cells
    # The cells of each (node, feature) pair are contiguous and sum to the node's totals.
    bounds = np.flatnonzero(
        np.diff(slot * len(widths) + cell_to_feature[cell], prepend=-1, append=-1)
    )
    prefix_sums = np.append(0, sums.cumsum())
    lengths = np.diff(bounds)
    parent = np.repeat(np.diff(prefix_sums[bounds]), lengths)
    left = prefix_sums[1:] - np.repeat(prefix_sums[bounds[:-1]], lengths)
    valid = np.flatnonzero(
        np.minimum(left.imag, parent.imag - left.imag) >= settings.min_child_weight
    )
    slot = slot[valid]
    cell = cell[valid]
    parent = parent[valid]
    left = left[valid]
    gain = score(left) + score(parent - left) - score(parent)

    max_gain = np.full(slot.max(initial=0) + 1, _MIN_GAIN)
    np.maximum.at(max_gain, slot, gain)
    tied = np.flatnonzero(gain == max_gain[slot])
    best = tied[np.unique(slot[tied], return_index=True)[1]]
    feature, left, right = (
        cell_to_feature[cell[best]],
        left[best],
        parent[best] - left[best],
    )
    sse_reduction = (left.real / left.imag - right.real / right.imag) ** 2 / (
        1 / left.imag + 1 / right.imag
    )
    return Splits(
        slot[best],
        feature,
        cell[best] - compute_bin_offsets(widths)[feature],
        sse_reduction,
        right.imag < left.imag,
    )


def grow_subtree(
    bins: np.ndarray,
    residuals: np.ndarray,
    sample_mask: np.ndarray,
    widths: np.ndarray,
    settings: Settings,
    depth: int,
) -> Tree:
    """Grow the subtree of a node that has not reached the maximum depth.

    Splits are chosen from the sampled rows, while leaf values are computed from all rows.
    """
    tree, row = Tree.of_leaves(), np.flatnonzero(sample_mask)
    row, slot = row.astype(np.min_scalar_type(len(bins))), np.zeros(len(row), np.int32)
    blocks = ((row[block], slot[block]) for block in _iter_cache_blocks(len(row) or 1))
    root = sum(
        histograms(bins.take(rows, axis=0), residuals[rows], slots, 1, widths)
        for rows, slots in blocks
    )
    levels = [(depth, np.array([0]), SparseHistograms.of(root), row, slot)]
    n_cells = widths.sum()
    offsets = compute_bin_offsets(widths)
    values = bins.ravel()
    sparse_index = np.empty(MAX_SLOTS * n_cells, np.int32)
    while levels:
        depth, nodes, cells, row, slot = levels.pop()
        if len(nodes) > MAX_SLOTS:
            deferred_cells = cells.where(cells.slot >= MAX_SLOTS)
            is_deferred = slot >= MAX_SLOTS
            deferred_cells = deferred_cells._replace(
                slot=deferred_cells.slot - MAX_SLOTS
            )
            levels.append(
                (
                    depth,
                    nodes[MAX_SLOTS:],
                    deferred_cells,
                    row[is_deferred],
                    slot[is_deferred] - MAX_SLOTS,
                )
            )
            cells = cells.where(cells.slot < MAX_SLOTS)
        splits = find_best_splits(cells, widths, settings)
        n_splits = len(splits.slot)
        smaller_child = tree.size + 2 * np.arange(n_splits) + splits.right_is_smaller
        tree = tree.split(nodes[splits.slot], splits.feature, splits.bin, splits.gain)
        if not n_splits or depth + 1 == settings.max_depth:
            continue
        if n_splits < len(nodes):
            slot_to_split = np.full(len(nodes), -1, np.int32)
            slot_to_split[splits.slot] = np.arange(n_splits)
            slot, cells = slot_to_split[slot], cells._replace(
                slot=slot_to_split[cells.slot]
            )
            row, slot, cells = (
                row[slot >= 0],
                slot[slot >= 0],
                cells.where(cells.slot >= 0),
            )

        # Histogram subtraction: accumulate only the smaller child, using its parent's sparse layout.
        # The larger child is the parent minus the smaller one.
        smaller_sums = np.zeros_like(cells.sums)
        next_slot = np.empty_like(slot)
        sparse_index[cells.slot * n_cells + cells.cell] = np.arange(len(smaller_sums))
        for block in _iter_cache_blocks(len(row)):
            rows, slots = row[block].astype(np.intp), slot[block].astype(np.intp)
            goes_right = values.take(
                rows * len(widths) + splits.feature.take(slots)
            ) > splits.bin.take(slots)
            in_larger = goes_right != splits.right_is_smaller.take(slots)
            next_slot[block], smaller_idx = (
                slots + n_splits * in_larger,
                np.flatnonzero(~in_larger),
            )
            rows, slot_start = rows.take(smaller_idx), slots.take(smaller_idx) * n_cells
            stats = _pack_residual_stats(residuals.take(rows))
            for offset, column in zip(offsets, bins.take(rows, axis=0).T):
                np.add.at(
                    smaller_sums,
                    sparse_index[offset:].take(slot_start + column).astype(np.intp),
                    stats,
                )
        slots, sums = np.append(cells.slot, cells.slot + n_splits), np.append(
            smaller_sums, cells.sums - smaller_sums
        )
        child_cells = SparseHistograms(slots, np.tile(cells.cell, 2), sums).where(
            sums.imag > 0
        )
        children = np.append(
            smaller_child, smaller_child + 1 - 2 * splits.right_is_smaller
        )
        levels.append((depth + 1, children, child_cells, row, next_slot))
    leaf = tree.leaves_of_bins(bins)
    n_rows = np.maximum(np.bincount(leaf, minlength=tree.size), 1)
    return tree._replace(
        value=compute_leaf_values(
            np.bincount(leaf, residuals, tree.size), n_rows, settings
        )
    )


def _pack_residual_stats(residuals: np.ndarray) -> np.ndarray:
    return np.rint(residuals * _QUANTIZATION_SCALE) / _QUANTIZATION_SCALE + 1j


def _iter_cache_blocks(n_rows: int) -> Iterator[slice]:
    return (
        slice(start, start + _CACHE_BLOCK_ROWS)
        for start in range(0, n_rows, _CACHE_BLOCK_ROWS)
    )
