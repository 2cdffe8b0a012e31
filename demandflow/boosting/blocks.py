"""Block storage for training rows, and per-task histogram aggregation.

Each row has a sampling key and one bin index per feature, shared by all models of its dataset, plus one residual
per model. Rows are serialized in blocks of many thousands, one array per binary value, so they transfer between
Spark and Python without conversion. Blocks are column-major because a pass reads one feature at a time.
The transfer is slower than building the histograms, so bins are compressed in all but small blocks.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from demandflow.boosting.settings import Settings
from demandflow.boosting.trees import MAX_SLOTS, Tree, histograms

BLOCK_SCHEMA = "dataset int, keys binary, bins binary, residuals binary, bin_bytes int"
# A node's non-empty histogram cells, each with its row count, sampled row count and sum of sampled residuals.
HISTOGRAM_COLUMNS = "cells binary, n_rows binary, n_sampled binary, total binary"

_MAX_BLOCK_ROWS = 1 << 19
_ROWS_PER_CELL = 1 << 14
_KEY_BATCH_SIZE = 1 << 15
_CODEC, _MIN_COMPRESSED_BYTES = "lz4_raw", 1 << 14
_HISTOGRAM_STATS = ("n_rows", "n_sampled", "total")


class Block(NamedTuple):
    """A block of rows from one dataset. ``bins`` has one column per feature, and ``residuals`` one per model."""

    keys: np.ndarray
    bins: np.ndarray
    residuals: np.ndarray

    def to_batches(self, dataset: int) -> Iterator[pa.RecordBatch]:
        """Serialize the block to ``BLOCK_SCHEMA`` rows, kept small because Spark holds several copies of each."""
        for start in range(0, len(self.keys), _ROWS_PER_CELL):
            row_slice = slice(start, start + _ROWS_PER_CELL)
            keys, bins, residuals = (
                np.ascontiguousarray(array[row_slice].T).tobytes() for array in self
            )
            yield pa.record_batch(
                {"dataset": pa.array([dataset], pa.int32())}
                | {
                    "keys": [keys],
                    "bins": [_maybe_compress(bins)],
                    "residuals": [residuals],
                }
                | {"bin_bytes": pa.array([len(bins)], pa.int32())}
            )


class BinnedRows(NamedTuple):
    """The binned features, residuals and sample mask for one model in one boosting round."""

    bins: np.ndarray
    residuals: np.ndarray
    sampled: np.ndarray

    def within(
        self, tree: Tree, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of the rows in ``nodes``, the non-empty nodes, and each row's index into those nodes."""
        node_to_slot = np.full(tree.size, len(nodes))
        node_to_slot[nodes] = np.arange(len(nodes))
        slots = tree.look_up(self.bins, node_to_slot)
        row_indices = np.flatnonzero(slots < len(nodes))
        slots = slots.take(row_indices).astype(np.intp)
        is_present = np.bincount(slots, minlength=len(nodes)) > 0
        return row_indices, nodes[is_present], (is_present.cumsum() - 1).take(slots)

    def take(self, indices: np.ndarray) -> BinnedRows:
        """Return the rows at the given indices."""
        return BinnedRows(
            *(array.T.take(indices, axis=-1, mode="wrap").T for array in self)
        )


def read_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, Block]]:
    """Yield ``(dataset, block)`` pairs, merging a task's blocks into larger, writable ones using a bounded buffer."""
    buffered: dict[int, list[Block]] = defaultdict(list)
    n_rows: Counter[int] = Counter()

    def flush(dataset: int) -> tuple[int, Block]:
        del n_rows[dataset]
        return dataset, Block(*map(np.concatenate, zip(*buffered.pop(dataset))))

    for batch in batches:
        metadata = batch["dataset"].to_pylist(), batch["bin_bytes"].to_pylist()
        for dataset, bin_bytes, *payloads in zip(
            *metadata, *(batch[name] for name in Block._fields)
        ):
            keys, bins, residuals = (payload.as_buffer() for payload in payloads)
            if bins.size < bin_bytes:
                bins = pa.decompress(bins, bin_bytes, _CODEC)
            keys, *arrays = map(
                np.frombuffer, (keys, bins, residuals), ("u4", "u1", "f8")
            )
            buffered[dataset].append(
                Block(keys, *(array.reshape(-1, len(keys)).T for array in arrays))
            )
            n_rows[dataset] += len(keys)
            if n_rows.total() >= _MAX_BLOCK_ROWS:
                yield flush(max(n_rows, key=n_rows.get))
    yield from map(flush, list(buffered))


def sampled(keys: np.ndarray, settings: Settings, round_no: int) -> np.ndarray:
    """Return this round's row sample mask. Sampling hashes the key, so a retried task selects the same rows."""
    salt, *multipliers = np.random.default_rng([settings.seed, round_no]).integers(
        2**32, size=3, dtype=np.uint32
    )
    is_sampled = np.empty(len(keys), bool)
    for start in range(0, len(keys), _KEY_BATCH_SIZE):
        row_slice = slice(start, start + _KEY_BATCH_SIZE)
        hashes = keys[row_slice] ^ salt
        for multiplier in multipliers:
            hashes ^= hashes >> 16
            hashes *= multiplier | 1
        is_sampled[row_slice] = hashes < math.ceil(settings.subsample * 2**32)
    return is_sampled


def accumulate_histograms(
    rows: BinnedRows,
    tree: Tree,
    nodes: np.ndarray,
    widths: np.ndarray,
    stats: np.ndarray,
) -> None:
    """Add the rows in place to ``stats``, the three ``HISTOGRAM_COLUMNS`` statistics by node and histogram cell."""
    row_indices, present_nodes, slots = rows.within(tree, nodes)
    for start in range(0, len(present_nodes), MAX_SLOTS):
        n_slots = min(MAX_SLOTS, len(present_nodes) - start)
        in_batch = (
            slice(None)
            if n_slots == len(present_nodes)
            else slots // MAX_SLOTS == start // MAX_SLOTS
        )
        batch_indices = row_indices[in_batch]
        bins, residuals, in_bag = (
            rows if len(batch_indices) == len(rows.bins) else rows.take(batch_indices)
        )
        out_of_bag, in_bag = np.split(
            histograms(
                bins,
                residuals,
                slots[in_batch] - start + n_slots * in_bag,
                2 * n_slots,
                widths,
            ),
            2,
        )
        node_indices = np.searchsorted(nodes, present_nodes[start : start + n_slots])
        for acc, increment in zip(
            stats, (out_of_bag.imag + in_bag.imag, in_bag.imag, in_bag.real)
        ):
            acc[node_indices] += increment


def pack_histograms(stats: np.ndarray) -> dict[str, pa.Array]:
    """Serialize dense histogram statistics to the sparse ``HISTOGRAM_COLUMNS`` format, with one row per node."""
    non_empty = stats[0] > 0
    arrays = {"cells": np.nonzero(non_empty)[1].astype(np.int32)} | {
        name: stat[non_empty] for name, stat in zip(_HISTOGRAM_STATS, stats)
    }
    return {
        name: serialize_chunks(array, non_empty.sum(axis=1))
        for name, array in arrays.items()
    }


def merge_histograms(packed: pa.Table, n_cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Sum packed histograms by ``node``. Return the sorted distinct nodes and the three statistics by node and cell."""
    nodes, slots = np.unique(packed["node"].to_numpy(), return_inverse=True)
    cells = _concat_chunks(packed["cells"], "i4")
    flat_indices = (
        np.repeat(
            slots * n_cells,
            pc.binary_length(packed["cells"]).to_numpy() // cells.itemsize,
        )
        + cells
    )
    stats = [
        np.bincount(
            flat_indices, _concat_chunks(packed[name], "f8"), len(nodes) * n_cells
        )
        for name in _HISTOGRAM_STATS
    ]
    return nodes, np.reshape(stats, (len(_HISTOGRAM_STATS), len(nodes), n_cells))


def serialize_chunks(array: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Split an array into consecutive chunks of ``sizes`` rows and serialize each as a binary value."""
    row_bytes = array.itemsize * int(np.prod(array.shape[1:]))
    offsets = (np.append(0, sizes.cumsum()) * row_bytes).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(sizes),
        [None, pa.py_buffer(offsets), pa.py_buffer(array.ravel())],
    )


def deserialize_chunks(chunks: pa.Table) -> BinnedRows:
    """Rebuild rows from table columns written by :func:`serialize_chunks`."""
    bins, residuals, is_sampled = (
        _concat_chunks(chunks[name], kind)
        for name, kind in zip(BinnedRows._fields, ("u1", "f8", "?"))
    )
    return BinnedRows(bins.reshape(len(is_sampled), -1), residuals, is_sampled)


def _maybe_compress(payload: bytes) -> bytes:
    """Compress the payload unless it is small or would not shrink."""
    if len(payload) < _MIN_COMPRESSED_BYTES:
        return payload
    return min(payload, pa.compress(payload, _CODEC, asbytes=True), key=len)


def _concat_chunks(chunks: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(chunk.as_buffer() for chunk in chunks), kind)
