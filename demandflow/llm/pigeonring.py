"""Hamming-distance similarity join on 64-bit fingerprints using the pigeonring principle.

The bits are split into ``m`` segments that form a ring. If two fingerprints differ in at most ``d`` bits, there
is a starting segment from which every chain of ``l`` consecutive segments has at most ``l * d / m`` differing
bits (Qin and Xiao, PVLDB 2018). This drives both bucketing and pruning. The first matching segments of such a
chain can only occur in a few positions, so those segments form the shuffle key. Within a bucket, a candidate
pair is pruned as soon as its chain exceeds the budget, and only the remaining pairs get the full Hamming check.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, combinations, pairwise
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    signum,
    xxhash64,
)

from demandflow.placement import materialize_and_broadcast_if_small

# Buckets larger than this are split into tiles of about this many fingerprints.
TILE_ROWS = 2048

_BITS = 64
_FEWEST_KEY_SEGMENTS, _MOST_KEY_SEGMENTS = 3, 6
_EXPECTED_BUCKET_ROWS = 64
_COUNTED_PER_TILE = 64
_CELL_KEY_COLUMNS = ("probe", "key", "tile_pair")


@dataclass(frozen=True)
class Ring:
    """A ring of ``2 * max_distance + 1`` segments, so that most segments of a chain within budget match exactly."""

    max_distance: int

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < _BITS // 2:
            raise ValueError(
                f"max_distance must be between 0 and {_BITS // 2 - 1}, not {self.max_distance}"
            )

    @property
    def size(self) -> int:
        """The number of segments."""
        return 2 * self.max_distance + 1

    def budget(self, length: int) -> int:
        """Return the maximum number of differing bits allowed in a chain of ``length`` segments."""
        return length * self.max_distance // self.size

    def key_segments(self, n_fingerprints: int) -> int:
        """Return the number of key segments needed to keep random collisions rare. This does not affect recall."""
        n_segments = _FEWEST_KEY_SEGMENTS
        while n_fingerprints > _EXPECTED_BUCKET_ROWS << (
            n_segments * _BITS // self.size
        ):
            n_segments += 1
        return min(n_segments, self.max_distance + 1, _MOST_KEY_SEGMENTS)

    def probes(self, n_key_segments: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the key mask and chain prefix masks for each possible layout of a chain's first matching segments."""
        boundaries = [index * _BITS // self.size for index in range(self.size + 1)]
        segment_masks = [
            (1 << stop) - (1 << start) for start, stop in pairwise(boundaries)
        ]
        # Each segment skipped before a matching one has at least one differing bit.
        key_layouts = [
            positions
            for positions in combinations(
                range(min(self.size, 2 * n_key_segments)), n_key_segments
            )
            if all(
                pos - n_equal <= self.budget(pos)
                for n_equal, pos in enumerate(positions)
            )
        ]
        key_masks, prefix_masks = [], []
        for start in range(self.size):
            chain = segment_masks[start:] + segment_masks[:start]
            for positions in key_layouts:
                key_masks.append(sum(chain[pos] for pos in positions))
                prefix_masks.append(list(accumulate(chain, or_)))
        return np.array(key_masks, np.uint64), np.array(prefix_masks, np.uint64)

    def close_pairs(
        self, xor_bits: np.ndarray, probe: np.ndarray, prefix_masks: np.ndarray
    ) -> np.ndarray:
        """Return the indices of the XORed pairs that pass their probe's prefix budgets and the full Hamming check."""
        candidates = np.arange(len(xor_bits))
        # The budget increases every second segment, so odd-length chains add no constraint.
        for length in range(2, self.size, 2):
            prefix_distance = np.bitwise_count(
                xor_bits[candidates] & prefix_masks[probe[candidates], length - 1]
            )
            candidates = candidates[prefix_distance <= self.budget(length)]
        return candidates[np.bitwise_count(xor_bits[candidates]) <= self.max_distance]


def find_spanning_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` must have a ``fingerprint`` column of distinct longs, and is read several times. Each bucket
    emits a spanning forest, so it never has more edges than rows. Skewed buckets are split into tiles and each
    tile pair is processed independently, which bounds task memory without losing connectivity.
    """
    ring = Ring(max_distance)
    key_masks, prefix_masks = ring.probes(ring.key_segments(fingerprints.count()))

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in _rebatch_by_cell(batches):
            yield _build_spanning_forest(rows, ring, prefix_masks)

    tiled_df = _replicate_to_tile_pairs(
        _assign_buckets(fingerprints, key_masks),
        _find_skewed_buckets(fingerprints, key_masks),
    )
    cells_df = tiled_df.repartition(*_CELL_KEY_COLUMNS).sortWithinPartitions(
        *_CELL_KEY_COLUMNS, "side", "fingerprint"
    )
    return cells_df.mapInArrow(find_partition_edges, "a long, b long")


def _assign_buckets(fingerprints: DataFrame, key_masks: np.ndarray) -> DataFrame:
    """Explode each fingerprint into one row per ``probe``, with its bucket ``key`` for that probe."""
    probes_df = fingerprints.select(
        "fingerprint", posexplode(lit(key_masks.view(np.int64))).alias("probe", "mask")
    )
    return probes_df.select(
        "fingerprint", "probe", col("fingerprint").bitwiseAND(col("mask")).alias("key")
    )


def _find_skewed_buckets(fingerprints: DataFrame, key_masks: np.ndarray) -> DataFrame:
    """Return the buckets that need more than one tile, with their tile count ``n_tiles``.

    The tile count only affects partitioning: all pairs in a bucket are compared regardless. It is estimated from
    a sample, like Spark's range boundaries, because an exact count would shuffle as many rows as the search itself.
    """
    sample_modulus = math.ceil(TILE_ROWS / _COUNTED_PER_TILE)
    sample_df = _assign_buckets(
        fingerprints.where(F.hash("fingerprint") % sample_modulus == 0), key_masks
    )
    sizes_df = sample_df.groupBy("probe", "key").agg(
        ceil(count("*") * sample_modulus / TILE_ROWS).alias("n_tiles")
    )
    return materialize_and_broadcast_if_small(sizes_df.where("n_tiles > 1"))


def _replicate_to_tile_pairs(
    bucketed_df: DataFrame, skewed_buckets_df: DataFrame
) -> DataFrame:
    """Replicate each row to every tile pair that includes its tile. ``side`` is 0 for a self-pair, else -1 or 1."""
    n_tiles = col("n_tiles")
    tile = col("tile")
    other_tile = col("other")
    return (
        bucketed_df.join(skewed_buckets_df, ["probe", "key"], "left")
        .fillna({"n_tiles": 1})
        .withColumn("tile", pmod(xxhash64("fingerprint"), n_tiles))
        .withColumn("other", explode(sequence(lit(0), n_tiles - 1)))
        .withColumn(
            "tile_pair", least(tile, other_tile) * n_tiles + greatest(tile, other_tile)
        )
        .select(
            *_CELL_KEY_COLUMNS,
            signum(tile - other_tile).cast("byte").alias("side"),
            "fingerprint",
        )
    )


def _find_run_ends(rows: pa.RecordBatch, columns: tuple[str, ...]) -> np.ndarray:
    """Return, for each row, the exclusive end index of its run of equal values in ``columns``."""
    values = [rows[column].to_numpy() for column in columns]
    is_boundary = np.logical_or.reduce([column[1:] != column[:-1] for column in values])
    ends = np.append(np.flatnonzero(is_boundary) + 1, len(rows))
    return np.repeat(ends, np.diff(ends, prepend=0))


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no cell (one tile pair of a bucket) is split across batches."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        last_cell_start = int(
            np.searchsorted(_find_run_ends(rows, _CELL_KEY_COLUMNS), len(rows))
        )
        if last_cell_start:
            yield rows[:last_cell_start]
        pending = [rows[last_cell_start:]]
    yield from pending


def _build_spanning_forest(
    rows: pa.RecordBatch, ring: Ring, prefix_masks: np.ndarray
) -> pa.RecordBatch:
    """Within each cell, link every fingerprint to the first one in its connected component."""
    fingerprint, probe, side = (
        rows[column].to_numpy() for column in ("fingerprint", "probe", "side")
    )
    bits = fingerprint.view(np.uint64)
    root = np.arange(len(rows))
    cell_end = _find_run_ends(rows, _CELL_KEY_COLUMNS)

    # Advance all rows through their candidates in lockstep, so only one pair per row is in memory at a time.
    row = np.arange(len(rows))
    candidate = np.where(
        side == 0, row + 1, _find_run_ends(rows, (*_CELL_KEY_COLUMNS, "side"))
    )
    while (has_candidate := candidate < cell_end[row]).any():
        row = row[has_candidate]
        candidate = candidate[has_candidate]
        matches = ring.close_pairs(
            bits[row] ^ bits[candidate], probe[row], prefix_masks
        )
        _union_sets(root, row[matches], candidate[matches])
        candidate += 1

    non_roots = np.flatnonzero(root != np.arange(len(rows)))
    return pa.record_batch(
        {"a": fingerprint[non_roots], "b": fingerprint[root[non_roots]]}
    )


def _union_sets(root: np.ndarray, first: np.ndarray, second: np.ndarray) -> None:
    """Union the sets of each pair in place. On entry and exit, ``root`` maps each element to its set's minimum."""
    while (is_disjoint := root[first] != root[second]).any():
        first = root[first[is_disjoint]]
        second = root[second[is_disjoint]]
        np.minimum.at(root, np.maximum(first, second), np.minimum(first, second))
        while not np.array_equal(root, grandparent := root[root]):
            root[:] = grandparent
