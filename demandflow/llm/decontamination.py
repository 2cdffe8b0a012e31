"""Detect benchmark items in documents, so that evaluation data does not leak into training data.

A window is a span of a document with the same word count as an item. It matches the item if their SimHash
fingerprints are within a Hamming radius (a multi-index lookup with no false negatives) and their exact weighted
Jaccard similarity meets a threshold. Both checks use word shingles weighted by character count, so that a
sequence of short common words contributes less.

A window can only meet the threshold if at least that fraction of its weight comes from shingles found in items
of the same size. Only these candidate windows are fingerprinted, which does not affect the results and makes
the cost nearly independent of the number of distinct item sizes.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from demandflow.llm.hamming_index import HammingIndex
from demandflow.llm.texts import (
    TokenizedTexts,
    to_list,
    sizes_to_offsets,
    concat_ranges,
    split_words,
    make_text_udf,
)
from demandflow.session import checkpoint

# Maximum bytes of benchmark text indexed and sent to the executors at once. The index is about 8x this size.
MAX_SHARD_BYTES = 16 << 20

_MATCHES_TYPE = (
    "array<struct<item_id: long, first_word: long, n_words: long, similarity: double>>"
)
_MATCH_ARROW_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "first_word": pa.int64(),
        "n_words": pa.int64(),
        "similarity": pa.float64(),
    }
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_EPSILON = 1e-9


@dataclass(frozen=True)
class MatchSettings:
    """Match criteria. At similarity 0.8, fingerprints differ by 10 bits on average and rarely by more than 17."""

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 17

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.min_similarity <= 1
            or not 0 <= self.radius <= 64
        ):
            raise ValueError(f"Out of range: {self}")


class Shingles(NamedTuple):
    """The hash and weight of the shingle starting at each word in a batch of texts.

    Shingles that would extend past the end of their text have zero weight.
    """

    hashes: np.ndarray
    weights: np.ndarray

    @staticmethod
    def of(words: TokenizedTexts, width: int) -> "Shingles":
        """Build shingles of ``width`` words."""
        word_bytes = to_list(words.vocabulary.cast(pa.large_binary()))
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)[
            words.index
        ]
        word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.index]
        hashes = np.zeros(len(word_lengths), np.uint64)
        weights = np.zeros(len(word_lengths), np.int64)
        for offset in range(width):
            hashes = (hashes ^ np.roll(word_hashes, -offset)) * _HASH_MULTIPLIER
            hashes ^= hashes >> 32
            weights += np.roll(word_lengths, -offset)
        weights[
            concat_ranges(
                np.maximum(words.offsets[1:] - width + 1, words.offsets[:-1]),
                words.offsets[1:],
            )
        ] = 0
        return Shingles(hashes, weights)

    def fingerprints(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Compute the weighted SimHash of each span, using prefix sums over the shingles covered by any span."""
        n_positions = len(self.hashes) + 1
        coverage = np.cumsum(
            np.bincount(starts, minlength=n_positions)
            - np.bincount(stops, minlength=n_positions)
        )
        covered = np.flatnonzero(coverage)
        hashes = self.hashes[covered]
        weights = self.weights[covered]
        starts = np.searchsorted(covered, starts)
        stops = np.searchsorted(covered, stops)
        result = np.zeros(len(starts), np.uint64)
        for bit in range(64):
            prefix_sums = sizes_to_offsets(
                np.where(hashes >> bit & 1, weights, -weights)
            )
            result |= (prefix_sums[stops] > prefix_sums[starts]).astype(
                np.uint64
            ) << bit
        return result

    def bag(self, start: int, stop: int) -> Counter:
        """Return the total weight of each distinct shingle in a span."""
        weight_by_shingle = Counter()
        for shingle, weight in zip(
            self.hashes[start:stop].tolist(), self.weights[start:stop].tolist()
        ):
            weight_by_shingle[shingle] += weight
        return weight_by_shingle


class _ItemIndex:
    """Index of items with the same shingle width. The size of an item or window is its number of shingles."""

    def __init__(
        self, item_ids: list[int], texts: pa.Array, width: int, settings: MatchSettings
    ) -> None:
        words = split_words(texts)
        self._item_ids = item_ids
        self._width = width
        self._min_similarity = settings.min_similarity
        self._shingles = Shingles.of(words, width)
        self._starts = words.offsets[:-1]
        self._stops = words.offsets[1:] - width + 1
        sizes = self._stops - self._starts
        self._fingerprints = HammingIndex(
            self._shingles.fingerprints(self._starts, self._stops),
            sizes,
            settings.radius,
        )

        hashes = self._shingles.hashes[concat_ranges(self._starts, self._stops)]
        sizes = np.repeat(sizes, sizes)
        self._known, self._known_size = np.unique(
            [hashes, sizes.astype(np.uint64)], axis=1
        ).copy()
        # Prefilter on the low bits of the hashes, so that most document shingles skip the binary search.
        self._may_be_known = np.zeros(8 << len(hashes).bit_length(), bool)
        self._may_be_known[self._slots(hashes)] = True

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & len(self._may_be_known) - 1

    def best_matches(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, tuple[int, int, int, float]]]:
        """Yield the most similar window for each matching (text, item) pair, breaking ties by earliest position."""
        shingles = Shingles.of(words, self._width)
        candidates = [
            np.empty((4, 0), np.int64),
            *self._promising_windows(shingles, words.offsets),
        ]
        text_indices, starts, stops, sizes = np.concatenate(candidates, axis=1)
        best: dict[tuple[int, int], tuple[float, int]] = {}
        for window, item in zip(
            *self._fingerprints.within_radius(
                shingles.fingerprints(starts, stops), sizes
            )
        ):
            window_bag = shingles.bag(starts[window], stops[window])
            item_bag = self._shingles.bag(self._starts[item], self._stops[item])
            intersection = (window_bag & item_bag).total()
            similarity = intersection / (
                window_bag.total() + item_bag.total() - intersection
            )
            if (
                similarity >= self._min_similarity
                and similarity > best.get((text_indices[window], item), (0, 0))[0]
            ):
                best[text_indices[window], item] = similarity, window
        for (text_index, item), (similarity, window) in best.items():
            first_word = starts[window] - words.offsets[text_index]
            n_words = stops[window] - starts[window] + self._width - 1
            yield text_index, (self._item_ids[item], first_word, n_words, similarity)

    def _promising_windows(
        self, shingles: Shingles, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """For each size, yield (text index, start, stop, size) of windows with enough weight on indexed shingles."""
        positions = np.flatnonzero(
            self._may_be_known[self._slots(shingles.hashes)] & (shingles.weights > 0)
        )
        left, right = (
            np.searchsorted(self._known, shingles.hashes[positions], side)
            for side in ("left", "right")
        )
        all_hits = np.repeat(positions, right - left)
        hit_sizes = self._known_size[concat_ranges(left, right)]
        prefix_sums = sizes_to_offsets(shingles.weights)

        for size in np.unique(hit_sizes).tolist():
            hits = all_hits[hit_sizes == size]
            text_indices = np.searchsorted(offsets, hits, "right") - 1
            text_start = offsets[text_indices]
            text_stop = offsets[text_indices + 1] - self._width + 1
            # Generate each window once, from its first hit. A text shorter than the item is a single window.
            min_start = np.maximum.reduce(
                [hits - size + 1, np.append(0, hits[:-1] + 1), text_start]
            )
            max_start = np.minimum(hits, np.maximum(text_stop - size, text_start))
            n_windows = np.maximum(max_start + 1 - min_start, 0)
            starts = concat_ranges(min_start, min_start + n_windows)
            stops = np.minimum(starts + size, np.repeat(text_stop, n_windows))

            hit_prefix_sums = sizes_to_offsets(shingles.weights[hits])
            hit_weight = (
                hit_prefix_sums[np.searchsorted(hits, stops)]
                - hit_prefix_sums[np.searchsorted(hits, starts)]
            )
            is_candidate = (
                hit_weight / (prefix_sums[stops] - prefix_sums[starts])
                >= self._min_similarity - _EPSILON
            )
            yield np.array(
                [
                    np.repeat(text_indices, n_windows),
                    starts,
                    stops,
                    np.full(len(starts), size),
                ]
            )[:, is_candidate]


class BenchmarkIndex:
    """Search index over a size-bounded table of benchmark items with ``item_id`` and ``text`` columns."""

    def __init__(self, items: pa.Table, settings: MatchSettings) -> None:
        item_ids = items["item_id"]
        texts = items["text"].cast(pa.large_string()).combine_chunks()
        widths = np.minimum(np.diff(split_words(texts).offsets), settings.shingle_words)
        self._indexes = [
            _ItemIndex(
                item_ids.filter(widths == width).to_pylist(),
                texts.filter(widths == width),
                width,
                settings,
            )
            for width in np.unique(widths[widths > 0]).tolist()
        ]

    def best_matches(self, texts: pa.Array) -> pa.Array:
        """For each text, return the best window for every item that it matches."""
        words = split_words(texts)
        matches = [[] for _ in range(len(texts))]
        for index in self._indexes:
            for text_index, match in index.best_matches(words):
                matches[text_index].append(match)
        return pa.array(matches, pa.list_(_MATCH_ARROW_TYPE))


def with_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
    output_col: str = "matches",
    max_shard_bytes: int = MAX_SHARD_BYTES,
) -> DataFrame:
    """Add a sorted array of ``(item_id, first_word, n_words, similarity)`` with each matched item's best window.

    ``benchmark`` has an integer ``item_id`` and a ``text`` column. Words are runs of letters and digits,
    lowercased and indexed from 0, so matching ignores case and punctuation. An item shorter than a shingle must
    match word for word. Null and empty texts on either side never match. Items are deduplicated by id and text.

    The documents are not shuffled. A benchmark larger than ``max_shard_bytes`` is searched one shard at a time,
    checkpointing the documents between shards. Sharding does not affect the result.
    """
    items = (
        benchmark.where("text IS NOT NULL")
        .select(col("item_id").cast("long"), "text")
        .distinct()
    )
    result = documents.withColumn(output_col, array().cast(_MATCHES_TYPE))
    for shard_index, shard in enumerate(
        _iter_shards(checkpoint(items), max_shard_bytes)
    ):
        match_udf = make_text_udf(
            BenchmarkIndex(shard, settings).best_matches, _MATCHES_TYPE
        )
        result = (checkpoint(result) if shard_index else result).withColumn(
            output_col, concat(output_col, match_udf("text"))
        )
    return result.withColumn(output_col, sort_array(output_col))


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Drop documents for which :func:`with_benchmark_matches` finds a match, leaving the rest unchanged."""
    rows = documents.select(struct("*").alias("document"), "text")
    return (
        with_benchmark_matches(rows, benchmark, settings)
        .where(F.size("matches") == 0)
        .select("document.*")
    )


def _iter_shards(
    items: DataFrame, max_bytes: int, depth: int = 0
) -> Iterator[pa.Table]:
    """Recursively hash-partition items into Arrow tables holding at most ``max_bytes`` of text or a single item."""
    n_items, n_bytes = items.agg(count("*"), F.sum(octet_length("text"))).first()
    if n_items > 1 and n_bytes > max_bytes:
        n_shards = math.ceil(n_bytes / max_bytes) + 1
        shard_key = pmod(xxhash64(lit(depth), "item_id", "text"), lit(n_shards))
        for shard_index in range(n_shards):
            yield from _iter_shards(
                items.where(shard_key == shard_index), max_bytes, depth + 1
            )
    elif n_items:
        yield items.toArrow()
