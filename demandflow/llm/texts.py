"""Utilities for Arrow text batches within a task: size-bounded slicing, word tokenization and per-value caching."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Approximate amount of text a task processes at a time; a larger text gets its own slice.
MAX_SLICE_BYTES = 4 << 20
MAX_REMEMBERED_BYTES = 48 << 20

NON_LETTER_PATTERN = r"[^\pL\pM]+"
NON_ALPHANUMERIC_PATTERN = r"[^\pL\pM\pN]+"

ArrayTransform = Callable[[pa.Array], pa.Array]


def make_text_udf(
    transform: ArrayTransform, result_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``transform`` to slices of whole texts, treating nulls as empty strings."""
    data_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(data_type)

    def convert_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in iter_text_slices(batch):
                yield transform(texts).cast(arrow_type)
                release_memory()

    return arrow_udf(convert_texts, data_type)


def release_memory() -> None:
    """Release unused Arrow memory to the OS. A long-lived process would otherwise retain its peak allocation."""
    pa.default_memory_pool().release_unused()


def iter_text_slices(
    texts: pa.Array, n_bytes: int = MAX_SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield the texts in order, in slices of about ``n_bytes``, replacing nulls with empty strings."""
    texts = texts.cast(pa.large_string()).fill_null("")
    for row_slice in slice_by_size(pc.binary_length(texts).to_numpy(), n_bytes):
        yield texts[row_slice]


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices covering all items, each either a single item or at most ``limit`` in total size."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``sizes``: each item's start offset, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, stop)`` into one array."""
    offsets = sizes_to_offsets(stops - starts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], stops - starts)


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive offsets along the last axis. Empty segments sum to zero."""
    is_nonempty = offsets[:-1] < offsets[1:]
    sums = np.zeros((*values.shape[:-1], len(is_nonempty)), values.dtype)
    sums[..., is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], axis=-1)
    return sums


def to_list(values: pa.Array) -> list:
    """Convert a string, binary or boolean array to a list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return the offsets of the lists within ``lists.flatten()``."""
    return sizes_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def flat_map(lists: pa.Array, transform: ArrayTransform) -> pa.Array:
    """Flat-map ``transform`` over the elements of each list, evaluating each distinct element only once."""
    elements = lists.flatten().dictionary_encode()
    transformed = transform(elements.dictionary).take(elements.indices)
    return pa.LargeListArray.from_arrays(
        transformed.offsets.take(list_offsets(lists)), transformed.values
    )


def at_spaces(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets of the spaces in UTF-8 data."""
    return np.flatnonzero(data == ord(" "))


def split_chunks(
    texts: pa.Array, find_boundaries: Callable[[np.ndarray], np.ndarray] = at_spaces
) -> pa.Array:
    """Split each text into chunks before the byte offsets from ``find_boundaries``. Zero-copy and lossless."""
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[find_boundaries(data)] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return pa.LargeListArray.from_arrays(np.searchsorted(boundaries, offsets), chunks)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words of a batch: text ``i`` consists of ``vocabulary[index[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    index: np.ndarray
    offsets: np.ndarray

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, given per vocabulary entry, over the words of each text."""
        return sum_segments(values[self.index], self.offsets)


def split_words(
    texts: pa.Array,
    separators: str = NON_ALPHANUMERIC_PATTERN,
    lower: str = "utf8_lower",
) -> TokenizedTexts:
    """Lowercase with the Arrow function ``lower`` and split into words on ``separators``, which must match spaces."""
    chunks = split_chunks(texts)
    encoded = chunks.values.dictionary_encode()
    parts = pc.split_pattern_regex(
        pc.call_function(lower, [encoded.dictionary]), separators
    )
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    words = parts.values.filter(is_word).dictionary_encode()
    ids_by_chunk = pa.LargeListArray.from_arrays(
        sizes_to_offsets(is_word)[parts.offsets], words.indices
    ).take(encoded.indices)
    word_ids = ids_by_chunk.values.to_numpy().astype(np.intp)
    return TokenizedTexts(
        words.dictionary, word_ids, ids_by_chunk.offsets.take(chunks.offsets).to_numpy()
    )


class CachedTransform:
    """Memoizes a transform of distinct values across a task's slices. The cache resets above a memory limit."""

    def __init__(self, transform: ArrayTransform) -> None:
        self._convert = transform
        self._keys = self._results = None

    def __call__(self, values: pa.Array) -> pa.Array:
        if (
            self._keys is None
            or self._keys.nbytes + self._results.nbytes > MAX_REMEMBERED_BYTES
        ):
            self._keys, self._results = values, self._convert(values)
            return self._results
        # Look up the cached keys in the input so that the hash table is built from the smaller side.
        input_indices = pc.index_in(self._keys, values).fill_null(-1).to_numpy()
        cache_indices = np.full(len(values), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        cache_misses = values.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._keys) + np.arange(
            len(cache_misses)
        )
        self._keys = pa.concat_arrays([self._keys, cache_misses])
        self._results = pa.concat_arrays([self._results, self._convert(cache_misses)])
        return self._results.take(cache_indices)
