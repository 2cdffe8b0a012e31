"""Exact top-k inner-product search by exhaustive term-at-a-time accumulation.

Vectors are quantized to integers, and each non-zero component is a term. Queries and candidates are hashed
into blocks, and each block pair is processed in one task. The task builds posting lists from the candidates,
accumulates each query's weighted postings into a dense score array, and selects the top k with ``np.partition``.
Spark then merges the per-block results. No vectors are collected to the driver.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from demandflow.llm.texts import list_offsets
from demandflow.operators.groups import top
from demandflow.session import checkpoint

# Approximate number of vector components per block.
BLOCK_COMPONENTS = 1 << 20

_INT64_INFO = np.iinfo(np.int64)

Postings = dict[int, tuple[np.ndarray | slice, np.ndarray]]


class _SparseEntries(NamedTuple):
    """The non-zero components of a batch of vectors in coordinate (COO) format, sorted by row."""

    row: np.ndarray
    term: np.ndarray
    weight: np.ndarray


def find_top_k(
    queries: DataFrame, candidates: DataFrame, k: int = 5, scale: int = 256
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``query_id, rank, vec_id, score``.

    Both inputs need an integer ``vec_id`` and an ``embedding``; other columns are ignored. Each component ``x``
    is quantized to ``floor(scale * x)``, the score is the integer inner product, and ties go to the smaller id.
    A query never matches its own id. Rows are dropped if the id or vector is null, or a component is null or
    non-finite. Duplicate ids are resolved by keeping the lexicographically greatest vector. Shorter vectors are
    zero-padded. Components and scores are clamped to the int64 range.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _prepare_vectors(queries)
    candidates = _prepare_vectors(candidates)
    n_query_blocks = _count_blocks(queries)
    n_candidate_blocks = _count_blocks(candidates)
    queries = _replicate_to_block_pairs(
        queries, "query_block", n_query_blocks, "candidate_block", n_candidate_blocks
    )
    candidates = _replicate_to_block_pairs(
        candidates, "candidate_block", n_candidate_blocks, "query_block", n_query_blocks
    )

    def search_block_pair(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _search_block(query_block, candidate_block.sort_by("vec_id"), k, scale)

    # Block pairs are compute-heavy for their size, so set the partition count explicitly instead of relying on AQE.
    partition_cols = ("query_block", "candidate_block")
    n_block_pairs = n_query_blocks * n_candidate_blocks
    block_top_k = (
        queries.repartition(n_block_pairs, *partition_cols)
        .groupBy(*partition_cols)
        .cogroup(
            candidates.repartition(n_block_pairs, *partition_cols).groupBy(
                *partition_cols
            )
        )
        .applyInArrow(search_block_pair, "query_id long, vec_id long, score long")
    )
    return top(block_top_k, ["query_id"], [desc("score"), "vec_id"], k, "rank").select(
        "query_id", "rank", "vec_id", "score"
    )


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    vectors = vectors.where(col("vec_id").isNotNull() & is_finite)
    by_id = vectors.groupBy(col("vec_id").cast("long").alias("vec_id"))
    return checkpoint(by_id.agg(F.max("embedding").alias("embedding")))


def _count_blocks(vectors: DataFrame) -> int:
    n_components = vectors.agg(F.sum(size("embedding") + 1)).first()[0] or 1
    return math.ceil(n_components / BLOCK_COMPONENTS)


def _replicate_to_block_pairs(
    vectors: DataFrame,
    block_col: str,
    n_blocks: int,
    other_col: str,
    n_other_blocks: int,
) -> DataFrame:
    """Hash each vector to a block and replicate it once per block on the other side."""
    return vectors.select(
        "vec_id",
        "embedding",
        pmod(xxhash64("vec_id"), lit(n_blocks)).cast("int").alias(block_col),
        explode(sequence(lit(0), lit(n_other_blocks - 1))).alias(other_col),
    )


def _search_block(
    queries: pa.Table, candidates: pa.Table, k: int, scale: int
) -> pa.Table:
    """Return the top ``k`` candidates for each query. Candidates must be sorted by id."""
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    query_entries = _entries(queries, scale)
    candidate_entries = _entries(candidates, scale)
    if _may_overflow(query_entries, candidate_entries):
        candidate_entries = candidate_entries._replace(
            weight=candidate_entries.weight.astype(object)
        )
    postings = _build_postings(candidate_entries, len(candidate_ids))

    results = {"query_id": [], "vec_id": [], "score": []}
    starts = np.searchsorted(query_entries.row, np.arange(len(query_ids) + 1))
    for query_id, start, stop in zip(query_ids.tolist(), starts, starts[1:]):
        scores = np.zeros(len(candidate_ids), candidate_entries.weight.dtype)
        for term, weight in zip(
            query_entries.term[start:stop].tolist(),
            query_entries.weight[start:stop].tolist(),
        ):
            if term in postings:
                rows, weights = postings[term]
                scores[rows] += weight * weights
        non_self_indices = np.flatnonzero(candidate_ids != query_id)
        scores = (
            scores[non_self_indices]
            .clip(_INT64_INFO.min, _INT64_INFO.max)
            .astype(np.int64)
        )
        top_indices = _top_k_indices(scores, k)
        results["query_id"] += [query_id] * len(top_indices)
        results["vec_id"] += candidate_ids[non_self_indices[top_indices]].tolist()
        results["score"] += scores[top_indices].tolist()
    return pa.table(
        {name: pa.array(values, pa.int64()) for name, values in results.items()}
    )


def _entries(vectors: pa.Table, scale: int) -> _SparseEntries:
    embeddings = vectors["embedding"].combine_chunks()
    offsets = list_offsets(embeddings)
    with np.errstate(over="ignore"):
        quantized = np.floor(embeddings.flatten().to_numpy().astype(np.float64) * scale)
    too_large = quantized >= -float(_INT64_INFO.min)
    weights = np.where(too_large, 0, quantized.clip(_INT64_INFO.min)).astype(np.int64)
    weights[too_large] = _INT64_INFO.max
    nonzero_indices = np.flatnonzero(weights)
    rows = np.searchsorted(offsets, nonzero_indices, "right") - 1
    return _SparseEntries(
        rows, nonzero_indices - offsets[rows], weights[nonzero_indices]
    )


def _may_overflow(queries: _SparseEntries, candidates: _SparseEntries) -> bool:
    max_abs = [
        max(-int(side.weight.min(initial=0)), int(side.weight.max(initial=0)))
        for side in (queries, candidates)
    ]
    return math.prod(max_abs) * (int(queries.term.max(initial=0)) + 1) > _INT64_INFO.max


def _build_postings(entries: _SparseEntries, n_rows: int) -> Postings:
    """Build each term's posting list of rows and weights. Frequent terms are stored densely and need no row index."""
    term_order = np.argsort(entries.term, kind="stable")
    terms, starts = np.unique(entries.term[term_order], return_index=True)
    postings: Postings = {}
    for term, indices in zip(terms.tolist(), np.split(term_order, starts[1:])):
        rows = entries.row[indices]
        weights = entries.weight[indices]
        if 4 * len(rows) > n_rows:
            dense = np.zeros(n_rows, weights.dtype)
            dense[rows] = weights
            rows, weights = slice(None), dense
        postings[term] = (rows, weights)
    return postings


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores without sorting. Ties go to the lower index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    threshold = np.partition(scores, -k)[-k]
    return np.concatenate(
        [np.flatnonzero(scores > threshold), np.flatnonzero(scores == threshold)]
    )[:k]
