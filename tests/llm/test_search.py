"""Test exact top-k vector search against a brute-force comparison of all pairs."""

import math
import random

from demandflow.llm import search
from demandflow.llm.queries import nearest_vectors
from demandflow.llm.queries_sql import NEAREST_VECTORS
from demandflow.llm.search import find_top_k
from tests.llm.support import with_extra_columns
from tests.support import assert_same_rows, duckdb_over, make_df, collect_sorted_rows

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_search(
    vectors: dict[int, list[float]], query_ids: list[int], k: int
) -> list[tuple]:
    def score(left_id: int, right_id: int) -> int:
        return sum(
            math.floor(256 * x) * math.floor(256 * y)
            for x, y in zip(vectors[left_id], vectors[right_id])
        )

    results = []
    for query_id in query_ids:
        top_k = sorted(
            (-score(query_id, vec_id), vec_id)
            for vec_id in vectors
            if vec_id != query_id
        )[:k]
        results += [
            (query_id, rank, vec_id, -negated_score)
            for rank, (negated_score, vec_id) in enumerate(top_k, 1)
        ]
    return sorted(results)


def test_handles_sparse_tied_and_invalid_vectors_across_blocks(spark, monkeypatch):
    rng = random.Random(1)
    vectors = {
        vec_id: [
            rng.uniform(-1, 1) * (rng.random() < 2 / (dim + 1))
            for dim in range(rng.choice([5, 30, 30]))
        ]
        for vec_id in range(-20, 200)
    }
    vectors |= dict.fromkeys(range(200, 300), vectors[0]) | {
        300: [],
        310: [0.0] * 30,
        320: [-0.001] * 5000,
    }
    invalid_rows = [
        (400, None),
        (410, [1.0, None]),
        (420, [math.nan]),
        (430, [-math.inf]),
        (None, [9.0]),
    ]
    df = make_df(spark, SCHEMA, [*vectors.items(), (10, vectors[10]), *invalid_rows])
    df = with_extra_columns(df, "score", "rank", "query_id", "query_block")

    monkeypatch.setattr(search, "BLOCK_COMPONENTS", 3000)
    actual = find_top_k(df.where("vec_id % 10 = 0"), df, k=4)
    assert collect_sorted_rows(actual) == brute_force_search(
        vectors, [vec_id for vec_id in vectors if vec_id % 10 == 0], 4
    )


def test_handles_few_candidates_and_score_overflow(spark):
    df = make_df(
        spark, SCHEMA, [(0, [1e308, 1.0]), (1, [-1e30]), (2, [0.0, 2.0]), (3, [4.0])]
    )
    expected = [(0, 1, 3, 2**63 - 1), (0, 2, 2, 256 * 512), (0, 3, 1, -(2**63))]
    assert collect_sorted_rows(find_top_k(df.where("vec_id = 0"), df)) == expected


def test_returns_no_rows_for_self_match_or_empty_input(spark):
    df = make_df(spark, SCHEMA, [(0, [1.0])])
    for queries, candidates in ((df, df), (df, df.limit(0)), (df.limit(0), df)):
        assert find_top_k(queries, candidates).collect() == []


def test_sample_vectors_match_sql(spark, data_dir):
    expected = duckdb_over(data_dir).sql(NEAREST_VECTORS).to_arrow_table()
    assert_same_rows(nearest_vectors(spark, data_dir).toArrow(), expected)
