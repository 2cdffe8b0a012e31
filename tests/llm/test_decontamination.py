"""Test benchmark matching against a brute-force sliding-window search. All benchmark items are synthetic."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from demandflow.llm.decontamination import (
    BenchmarkIndex,
    MatchSettings,
    Shingles,
    drop_contaminated,
    with_benchmark_matches,
)
from demandflow.llm.hamming_index import HammingIndex
from demandflow.llm.queries import benchmark_contamination
from demandflow.llm.texts import split_words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_text_array,
    make_documents,
    make_random_words,
    make_random_text,
    with_extra_columns,
)
from tests.support import query_duckdb, get_executed_plan, make_df, collect_sorted_rows


def reference_fingerprint(words: list[str], width: int) -> int:
    hashes, weights = Shingles.of(split_words(to_text_array([" ".join(words)])), width)
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * weights[hashes >> bit & 1 == 1].sum() > weights.sum()
    )


def reference_matches(
    words: list[str], items: list[list[str]], settings: MatchSettings
) -> list[tuple]:
    def compute_shingle_weights(tokens: list[str], width: int) -> Counter:
        shingles = Counter(
            tuple(tokens[start : start + width])
            for start in range(len(tokens) - width + 1)
        )
        return Counter(
            {shingle: n * len("".join(shingle)) for shingle, n in shingles.items()}
        )

    matches = []
    for item_id, item in enumerate(items):
        width, candidates = min(len(item), settings.shingle_words), []
        item_weights = compute_shingle_weights(item, width)
        for start in range(max(len(words) - len(item), 0) + 1):
            window = words[start : start + len(item)]
            window_weights = compute_shingle_weights(window, width)
            similarity = (window_weights & item_weights).total() / (
                window_weights | item_weights
            ).total()
            if similarity >= settings.min_similarity:
                if (
                    reference_fingerprint(window, width)
                    ^ reference_fingerprint(item, width)
                ).bit_count() <= settings.radius:
                    candidates.append((item_id, start, len(window), similarity))
        matches += [max(candidates, key=lambda match: match[3])] if candidates else []
    return matches


@pytest.mark.parametrize("radius", [0, 5, 6, 17, 20])
def test_hamming_index_finds_all_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 200, np.uint64)
    groups = rng.integers(1, 4, 200)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.permutation(64)[: radius + i % 2])
        for i in range(1000)
    ]
    queries = np.tile(fingerprints, 5) ^ np.array(flip_masks, np.uint64)
    query_groups = rng.integers(1, 4, 1000)
    is_match = (np.bitwise_count(queries[:, None] ^ fingerprints) <= radius) & (
        query_groups[:, None] == groups
    )
    actual = HammingIndex(fingerprints, groups, radius).within_radius(
        queries, query_groups
    )
    assert is_match.sum() > 100 and np.array_equal(actual, np.nonzero(is_match))


@pytest.mark.parametrize(
    "matching",
    [MatchSettings(), MatchSettings(shingle_words=2, min_similarity=0.5, radius=13)],
)
def test_best_matches_agree_with_brute_force(matching):
    rng = random.Random(4)
    vocabulary = make_random_words(12, 4)
    items = [
        rng.choices(vocabulary, k=size) for size in (2, 4, 5, 9, 30, 30, 61, 90)
    ] + [vocabulary[:2] * 9]
    texts = []
    for item in items * 7:
        edited = item[rng.choice([0, 0, 1, 3]) :]
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(item))
            edited[position : position + rng.randrange(2)] = rng.choices(
                vocabulary, k=rng.randrange(2)
            )
        prefix, suffix = (
            rng.choices(vocabulary, k=rng.choice([0, 0, 1, 25])) for _ in range(2)
        )
        texts.append(prefix + edited + suffix)

    index = BenchmarkIndex(
        pa.table({"item_id": range(len(items)), "text": list(map(" ".join, items))}),
        matching,
    )
    actual = index.best_matches(to_text_array(list(map(" ".join, texts)))).to_pylist()
    expected = [reference_matches(words, items, matching) for words in texts]
    assert [
        sorted(tuple(match.values()) for match in matches) for matches in actual
    ] == expected
    assert sum(match[3] < 1 for matches in expected for match in matches) > 5


def test_handles_edge_case_rows_and_sharded_benchmark(spark):
    first = make_random_text(30, 1)
    second = make_random_text(12, 2)
    items = [
        (1, first),
        (1, first),
        (2, second),
        (None, second),
        (3, None),
        (4, " ?! "),
        (1, make_random_text(40, 3)),
    ]
    benchmark = with_extra_columns(
        make_df(spark, "item_id long, text string", items), "doc_id", "matches"
    )
    contaminated_texts = [
        f"{make_random_text(80_000, 9)}\n{first.upper().replace(' ', ', ')}.",
        f"{second} {first} {second}",
    ]
    documents = make_documents(
        spark, [*contaminated_texts, *EDGE_CASE_TEXTS, first[: len(first) // 2]]
    )
    documents = with_extra_columns(
        documents.union(documents), "matches", "document", "item_id"
    )

    unsharded_df = with_benchmark_matches(documents, benchmark)
    expected = {
        0: [(1, 80_000, 30, 1.0)],
        1: [(None, 0, 12, 1.0), (1, 12, 30, 1.0), (2, 0, 12, 1.0)],
    }
    for result in (
        unsharded_df,
        with_benchmark_matches(documents, benchmark, max_shard_bytes=400),
    ):
        rows = result.select("doc_id", "matches").collect()
        assert len(rows) == documents.count()
        assert all(
            list(map(tuple, row.matches)) == expected.get(row.doc_id, [])
            for row in rows
        )

    clean_df = drop_contaminated(documents, benchmark)
    assert collect_sorted_rows(clean_df) == collect_sorted_rows(
        documents.where("doc_id > 1")
    ) and "Exchange" not in get_executed_plan(clean_df)
    assert drop_contaminated(documents, benchmark.limit(0)).count() == documents.count()
    assert drop_contaminated(documents.limit(0), benchmark).isEmpty()


def test_flags_sample_documents_containing_benchmark_items(spark, data_dir):
    expected = query_duckdb(
        data_dir,
        "SELECT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)",
    )
    actual = benchmark_contamination(spark, data_dir).toPandas()
    assert len(expected) and set(actual.doc_id[actual.contaminated]) == set(
        expected.doc_id
    )
