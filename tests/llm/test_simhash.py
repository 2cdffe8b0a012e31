"""Test SimHash fingerprints, pigeonring edges and connected components against brute force."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from demandflow.llm import pigeonring
from demandflow.llm.components import connected_components
from demandflow.llm.pigeonring import Ring, find_spanning_edges
from demandflow.llm.queries import near_duplicates
from demandflow.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprint,
    group_near_duplicates,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    make_documents,
    make_random_text,
    make_documents_from_rows,
    load_sample_texts,
    with_extra_columns,
)
from tests.support import make_df, sort_rows, collect_sorted_rows


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def close_pairs(fingerprints: dict[int, int]) -> list[tuple[int, int]]:
    pairs = combinations(fingerprints, 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= 4
    ]


def test_fingerprints_match_reference_for_edge_cases_ties_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "five words make two shingles",
        "same " * 9,
        make_random_text(70_000, 1),
    ]
    actual = make_documents(spark, texts).select("doc_id", compute_fingerprint("text"))
    assert [
        fingerprint % 2**64 for _, fingerprint in collect_sorted_rows(actual)
    ] == list(map(plain_fingerprint, texts))


@pytest.mark.parametrize(
    "distance, key_segments", [(0, 1), (1, 2), (3, 3), (4, 3), (4, 4), (4, 5)]
)
def test_probes_cover_all_differences_within_hamming_distance(distance, key_segments):
    ring = Ring(distance)
    masks, prefixes = ring.probes(key_segments)
    single_bits = [1 << bit for bit in range(64)]
    unmatched = np.array(
        [
            sum(bits)
            for n in range(distance + 1)
            for bits in combinations(single_bits, n)
        ],
        np.uint64,
    )
    for probe, mask in enumerate(masks):
        candidates = np.flatnonzero(unmatched & mask == 0)
        matched = ring.close_pairs(
            unmatched[candidates], np.full(len(candidates), probe), prefixes
        )
        unmatched = np.delete(unmatched, candidates[matched])
    assert not len(unmatched)


def test_chain_over_distance_threshold_is_pruned_before_verification():
    ring = Ring(4)
    masks, prefixes = ring.probes(3)
    fourth_segment_diff = np.array([0b11 << 21], np.uint64)
    assert not fourth_segment_diff & masks[0]
    assert not len(ring.close_pairs(fourth_segment_diff, np.array([0]), prefixes))


def test_key_length_grows_with_corpus_size():
    assert [Ring(4).key_segments(n) for n in (0, 10**7, 10**9, 10**11)] == [3, 3, 4, 5]


@pytest.mark.parametrize("counted_per_tile", [16, 1])
def test_skewed_buckets_preserve_connectivity_regardless_of_size_estimates(
    spark, monkeypatch, counted_per_tile
):
    rng, fingerprints = random.Random(5), set()
    for centre in [rng.getrandbits(64) for _ in range(3)]:
        for _ in range(400):
            fingerprints.add(
                (
                    centre
                    ^ sum(1 << bit for bit in rng.sample(range(40), rng.randint(1, 6)))
                )
                - 2**63
            )
    expected = find_connected_components(
        fingerprints, close_pairs({value: value for value in fingerprints})
    )
    assert 20 < len(set(expected.values())) < len(fingerprints) / 2

    monkeypatch.setattr(pigeonring, "TILE_ROWS", 16)
    monkeypatch.setattr(pigeonring, "_COUNTED_PER_TILE", counted_per_tile)
    edges = find_spanning_edges(
        make_df(spark, "fingerprint long", [(value,) for value in fingerprints]), 4
    )
    assert find_connected_components(fingerprints, edges.collect()) == expected


def test_connected_components_of_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(2).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 400)),
        (900, 900),
        (100, 500),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(make_df(spark, "a long, b long", edges))
    assert collect_sorted_rows(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_sample_documents_match_brute_force(spark, data_dir):
    fingerprints = {
        doc_id: plain_fingerprint(text)
        for doc_id, text in load_sample_texts(data_dir).items()
    }
    component_ids = find_connected_components(fingerprints, close_pairs(fingerprints))
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in fingerprints
    ]
    assert collect_sorted_rows(near_duplicates(spark, data_dir)) == expected


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text, other_text, third_text, null_id_text = (
        make_random_text(2000, seed) for seed in range(4)
    )
    rows = [
        (7, text),
        (3, text + " more"),
        (3, text + " more"),
        (None, text.upper()),
        (9, other_text),
        (9, third_text),
    ]
    rows += [
        (None, null_id_text),
        (21, ""),
        (20, None),
        *((doc_id, other_text) for doc_id in range(100, 160)),
    ]
    documents = with_extra_columns(
        make_documents_from_rows(spark, rows), "fingerprint", "smallest", "row"
    )

    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    expected = [
        (3, text + " more"),
        (9, other_text),
        (9, third_text),
        (None, null_id_text),
        (20, None),
    ]
    assert collect_sorted_rows(deduplicated_df) == sort_rows(
        (*row, "fingerprint", "smallest", "row") for row in expected
    )


def test_deduplicates_rows_with_null_id_or_text(spark):
    rows = (
        [(None, None)] * 3
        + [(None, make_random_text(50, 1))] * 2
        + [(1, make_random_text(50, 2))]
    )
    assert collect_sorted_rows(
        drop_near_duplicates(make_documents_from_rows(spark, rows))
    ) == sort_rows(set(rows))


def test_grouping_preserves_duplicate_rows_and_handles_empty_input(spark):
    documents = with_extra_columns(
        make_documents_from_rows(spark, [(2, None), (2, None), (1, " ")]),
        "component_id",
    )
    assert collect_sorted_rows(group_near_duplicates(documents)) == [
        (1, 0, 1),
        (2, 0, 1),
        (2, 0, 1),
    ]
    assert group_near_duplicates(documents.limit(0)).isEmpty()
