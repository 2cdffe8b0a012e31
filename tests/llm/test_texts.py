"""Test batch slicing, word splitting, cached transforms and training data sampling."""

from itertools import pairwise

import numpy as np
import pyarrow.compute as pc
import regex

from demandflow.llm import texts
from demandflow.llm.sampling import sample_by_label
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_text_array,
    make_documents,
    make_random_text,
)
from tests.support import make_df


def test_slices_cover_all_items_within_size_limit():
    slices = list(texts.slice_by_size(np.array([4, 4, 30, 0, 9, 1, 1]), 10))
    assert [(s.start, s.stop) for s in slices] == [(0, 2), (2, 3), (3, 6), (6, 7)]


def test_split_words_matches_regex_for_any_slice():
    for batch in (
        to_text_array(EDGE_CASE_TEXTS),
        to_text_array(EDGE_CASE_TEXTS)[5:9],
        to_text_array([""]),
        to_text_array([]),
    ):
        words = texts.split_words(batch)
        actual = [
            words.vocabulary.take(words.index[start:stop]).to_pylist()
            for start, stop in pairwise(words.offsets)
        ]
        assert actual == [
            regex.findall(r"[\p{L}\p{M}\p{N}]+", text)
            for text in pc.utf8_lower(batch).to_pylist()
        ]


def test_cached_transform_computes_values_once_until_cache_is_full(monkeypatch):
    cache_misses = []
    transform = texts.CachedTransform(
        lambda values: cache_misses.extend(values.to_pylist()) or pc.utf8_upper(values)
    )
    assert transform(to_text_array(["a", "b"])).to_pylist() == ["A", "B"]
    assert transform(to_text_array(["c", "b", "a"])).to_pylist() == ["C", "B", "A"]
    monkeypatch.setattr(texts, "MAX_REMEMBERED_BYTES", 0)
    assert transform(to_text_array(["b"])).to_pylist() == ["B"]
    assert cache_misses == ["a", "b", "c", "b"]


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    documents = make_documents(
        spark,
        [
            *(make_random_text(10, seed) for seed in range(600)),
            make_random_text(5000, 0),
            None,
        ],
    )
    labels = make_df(
        spark,
        "doc_id long, label int",
        [(doc_id, int(doc_id % 10 == 0)) for doc_id in range(900)] * 2,
    )

    sample, sample_labels = sample_by_label(
        documents, labels, max_rows=60, max_bytes=10_000
    )
    assert 55 <= len(sample) <= 60 and 0.3 < sample_labels.mean() < 0.7

    smaller_sample, _ = sample_by_label(
        documents.repartition(5), labels.repartition(3), max_rows=60, max_bytes=2000
    )
    assert 1900 < sum(map(len, smaller_sample.to_pylist())) <= 2000
    assert set(smaller_sample.to_pylist()) < set(sample.to_pylist())
