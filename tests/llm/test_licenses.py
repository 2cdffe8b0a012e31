"""Test the suffix automaton against brute force, and licence detection on synthetic texts."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from demandflow.llm.license_texts import TEXTS, Template
from demandflow.llm.licenses import LicenseScanner, scan_licenses
from demandflow.llm.queries import document_licenses
from demandflow.llm.queries_sql import BASE_LICENSE_POSITIONS
from demandflow.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import (
    to_text_array,
    make_documents,
    make_random_text,
    with_extra_columns,
)
from tests.support import assert_same_rows, duckdb_over

TOKENS = st.lists(st.integers(0, 2), min_size=1, max_size=14)


def scan(text: str, scanner: LicenseScanner = LicenseScanner()) -> dict:
    return scanner(to_text_array([text]))[0].as_py()


@settings(max_examples=300, deadline=None)
@given(
    st.lists(TOKENS, max_size=4),
    st.lists(st.integers(0, 3), max_size=30),
    st.integers(1, 4),
)
def test_automaton_finds_all_maximal_matches(sequences, text, min_length):
    expected, max_lengths = [], [0] * len(text)
    for source, sequence in enumerate(sequences):
        for start in range(len(text)):
            for source_start in range(len(sequence)):
                length = [
                    *(a == b for a, b in zip(text[start:], sequence[source_start:])),
                    False,
                ].index(False)
                for offset in range(length):
                    max_lengths[start + offset] = max(
                        max_lengths[start + offset], offset + 1
                    )
                extends_left = (
                    start
                    and source_start
                    and text[start - 1] == sequence[source_start - 1]
                )
                if length >= min(min_length, len(sequence)) and not extends_left:
                    expected.append((source, start, source_start, length))

    automaton = SuffixAutomaton(sequences, min_length)
    assert [length for length, _ in automaton.matching_statistics(text)] == max_lengths
    assert sorted(automaton.maximal_matches(text)) == expected


@pytest.mark.parametrize("label", TEXTS)
def test_distinguishes_similar_licenses_in_block_comment(label):
    comment = TEXTS[label].upper().replace("\n", "\n * ")
    result = scan(f"{make_random_text(20, 1)} /*{comment}*/ {make_random_text(30, 2)}")
    text_spans = [
        tuple(span.values()) for span in result["licenses"] if span["name"] is None
    ]
    assert text_spans == [(20, result["n_words"] - 50, label, None, 1.0)]


def test_matches_are_chained_across_edits_but_not_across_long_gaps():
    edited = (
        TEXTS["bsd-3-clause"]
        .replace("the copyright holder", "Made Up Widgets Ltd")
        .replace("SPECIAL,", "")
    )
    first, second = scan(f"{edited} {make_random_text(100, 1)} {edited}")["licenses"]
    assert (
        first["label"] == second["label"] == "bsd-3-clause"
        and 0.95 < first["coverage"] < 1
    )

    words = TEXTS["mit"].split()
    halves = " ".join(words[:80]), " ".join(words[80:])
    assert [
        span["label"]
        for span in scan(f" {make_random_text(25, 1)} ".join(halves))["licenses"]
    ] == ["mit"]
    for fragmented_text in (
        f" {make_random_text(50, 1)} ".join(halves),
        " ".join(reversed(halves)),
    ):
        assert (
            scan(fragmented_text)["licenses"] == []
            and 0.45 < scan(fragmented_text)["score"] < 0.6
        )


def test_handles_custom_templates_and_overlapping_names():
    scanner = LicenseScanner(
        [Template("echo", "name", "la la"), Template("short", "name", "Proprietary")]
    )
    spans = scan("la la la, PROPRIETARY", scanner)["licenses"]
    assert [(span["label"], span["first_word"]) for span in spans] == [
        ("echo", 0),
        ("echo", 1),
        ("short", 3),
    ]


def test_handles_edge_case_and_long_texts(spark):
    two_mentions = "CC_BY\x00nc/cc by\nNC"
    texts = [
        None,
        "",
        "?!",
        two_mentions,
        two_mentions,
        "cc\u00a0by nc, écc by nc",
        make_random_text(90_000, 1) + " Under the MIT license",
    ]
    documents = with_extra_columns(
        make_documents(spark, texts), "score", "licenses", "other"
    )
    rows = scan_licenses(documents).orderBy("doc_id").collect()
    assert [
        (
            row.n_words,
            row.score,
            [(span.label, span.first_word) for span in row.licenses],
        )
        for row in rows
    ] == [
        *[(0, 0, [])] * 3,
        *[(6, 1, [("cc-by-nc", 0), ("cc-by-nc", 3)])] * 2,
        (5, 0, []),
        (90_004, 1, [("mit", 90_000)]),
    ]
    assert rows[0].other == "other" and scan_licenses(documents.limit(0)).isEmpty()


def test_sample_documents_match_sql(spark, data_dir):
    expected = duckdb_over(data_dir).sql(BASE_LICENSE_POSITIONS).to_arrow_table()
    actual = document_licenses(spark, data_dir).toArrow()
    assert_same_rows(actual.select(expected.column_names), expected)
    assert all(
        set(row["base_labels"].split(",")) <= {"", *row["labels"].split(",")}
        for row in actual.to_pylist()
    )
