"""Test BPE encoding and decoding against ``tokenizers``, and speculative encoding against a reference merge."""

import json
import random
from hashlib import sha256
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from demandflow.llm import bpe
from demandflow.llm.merges import MergeTable
from demandflow.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, bpe_round_trip
from demandflow.llm.texts import sizes_to_offsets
from demandflow.llm.tokenizing import LibraryEncoder, TokenizerFile, get_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_text_array,
    make_documents,
    make_random_text,
    load_sample_texts,
    with_extra_columns,
)
from tests.support import collect_sorted_rows

FRAGMENTS = [
    *" \n\t.,'<>|×ÀßÿªaAeést1\u00a0\u0301\u2003Σ",
    "  ",
    "'s",
    "'ll",
    "the",
    "ing",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=30
).map("".join)


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def coders(request):
    file = TokenizerFile(get_tokenizer_path(request.param))
    return file.load(), bpe.BpeEncoder(file), bpe.BpeDecoder(file), LibraryEncoder(file)


@settings(max_examples=200, deadline=None)
@given(texts=st.lists(TEXTS | st.sampled_from(EDGE_CASE_TEXTS[1:]), max_size=8))
def test_encoding_and_decoding_arbitrary_text_matches_library(coders, texts):
    tokenizer, encode, decode, encode_by_chunks = coders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    ids = encode(to_text_array(texts))
    assert (
        ids.to_pylist()
        == expected
        == encode_by_chunks(to_text_array(texts)).to_pylist()
    )
    assert decode(ids).to_pylist() == tokenizer.decode_batch(
        expected, skip_special_tokens=False
    )


def test_decoding_arbitrary_ids_matches_library(coders):
    tokenizer, _, decode, _ = coders
    rng = random.Random(1)
    id_lists = [
        [rng.randrange(limit) for _ in range(20)] for limit in (300, 52_000) * 100
    ]
    assert decode(pa.array(id_lists)).to_pylist() == tokenizer.decode_batch(
        id_lists, skip_special_tokens=False
    )
    assert decode(pa.array([None, [], [None, -1]])).to_pylist() == [""] * 3


@pytest.mark.parametrize("seed", range(12))
def test_speculative_encoding_matches_reference_for_random_merge_rules(seed):
    rng = random.Random(seed)
    vocab = {"a": 0, "b": 1}
    rules = {}
    while len(rules) < 25:
        left, right = rng.choices([token for token in vocab if len(token) < 4], k=2)
        rules[vocab[left], vocab[right]] = vocab.setdefault(left + right, len(vocab))
    merge_order = rng.sample(list(rules), len(rules)) if seed % 3 == 0 else list(rules)

    def reference_merge(tokens: list[int]) -> list[int]:
        while candidates := [
            (merge_order.index(pair), i)
            for i, pair in enumerate(pairwise(tokens))
            if pair in rules
        ]:
            rank, i = min(candidates)
            tokens = [*tokens[:i], rules[merge_order[rank]], *tokens[i + 2 :]]
        return tokens

    words = [list(word) for size in range(11) for word in product((0, 1), repeat=size)]
    table = MergeTable(
        [(*pair, rules[pair]) for pair in merge_order], [0, 1], len(vocab)
    )
    actual = table.encode(
        np.array([s for word in words for s in word]),
        sizes_to_offsets(list(map(len, words))),
    )
    assert actual.to_pylist() == list(map(reference_merge, words))


def test_falls_back_to_exact_merge_only_when_speculation_fails(monkeypatch):
    a, b, c, bc, ab = range(5)
    table = MergeTable([(b, c, bc), (a, b, ab)], [a, b, c], 5)
    merge_calls = []
    original_merge = table.merge
    monkeypatch.setattr(
        table,
        "merge",
        lambda symbols: merge_calls.append(symbols) or original_merge(symbols),
    )
    actual = table.encode(np.array([a, b, a, a, b, c, b, c]), np.array([0, 3, 6, 8]))
    assert actual.to_pylist() == [[ab, a], [a, bc], [bc]] and merge_calls == [[a, b, c]]


def test_round_trip_preserves_edge_case_and_long_texts(spark):
    path = get_tokenizer_path(BYTE_TOKENIZER)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        make_random_text(30_000, 1),
        make_random_text(10_000, 2).replace(" ", ""),
        "a" * 30_001,
    ]
    documents = with_extra_columns(
        make_documents(spark, texts), "token_ids", "decoded", "other"
    )
    decoded_df = bpe.decode(bpe.encode(documents, path), path)
    tokenizer = TokenizerFile(path).load()
    expected = [
        (n, tokenizer.encode(text or "").ids, text or "", "other")
        for n, text in enumerate(texts)
    ]
    assert (
        collect_sorted_rows(decoded_df.drop("text"))
        == expected
        == collect_sorted_rows(bpe.round_trip(documents, path).drop("text"))
    )
    assert bpe.decode(bpe.encode(documents.limit(0), path), path).collect() == []


def test_unsupported_tokenizer_skips_chunking_and_is_rejected_by_encoder(tmp_path):
    definition = TokenizerFile(get_tokenizer_path(BYTE_TOKENIZER)).definition()
    definition["model"]["dropout"], definition["pre_tokenizer"]["add_prefix_space"] = (
        0.1,
        True,
    )
    (tmp_path / "other.json").write_text(json.dumps(definition))
    file = TokenizerFile(str(tmp_path / "other.json"))
    assert file.chunks(to_text_array(["one two, three"])).to_pylist() == [
        ["one two, three"]
    ]
    with pytest.raises(ValueError, match="dropout"):
        bpe.BpeEncoder(file)


def test_sample_documents_match_library(spark, data_dir):
    tokenizer = TokenizerFile(get_tokenizer_path(WORD_TOKENIZER)).load()
    expected = []
    for doc_id, text in load_sample_texts(data_dir).items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(sha256(text.encode()).hexdigest() for text in hash_inputs),
            )
        )
    assert collect_sorted_rows(bpe_round_trip(spark, data_dir)) == expected
