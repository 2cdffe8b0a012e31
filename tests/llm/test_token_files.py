"""Test lossless round trips through the range coder and token files."""

import zlib

import numpy as np
import pytest

from demandflow.llm import token_files
from demandflow.llm.queries import BYTE_TOKENIZER, token_file_round_trip
from demandflow.llm.range_coder import (
    IDS_PER_LANE,
    MAX_VOCABULARY,
    compress,
    decompress,
)
from demandflow.llm.token_files import (
    Block,
    CorruptBlockError,
    read_token_files,
    write_token_files,
)
from demandflow.llm.tokenizing import TokenizerFile, get_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_random_text,
    make_documents_from_rows,
    load_sample_texts,
    with_extra_columns,
)
from tests.support import sort_rows, collect_sorted_rows


def bits_per_id(ids: np.ndarray, vocab_size: int) -> float:
    compressed = compress(ids, vocab_size)
    assert np.array_equal(decompress(compressed, len(ids), vocab_size), ids)
    return 8 * len(compressed) / len(ids)


def reference_token_stream(rows: list[tuple], end_id: int) -> list[tuple]:
    tokenizer = TokenizerFile(get_tokenizer_path(BYTE_TOKENIZER)).load()
    offset = 0
    stream = []
    for doc_id, text in sort_rows(rows):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        stream.append((doc_id, offset, len(ids), np.array(ids, "<u4").tobytes()))
        offset += len(ids)
    return stream


@pytest.mark.parametrize("count", [1, 2, IDS_PER_LANE, IDS_PER_LANE + 1, 70_001])
@pytest.mark.parametrize("n_ids", [1, 3, 256, MAX_VOCABULARY])
def test_round_trip_preserves_arbitrary_ids(count, n_ids):
    rng = np.random.default_rng(count)
    bits_per_id(rng.integers(0, n_ids, count), n_ids)
    # The maximum id raises the lower bound of the range, which triggers long carry propagation chains.
    bits_per_id(
        np.where(rng.random(count) < 0.02, rng.integers(0, n_ids, count), n_ids - 1),
        n_ids,
    )


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(0)
    first, second = rng.integers(0, 64, (2, 200_000))
    assert bits_per_id(first, 50_000) < 6 * 1.15
    assert bits_per_id(np.column_stack([first, first + 64]).ravel(), 50_000) < 7 * 0.65
    assert (
        bits_per_id(
            np.column_stack([first, second + 64, (first + second) % 64 + 128]).ravel(),
            50_000,
        )
        < 7.6 * 0.8
    )


@pytest.mark.parametrize("ids", [[], [-1], [10]])
def test_rejects_empty_input_and_out_of_vocabulary_ids(ids):
    with pytest.raises(ValueError):
        compress(np.array(ids), 10)


def test_edge_case_rows_round_trip_across_blocks_and_corruption_is_detected(
    spark, output, monkeypatch
):
    rows = [(50 - i, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (-7, make_random_text(30_000, 1)),
        (None, "no id"),
        (3, "b"),
        (3, "a"),
        (3, "a"),
        (2**62, "last"),
    ]
    documents = with_extra_columns(
        make_documents_from_rows(spark, rows), "shard", "start", "ids"
    )
    write_token_files(
        documents,
        output,
        get_tokenizer_path(BYTE_TOKENIZER),
        end_id=60_000,
        block_ids=20,
    )
    assert collect_sorted_rows(
        read_token_files(spark, output)
    ) == reference_token_stream(rows, 60_000)

    blocks = [row.data for row in spark.read.parquet(output).collect()]
    assert len(blocks) > 5 and sum(
        len(Block.unpack(data).documents) for data in blocks
    ) == len(rows)
    # The blocks below are corrupted on purpose.
    for corrupted in (
        b"",
        blocks[0][:-1],
        blocks[0][:40] + bytes([blocks[0][40] ^ 1]) + blocks[0][41:],
    ):
        with pytest.raises(CorruptBlockError):
            Block.unpack(corrupted)
    monkeypatch.setattr(token_files, "decompress", lambda *args: decompress(*args) + 1)
    with pytest.raises(CorruptBlockError, match="ids"):
        Block.unpack(blocks[0])


def test_skewed_doc_id_is_split_across_shards_in_order(spark, output, monkeypatch):
    rows = [(None, make_random_text(40, seed)) for seed in range(300)] + [
        (None, None),
        (None, ""),
        (1, "last"),
    ]
    monkeypatch.setattr(token_files, "SHARD_TEXT_BYTES", 10_000)
    write_token_files(
        make_documents_from_rows(spark, rows),
        output,
        get_tokenizer_path(BYTE_TOKENIZER),
        end_id=0,
    )
    assert collect_sorted_rows(
        read_token_files(spark, output)
    ) == reference_token_stream(rows, 0)

    shard_sizes = [
        n_ids
        for _, n_ids in collect_sorted_rows(
            spark.read.parquet(output).groupBy("shard").sum("n_ids")
        )
    ]
    assert max(shard_sizes) < sum(shard_sizes) / 4


def test_handles_empty_input(spark, output):
    write_token_files(
        make_documents(spark, []), output, get_tokenizer_path(BYTE_TOKENIZER), end_id=0
    )
    assert read_token_files(spark, output).collect() == []


def test_sample_documents_match_library(spark, data_dir):
    stream = reference_token_stream(list(load_sample_texts(data_dir).items()), 0)
    assert collect_sorted_rows(token_file_round_trip(spark, data_dir)) == [
        (*row[:3], zlib.crc32(row[3])) for row in stream
    ]
