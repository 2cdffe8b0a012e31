"""Store a corpus as a single token id stream, range-coded in independently verifiable and decodable blocks.

The files are Parquet, so Spark commits them safely on any storage, with one row per block. Blocks are ordered
by ``shard`` and ``block``, contain whole documents, and have ``n_ids`` ids. The little-endian ``data`` layout is:

    header     "TKRC", version (u16), vocabulary size, document count, id count, CRC-32 of the ids as u32 (u32 each)
    documents  per document: doc_id (i64), null flag (u8), id count (u32)
    ids        output of :func:`demandflow.llm.range_coder.compress`
    checksum   CRC-32 of all the above (u32)
"""

import math
import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, substring, zeroifnull

from demandflow.llm.range_coder import compress, decompress
from demandflow.llm.texts import sizes_to_offsets, iter_text_slices
from demandflow.llm.tokenizing import LibraryEncoder, TokenizerFile
from demandflow.operators.groups import with_preceding_aggregate
from demandflow.placement import materialize_and_broadcast_if_small
from demandflow.session import cores, default_options

IDS_PER_BLOCK = 1 << 22
SHARD_TEXT_BYTES = 256 << 20

_SHARD_KEY_CHARACTERS = 128
# Use larger slices here because shards are large and each slice is looked up against the entire word cache.
_SLICE_BYTES = 6 << 20
_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "5632k"}

_MAGIC, _VERSION = b"TKRC", 1
_HEADER_FORMAT = "<4sHIIII"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_CHECKSUM_BYTES = 4
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("n_ids", "<u4")])
_FILE_SCHEMA = "shard long, block long, ids_before long, n_ids long, data binary"
# Each row holds megabytes of compressed data, so Parquet must check sizes after every row and can skip encoding.
_FILE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 4 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


class CorruptBlockError(ValueError):
    """Raised when a block fails checksum or header validation."""


class Block(NamedTuple):
    """Metadata for a group of documents and their concatenated token ids."""

    documents: np.ndarray
    ids: np.ndarray

    def pack(self, vocabulary_size: int) -> bytes:
        """Serialize the block to its storage format."""
        sizes = vocabulary_size, len(self.documents), len(self.ids)
        header = struct.pack(
            _HEADER_FORMAT, _MAGIC, _VERSION, *sizes, zlib.crc32(self.ids.astype("<u4"))
        )
        body = header + self.documents.tobytes() + compress(self.ids, vocabulary_size)
        return body + _checksum(body)

    @staticmethod
    def unpack(data: bytes) -> "Block":
        """Deserialize a block, verifying the checksums of both the raw bytes and the decoded ids."""
        body = data[:-_CHECKSUM_BYTES]
        if len(body) < _HEADER_BYTES or not data.endswith(_checksum(body)):
            raise CorruptBlockError("A block's bytes do not match its checksum")
        magic, version, vocabulary_size, n_documents, n_ids, ids_checksum = (
            struct.unpack_from(_HEADER_FORMAT, body)
        )
        if (magic, version) != (_MAGIC, _VERSION):
            raise CorruptBlockError(f"Not a token block of version {_VERSION}")
        documents = np.frombuffer(body, _DOCUMENT_DTYPE, n_documents, _HEADER_BYTES)
        ids = decompress(
            body[_HEADER_BYTES + documents.nbytes :], n_ids, vocabulary_size
        ).astype("<u4")
        if zlib.crc32(ids) != ids_checksum:
            raise CorruptBlockError("A block's ids do not match their checksum")
        return Block(documents, ids)


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int,
    block_ids: int = IDS_PER_BLOCK,
) -> None:
    """Tokenize each full text, append ``end_id``, and write the ids to a new directory in ascending ``doc_id`` order.

    ``tokenizer`` is the path to a ``tokenizers`` library file. A null or empty text produces only ``end_id``.
    Null ``doc_id`` values sort first, ties are ordered by text, and duplicate rows are preserved. A block is
    flushed once it reaches ``block_ids`` ids. Other columns are ignored. Empty input produces files with no blocks.
    """
    tokenizer_file = TokenizerFile(tokenizer)
    encoder = LibraryEncoder(tokenizer_file)
    vocabulary_size = max(tokenizer_file.n_ids, end_id + 1)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = {"shard": TaskContext.get().partitionId(), "block": 0, "ids_before": 0}
        for block in _resize_blocks(_encoded(batches, encoder, end_id), block_ids):
            yield pa.RecordBatch.from_pylist(
                [row | {"n_ids": len(block.ids), "data": block.pack(vocabulary_size)}]
            )
            row["block"] += 1
            row["ids_before"] += len(block.ids)

    texts = documents.select(col("doc_id").cast("long"), "text")
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_shards = max(cores(documents.sparkSession), math.ceil(n_bytes / SHARD_TEXT_BYTES))
    # A text prefix preserves sort order, so it can spread a skewed doc_id, such as null, across shards.
    shards = texts.repartitionByRange(
        n_shards, "doc_id", substring("text", 1, _SHARD_KEY_CHARACTERS)
    )
    shards = shards.sortWithinPartitions("doc_id", "text")
    with default_options(documents.sparkSession, _ARROW_BATCH_CONF):
        shards.mapInArrow(encode_shard, _FILE_SCHEMA).write.options(
            **_FILE_OPTIONS
        ).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document with ``doc_id``, its ``start`` offset in the stream, ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, including the end id. A corrupt block fails the read.
    """
    blocks = spark.read.schema(_FILE_SCHEMA).parquet(path)
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
    shards = with_preceding_aggregate(
        shards, "shard_start", "sum", col("n_ids"), [], ["shard"]
    ).drop("n_ids")
    blocks_with_offsets = blocks.join(
        materialize_and_broadcast_if_small(shards), "shard"
    )
    blocks_with_offsets = blocks_with_offsets.select(
        (zeroifnull("shard_start") + col("ids_before")).alias("start"), "data"
    )
    return blocks_with_offsets.mapInArrow(
        _read_blocks, "doc_id long, start long, n_tokens long, ids binary"
    )


def _checksum(body: bytes) -> bytes:
    return zlib.crc32(body).to_bytes(_CHECKSUM_BYTES, "little")


def _encoded(
    batches: Iterator[pa.RecordBatch], encoder: LibraryEncoder, end_id: int
) -> Iterator[Block]:
    for batch in batches:
        doc_ids = batch["doc_id"]
        for texts in iter_text_slices(batch["text"], _SLICE_BYTES):
            block = _build_block(doc_ids[: len(texts)], encoder(texts), end_id)
            doc_ids = doc_ids[len(texts) :]
            pa.default_memory_pool().release_unused()
            yield block


def _build_block(doc_ids: pa.Array, token_lists: pa.Array, end_id: int) -> Block:
    """Build a block from tokenized documents, storing the ids in the smallest dtype that fits."""
    documents = np.empty(len(token_lists), _DOCUMENT_DTYPE)
    offsets = token_lists.offsets.to_numpy()
    documents["doc_id"], documents["is_null"] = doc_ids.fill_null(0), doc_ids.is_null()
    documents["n_ids"] = np.diff(offsets) + 1
    ids = np.insert(token_lists.values.to_numpy(), offsets[1:], end_id)
    return Block(documents, ids.astype(np.min_scalar_type(ids.max())))


def _resize_blocks(blocks: Iterator[Block], block_ids: int) -> Iterator[Block]:
    """Regroup documents into blocks, splitting at the first document boundary at or after ``block_ids`` ids."""
    documents = np.empty(0, _DOCUMENT_DTYPE)
    ids = np.empty(0, np.uint8)
    for block in blocks:
        documents = np.append(documents, block.documents)
        ids = np.append(ids, block.ids)
        while len(ids) >= block_ids:
            offsets = sizes_to_offsets(documents["n_ids"])
            split_index = np.searchsorted(offsets, block_ids)
            yield Block(documents[:split_index], ids[: offsets[split_index]])
            documents = documents[split_index:]
            ids = ids[offsets[split_index] :]
    if len(ids):
        yield Block(documents, ids)


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, data in zip(batch["start"], batch["data"]):
            documents, ids = Block.unpack(data.as_py())
            offsets = sizes_to_offsets(documents["n_ids"])
            buffers = [None, pa.py_buffer(offsets * ids.itemsize), pa.py_buffer(ids)]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        documents["doc_id"].copy(), mask=documents["is_null"].copy()
                    ),
                    "start": start.as_py() + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": pa.Array.from_buffers(
                        pa.large_binary(), len(documents), buffers
                    ).cast(pa.binary()),
                }
            )
