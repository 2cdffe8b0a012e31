"""Near-duplicate detection using SimHash fingerprints of word shingles (Charikar, STOC 2002)."""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, struct, xxhash64

from demandflow.llm.components import connected_components
from demandflow.llm.pigeonring import find_spanning_edges
from demandflow.llm.texts import make_text_udf
from demandflow.placement import materialize_and_broadcast_if_small
from demandflow.session import checkpoint

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

_HASH_BATCH_SIZE = 1 << 15


def compute_fingerprint(
    text: Column | str, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the 64-bit SimHash of the full text as a long.

    ASCII letters are lowercased and the text is split on ASCII whitespace. Each shingle, including duplicates,
    is hashed with XXH64, and a bit is set if it is set in more than half of the hashes. A text with fewer than
    ``shingle_words`` words forms a single shingle. A null text, or one without words, has fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [_majority_bits(_shingles(text, shingle_words)) for text in encoded],
            pa.int64(),
        )

    return make_text_udf(fingerprint_batch, "long")(text)


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``. ``component_id``
    is the minimum id in the document's connected component, and is null only if all of those ids are null.
    Null and empty texts are grouped like any others. Other columns are ignored. Empty input gives empty output.
    """
    fingerprints = checkpoint(
        documents.select(
            "doc_id", compute_fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    return fingerprints.join(
        _find_component_min(fingerprints, "doc_id", max_distance), "fingerprint"
    ).select("doc_id", "fingerprint", col("smallest").alias("component_id"))


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by :func:`group_near_duplicates`.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by text hash, then
    arbitrarily. Full texts are compared only for rows that share both id and text hash.
    """
    row_key = struct(
        isnull("doc_id").alias("no_id"),
        col("doc_id"),
        xxhash64("text").alias("text_hash"),
    )
    fingerprints = checkpoint(
        documents.select(
            row_key.alias("row"),
            compute_fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )
    canonical_keys = (
        _find_component_min(fingerprints, "row", max_distance)
        .where("is_root")
        .selectExpr("smallest AS row")
    )

    def filter_by_keys(keys: DataFrame) -> DataFrame:
        keys = materialize_and_broadcast_if_small(keys)
        return documents.join(keys, row_key == keys["row"], "left_semi")

    duplicate_keys = checkpoint(
        fingerprints.groupBy("row").count().where("count > 1").select("row")
    )
    if duplicate_keys.isEmpty():
        return filter_by_keys(canonical_keys)
    unique, duplicates = (
        filter_by_keys(canonical_keys.join(duplicate_keys, "row", how))
        for how in ("left_anti", "left_semi")
    )
    return unique.union(duplicates.dropDuplicates(["doc_id", "text"]))


def _find_component_min(
    fingerprints: DataFrame, value_col: str, max_distance: int
) -> DataFrame:
    """Return each distinct fingerprint with the minimum ``value_col`` in its connected component as ``smallest``.

    ``is_root`` marks one fingerprint per component. Fingerprints are deduplicated before any are compared.
    """
    nodes = checkpoint(
        fingerprints.groupBy("fingerprint").agg(F.min(value_col).alias("smallest"))
    )
    roots = connected_components(
        find_spanning_edges(nodes.select("fingerprint"), max_distance)
    )
    with_roots = nodes.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    with_roots = checkpoint(
        with_roots.withColumn("root", coalesce("root", "fingerprint"))
    )
    components = with_roots.groupBy("root").agg(
        F.min("smallest").alias("shared"), count("*").alias("size")
    )
    return checkpoint(
        with_roots.join(
            materialize_and_broadcast_if_small(components.where("size > 1")),
            "root",
            "left",
        ).select(
            "fingerprint",
            coalesce("shared", "smallest").alias("smallest"),
            (col("root") == col("fingerprint")).alias("is_root"),
        )
    )


def _shingles(text: bytes, shingle_words: int) -> Iterator[bytes]:
    # bytes.lower() and bytes.split() only recognize ASCII letters and whitespace.
    words = text.lower().split()
    return map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )


def _majority_bits(shingles: Iterator[bytes]) -> int:
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts, n_hashes = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _HASH_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_hashes += len(batch)
    return int(np.packbits(2 * bit_counts > n_hashes).view("<i8")[0])
