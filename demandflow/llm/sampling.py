"""Size-bounded stratified sampling of labeled texts for classifier training."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, pmod, xxhash64

from demandflow.placement import materialize_and_broadcast_if_small
from demandflow.session import checkpoint

_SAMPLING_RESOLUTION = 1 << 40


def sample_by_label(
    documents: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> tuple[pa.Array, np.ndarray]:
    """Return up to ``max_rows`` untruncated texts, totaling at most ``max_bytes``, and their labels.

    ``labels`` has ``doc_id`` and ``label`` columns. Each label contributes about the same number of rows until
    it is exhausted, so a majority class cannot crowd out a rare one. Sampling uses a hash of the id, so it is
    independent of partitioning. Texts are deduplicated within each label. Rows with a null id, text or label
    are dropped, as are texts larger than one eighth of ``max_bytes``.
    """
    texts = documents.select("doc_id", "text")
    labels = checkpoint(
        labels.select("doc_id", "label")
        .dropna()
        .distinct()
        .join(texts.select("doc_id").distinct(), "doc_id")
    )
    hash_fraction = (
        pmod(xxhash64("doc_id"), lit(_SAMPLING_RESOLUTION)) / _SAMPLING_RESOLUTION
    )
    sampled_ids = (
        labels.join(
            materialize_and_broadcast_if_small(labels.groupBy("label").count()), "label"
        )
        .select("doc_id", "label", (hash_fraction * col("count")).alias("turn"))
        .where(col("turn") < max_rows)
        .orderBy("turn", "doc_id", "label")
        .limit(max_rows)
    )
    candidates = checkpoint(
        texts.where(octet_length("text") <= max_bytes // 8)
        .join(broadcast(sampled_ids), "doc_id")
        .groupBy("text", "label")
        .agg(F.min("turn").alias("turn"))
        .withColumn("key", xxhash64("text", "label"))
    )
    keys_within_budget = (
        candidates.select("key", "turn", octet_length("text").alias("n_bytes"))
        .orderBy("turn", "key")
        .limit(max_rows)
        .withColumn("total_bytes", F.sum("n_bytes").over(Window.orderBy("turn", "key")))
        .where(col("total_bytes") <= max_bytes)
    )
    sample = (
        candidates.join(broadcast(keys_within_budget), "key", "left_semi")
        .toArrow()
        .sort_by("key")
    )
    return (
        sample["text"].cast(pa.large_string()).combine_chunks(),
        sample["label"].to_numpy(),
    )
