"""Partitioning and join hints for the few cases where Spark's size estimates lead to a poor plan."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from demandflow.session import checkpoint, cores

# Size limit for broadcast joins, and the per-row overhead assumed when measuring a table.
MAX_BROADCAST_BYTES = 64 << 20
ROW_OVERHEAD_BYTES = 64

_UNBOUNDED_LIMIT = 2**24


def materialize_and_broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and add a broadcast hint if its measured size is within the limit."""
    return hint_broadcast_if_small(checkpoint(df))


def hint_broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if its measured size is within the limit."""
    n_bytes = df.selectExpr(
        f"coalesce(sum(octet_length(to_json(struct(*))) + {ROW_OVERHEAD_BYTES}), 0)"
    ).first()[0]
    return df.hint("broadcast") if n_bytes <= MAX_BROADCAST_BYTES else df


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join. Spark counts an array as one value, so it underestimates tables of long arrays."""
    return df.hint("merge")


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Prepare an aggregate for a join on its grouping key, where the other side may be skewed.

    Spark splits skewed partitions only if it shuffles both sides of the join, and it skips the shuffle for a
    side already partitioned by the join key. This no-op coalesce discards that partitioning metadata.
    """
    return aggregated_df.coalesce(_UNBOUNDED_LIMIT)


def is_underpartitioned(table: DataFrame) -> bool:
    """Return whether a materialized table has fewer non-empty partitions than the application has cores."""
    n_cores = cores(table.sparkSession)
    n_partitions = table.select().rdd.getNumPartitions()
    if n_cores <= n_partitions <= 2 * n_cores:
        # Spark creates one split per core for moderately sized tables, even if some contain no row group.
        n_partitions = table.select(spark_partition_id()).distinct().count()
    return n_partitions < n_cores


def spread(df: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Repartition ``df`` across all cores if its ``source`` table (by default ``df`` itself) is underpartitioned."""
    return (
        df.repartition(cores(df.sparkSession))
        if is_underpartitioned(source or df)
        else df
    )
