"""Deduplication, ranking and running aggregates that stay parallel when group sizes are heavily skewed."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    least,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    struct,
)

from demandflow.session import checkpoint

# Maximum group size to sort in a single task.
MAX_GROUP_ROWS = 2_000_000

SortOrder = Sequence[Column | str]

# Maps each running aggregate to its Spark function and a null-safe function that merges two partial results.
_AGGREGATES = {
    "sum": (F.sum, lambda left, right: coalesce(left + right, left, right)),
    "min": (F.min, least),
    "max": (F.max, greatest),
}


def latest(
    df: DataFrame, key: Sequence[str], order: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the latest row per key by ``order``, plus any ``extra_aggs`` computed over all rows for that key.

    Partial aggregation means each task shuffles at most one row per key.
    """
    row_struct = struct(*(column for column in df.columns if column not in key))
    deduped = df.groupBy(*key).agg(
        max_by(row_struct, struct(*order)).alias("_row"), *extra_aggs
    )
    return deduped.select(
        *("_row.*" if column == "_row" else column for column in deduped.columns)
    )


def top(
    df: DataFrame,
    group_keys: Sequence[str],
    order: SortOrder,
    k: int,
    place: str = "place",
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1.

    For small ``k``, Spark also applies the row number limit before the shuffle, so each task shuffles at
    most ``k`` rows per group.
    """
    ranked = df.withColumn(
        place, row_number().over(Window.partitionBy(*group_keys).orderBy(*order))
    )
    return ranked.where(col(place) <= k)


def with_preceding_aggregate(
    df: DataFrame,
    name: str,
    total: Literal["sum", "min", "max"],
    value: Column,
    group_keys: Sequence[str],
    order: SortOrder,
) -> DataFrame:
    """Add a running aggregate of ``value`` over the preceding rows in each group, or null if there are none.

    Uses a single window if every group is small. Otherwise the rows are range-partitioned, each partition
    is aggregated independently, and the result is combined with the group's aggregate from earlier partitions.
    """
    agg_fn, merge_fn = _AGGREGATES[total]

    def aggregate_preceding(
        column: Column, partition_by: Sequence[str], order_by: SortOrder
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return agg_fn(column).over(window)

    if df.groupBy(*group_keys).count().where(col("count") > MAX_GROUP_ROWS).isEmpty():
        return df.withColumn(name, aggregate_preceding(value, group_keys, order))

    # Range boundaries are sampled, so checkpoint to ensure both uses below see the same partitions.
    partitioned = checkpoint(
        df.repartitionByRange(*group_keys, *order).withColumn(
            "_slice", spark_partition_id()
        )
    )
    partitioned = partitioned.withColumn("_group", struct(*group_keys))
    # Only a partition's first group can start in an earlier partition, so at most one row per partition is broadcast.
    prefix_totals = (
        partitioned.groupBy("_group", "_slice")
        .agg(agg_fn(value).alias("_total"))
        .select(
            "_group",
            "_slice",
            aggregate_preceding(col("_total"), ["_group"], ["_slice"]).alias(
                "_carried"
            ),
        )
        .where("_carried IS NOT NULL")
    )
    return (
        partitioned.withColumn(
            "_within", aggregate_preceding(value, ["_group", "_slice"], order)
        )
        .join(broadcast(prefix_totals), ["_group", "_slice"], "left")
        .select(*df.columns, merge_fn(col("_carried"), col("_within")).alias(name))
    )


def with_row_number(
    df: DataFrame,
    name: str,
    group_keys: Sequence[str],
    order: SortOrder,
    start: int = 1,
) -> DataFrame:
    """Add a row number within each group, beginning at ``start``. Scales to groups of any size."""
    preceding_counts = with_preceding_aggregate(
        df, name, "sum", lit(1), group_keys, order
    )
    return preceding_counts.withColumn(name, coalesce(name, lit(0)) + start)
