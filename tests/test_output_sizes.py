"""Tests for the output and partition sizes of jobs that produce one row per series and day."""

from pyspark.sql.functions import col, spark_partition_id

from demandflow.operators import reshape
from demandflow.operators.history import SalesHistory
from demandflow.session import cores
from tests.support import (
    make_calendar,
    make_prices,
    collect_sorted_rows,
    make_wide_sales,
)


def test_melt_bounds_partition_size_when_input_already_uses_all_cores(
    spark, monkeypatch
):
    monkeypatch.setattr(reshape, "MIN_STRIPE_COLUMNS", 5)
    monkeypatch.setattr(reshape, "CELLS_PER_TASK", 500)
    day_columns = {f"d_{day}": col("id") * day for day in range(1, 21)}
    wide_df = spark.range(100 * cores(spark), numPartitions=cores(spark)).withColumns(
        day_columns
    )
    melted_df = reshape.melt(wide_df, ["id"])
    partition_sizes_df = (
        melted_df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert max(collect_sorted_rows(partition_sizes_df, "count")) == (500,)
    assert collect_sorted_rows(melted_df) == collect_sorted_rows(
        wide_df.unpivot("id", list(day_columns), "variable", "value")
    )


def test_price_join_bounds_partition_size_with_skewed_join_key(spark, monkeypatch):
    monkeypatch.setattr(
        "demandflow.operators.history.ROWS_PER_TASK", 100, raising=False
    )
    series = [(f"s{index}", "i", "x", [1, 2]) for index in range(150 * cores(spark))]
    history = SalesHistory.of(
        make_wide_sales(spark, series).repartition(cores(spark)),
        make_calendar(spark, [1, 2]),
    )
    priced_df = history.with_every_price(
        make_prices(spark, [("x", "i", 100, 2.5)])
    ).rows()
    partition_sizes = [
        size
        for (size,) in collect_sorted_rows(
            priced_df.groupBy(spark_partition_id()).count(), "count"
        )
    ]
    assert (
        len(partition_sizes) == 3 * cores(spark)
        and sum(partition_sizes) == 2 * len(series)
        and max(partition_sizes) < 200
    )
