"""Tests for table recovery from interrupted writes and for storing intermediate results in a shared directory."""

import os
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit

from demandflow import placement, session
from demandflow.functions.days import get_day_columns
from demandflow.operators.calendar import join_calendar
from demandflow.schema import SchemaError
from demandflow.sources.inputs import Sources, validate_sources, register_tables
from demandflow.sources.tables import AppendOnlyTable, PartitionedTable, SnapshotTable
from demandflow.sources.upserts import UpsertTable
from tests.support import (
    make_calendar,
    get_executed_plan,
    make_df,
    make_prices,
    collect_sorted_rows,
    make_wide_sales,
)

SCHEMA = "shelf int, name string, units bigint"


def test_snapshot_overwrite_is_atomic(spark, output, stopped_at):
    table = SnapshotTable(spark, f"{output}/stock")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.write(make_df(spark, SCHEMA, [(1, "a", 1)]))
    with stopped_at("stock"):
        table.write(make_df(spark, SCHEMA, [(2, "b", 2)]))
    assert collect_sorted_rows(SnapshotTable(spark, f"{output}/stock").read()) == [
        (1, "a", 1)
    ]
    assert collect_sorted_rows(
        table.write(table.read().withColumn("units", col("units") + 1))
    ) == [(1, "a", 2)]


def test_append_only_table_skips_duplicate_batches_and_existing_keys(
    spark, output, stopped_at
):
    table = AppendOnlyTable(spark, f"{output}/log", SCHEMA)
    assert collect_sorted_rows(table.read()) == []
    with stopped_at("log"):
        table.append(make_df(spark, SCHEMA, [(1, "a", 1)]), batch=1)
    for batch_id in (11, 1, 1):
        table.append(make_df(spark, SCHEMA, [(batch_id, "a", 1)]), batch_id)
    table.append_new(make_df(spark, SCHEMA, [(1, "again", 9), (2, "b", 2)]), ["shelf"])
    assert collect_sorted_rows(table.read()) == [(1, "a", 1), (2, "b", 2), (11, "a", 1)]


def test_replace_partitions_overwrites_only_partitions_in_input(
    spark, output, stopped_at
):
    table = PartitionedTable(spark, f"{output}/stock", SCHEMA, col("shelf"))
    table.replace_partitions(
        make_df(spark, SCHEMA, [(1, "a", 1), (2, None, 2), (2, "b", 3)])
    )
    original_paths = table.paths()
    with stopped_at("stock"):
        table.replace_partitions(make_df(spark, SCHEMA, [(1, "a", 99)]))
    table.replace_partitions(make_df(spark, SCHEMA, [(2, None, 5), (3, "c", 6)]))
    assert collect_sorted_rows(table.read()) == [(1, "a", 1), (2, None, 5), (3, "c", 6)]
    assert (
        table.paths()["1"] == original_paths["1"]
        and table.paths()["2"] != original_paths["2"]
    )


def test_upsert_atomically_replaces_rows_with_matching_keys(spark, output, stopped_at):
    table = UpsertTable(spark, f"{output}/stock", SCHEMA, ["shelf", "name"])
    assert collect_sorted_rows(table.read()) == []
    table.upsert(make_df(spark, SCHEMA, [(1, "a", 1), (2, None, 2), (2, "b", 3)]))
    with stopped_at("stock"):
        table.upsert(make_df(spark, SCHEMA, [(1, "a", 99)]))
    table.upsert(make_df(spark, SCHEMA, []))
    table.upsert(make_df(spark, SCHEMA, [(2, None, 5), (3, "c", 6)]))
    assert collect_sorted_rows(table.read()) == [
        (1, "a", 1),
        (2, None, 5),
        (2, "b", 3),
        (3, "c", 6),
    ]


def test_workspace_path_is_under_checkpoint_dir(spark):
    assert session.new_workspace_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_session_requires_checkpoint_dir():
    mock_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_workspace_dir(mock_session)


def test_default_options_preserve_session_config_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.maxConcurrentOutputFileWriters"
    with session.default_options(spark, {configured_key: "3", unset_key: "3"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "3")
    assert spark.conf.get(unset_key, None) is None


@pytest.mark.parametrize(("limit", "is_broadcast"), [(1 << 20, True), (100, False)])
def test_broadcast_join_depends_on_materialized_size(
    spark, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(placement, "MAX_BROADCAST_BYTES", limit)
    with session.default_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = spark.range(100).join(
            placement.materialize_and_broadcast_if_small(spark.range(10)), "id"
        )
        assert ("BroadcastHashJoin" in get_executed_plan(joined_df)) == is_broadcast


def test_is_underpartitioned_ignores_splits_without_row_groups(spark, output):
    n_cores = session.cores(spark)
    spark.range(100_000, numPartitions=1).write.parquet(f"{output}/one")
    spark.range(100_000, numPartitions=n_cores).write.parquet(f"{output}/many")
    assert not placement.is_underpartitioned(spark.read.parquet(f"{output}/many"))
    with session.default_options(spark, {"spark.sql.files.openCostInBytes": "1"}):
        assert placement.is_underpartitioned(spark.read.parquet(f"{output}/one")) == (
            n_cores > 1
        )


def test_prepare_for_skew_join_enables_skew_join_with_aggregate(spark):
    options = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    skewed_df = spark.range(20_000, numPartitions=4).selectExpr(
        "greatest(id, 19000) AS key", "id"
    )
    counts_df = skewed_df.groupBy("key").count()
    with session.default_options(spark, options):
        assert "skew=true" not in get_executed_plan(
            skewed_df.join(counts_df, "key", "left")
        )
        assert "skew=true" in get_executed_plan(
            skewed_df.join(placement.prepare_for_skew_join(counts_df), "key", "left")
        )


def test_register_tables_repoints_to_relative_path_and_preserves_old_files(
    spark, output
):
    for n_rows in (1, 2):
        spark.range(n_rows).write.parquet(f"{output}/{n_rows}")
        register_tables(
            spark, "registered", {"numbers": os.path.relpath(f"{output}/{n_rows}")}
        )
        assert spark.table("registered.numbers").count() == n_rows
    assert spark.read.parquet(f"{output}/1").count() == 1
    spark.range(1).write.saveAsTable("registered.managed")
    with pytest.raises(ValueError, match="not an external table"):
        register_tables(spark, "registered", {"managed": f"{output}/1"})


def test_schema_error_identifies_invalid_source_and_column(spark):
    sources = Sources(
        make_wide_sales(spark, [("s", "i", "x", [1, 2, 3])]),
        make_calendar(spark, [1]),
        make_prices(spark, []),
    )
    assert validate_sources(sources, last_day=2).sales.columns[-1] == "d_2"
    with pytest.raises(SchemaError, match="sales_wide .* d_4 is missing"):
        validate_sources(sources, last_day=4)
    with pytest.raises(SchemaError, match="sell_prices .* sell_price is string"):
        validate_sources(
            sources._replace(prices=sources.prices.withColumn("sell_price", lit("1"))),
            last_day=3,
        )


def test_day_columns_are_detected_regardless_of_day_number_or_case(spark):
    sales_df = make_wide_sales(spark, [("s", "i", "x", [1] * 1969)]).withColumnRenamed(
        "d_5", "D_5"
    )
    validated_df = validate_sources(
        Sources(sales_df, make_calendar(spark, [1]), make_prices(spark, []))
    ).sales
    assert (
        validated_df.columns[6:]
        == get_day_columns(sales_df)
        == [f"d_{day}" for day in range(1, 1970)]
    )
    assert get_day_columns(
        spark.sql("SELECT 1 AS d_10000, 2 AS d_9999, 3 AS d_01")
    ) == ["d_9999", "d_10000"]


def test_join_calendar_matches_arbitrary_day_labels_exactly(spark):
    calendar_df = make_calendar(spark, [1952, 12_000]).replace("d_1952", "d_01952")
    arrivals_df = make_df(
        spark, "variable string", [("d_01952",), ("d_12000",), ("d_1952",)]
    )
    assert collect_sorted_rows(join_calendar(arrivals_df, calendar_df), "d") == [
        (None,),
        ("d_01952",),
        ("d_12000",),
    ]
