"""Helpers for building test DataFrames and comparing results."""

from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, timedelta
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from demandflow.schema import ARRIVALS_SCHEMA, CALENDAR_TYPES, PRICE_TYPES, sales_types
from demandflow.streaming.models import ScoringJob


@cache
def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a cached DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def query_duckdb(data_dir: str, sql: str) -> pd.DataFrame:
    """Run a DuckDB query against the tables in ``data_dir``."""
    return duckdb_over(data_dir).sql(sql).to_arrow_table().to_pandas()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        assert actual_col.type == expected_col.type, name
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            row_index = next(
                index
                for index, pair in enumerate(zip(actual_col, expected_col))
                if pair[0] != pair[1]
            )
            raise AssertionError(
                f"{actual.slice(row_index, 1).to_pylist()} != {expected.slice(row_index, 1).to_pylist()}"
            )


def _sort_table(table: pa.Table) -> pa.Table:
    exact_keys = [
        f'"{field.name}"'
        for field in table.schema
        if not pa.types.is_floating(field.type)
    ]
    rounded_keys = [
        f'round("{field.name}", 6)'
        for field in table.schema
        if pa.types.is_floating(field.type)
    ]
    return (
        duckdb.from_arrow(table)
        .order(", ".join(exact_keys + rounded_keys))
        .to_arrow_table()
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from a DDL schema and in-memory rows."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sort_rows(rows)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort tuples with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def make_timestamp(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after midnight UTC on 2024-06-01."""
    return datetime(2024, 6, 1, tzinfo=UTC) + timedelta(seconds=seconds)


def _to_ddl(types: dict[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in types.items())


def make_wide_sales(spark: SparkSession, series: Sequence[tuple]) -> DataFrame:
    """Create a wide sales DataFrame from ``(id, item_id, store_id, units)`` tuples."""
    rows = [
        (series_id, item_id, "dept", "cat", store_id, "CA", *units)
        for series_id, item_id, store_id, units in series
    ]
    return make_df(spark, _to_ddl(sales_types(len(series[0][3]))), rows)


def get_week_for_day(day: int) -> int:
    """Return the week ID that :func:`make_calendar` assigns to a day number."""
    return 100 + (day - 1) // 7


def make_calendar(spark: SparkSession, days: Iterable[int]) -> DataFrame:
    """Create a calendar DataFrame for the given day numbers. Day 1 is a Saturday."""
    rows = []
    for day in days:
        day_date = date(2024, 1, 5) + timedelta(days=day)
        event = "Fair" if day % 5 == 0 else None
        rows.append(
            (
                f"d_{day}",
                day_date,
                get_week_for_day(day),
                f"{day_date:%A}",
                day_date.month,
                event,
                None,
                day % 2,
                0,
                1,
            )
        )
    return make_df(spark, _to_ddl(CALENDAR_TYPES), rows)


def make_prices(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """A price table from ``(store_id, item_id, wm_yr_wk, sell_price)``."""
    return make_df(spark, _to_ddl(PRICE_TYPES), rows)


def make_arrivals(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a sales feed DataFrame from ``(arrival_id, seconds, id, variable, value)`` tuples."""
    dimensions = ("item", "dept", "cat", "store", "CA")
    records = [
        (arrival_id, make_timestamp(seconds), series_id, *dimensions, day, value)
        for arrival_id, seconds, series_id, day, value in rows
    ]
    return make_df(spark, ARRIVALS_SCHEMA, records)


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def make_channel_lines(
    spark: SparkSession, **channels: Sequence[str | None]
) -> DataFrame:
    """Create a DataFrame with one row per line of each channel."""
    rows = [
        (channel, f"{channel}.csv", line)
        for channel, lines in channels.items()
        for line in lines
    ]
    indexed_rows = [(line_id, *row) for line_id, row in enumerate(rows)]
    return make_df(
        spark,
        "line_id bigint, channel string, file_name string, line string",
        indexed_rows,
    )


def make_scoring_requests(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of scoring requests from ``(request_id, content_type, body)`` tuples."""
    return make_df(
        spark,
        ScoringJob.schema,
        [
            (request_id, make_timestamp(request_id), "shop", *rest)
            for request_id, *rest in rows
        ],
    )


def assert_quantile(estimate: float, values: Sequence[float], quantile: float) -> None:
    """Assert that ``estimate`` is in ``values`` and within 0.5% rank error of ``quantile``."""
    values = np.array(values)
    assert estimate in values
    assert (values < estimate).mean() <= quantile + 0.005 and (
        values <= estimate
    ).mean() >= quantile - 0.005


def write_stream_file(df: DataFrame, source_dir: str) -> None:
    """Append ``df`` to a streaming source directory as a single Parquet file."""
    df.coalesce(1).write.mode("append").parquet(source_dir)
