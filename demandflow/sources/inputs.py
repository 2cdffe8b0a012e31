"""Read the source tables from a data directory or the Spark catalog."""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from demandflow.functions.days import get_day_columns, day_of, filter_day_columns
from demandflow.functions.text import quoted
from demandflow.schema import CALENDAR_TYPES, PRICE_TYPES, require_columns, sales_types
from demandflow.session import new_workspace_path
from demandflow.sources.files import Folder


class SourceNames(NamedTuple):
    """The names of the three source tables used to build features."""

    sales: str = "sales_wide"
    calendar: str = "calendar"
    prices: str = "sell_prices"


class Sources(NamedTuple):
    """The three source tables used to build features."""

    sales: DataFrame
    calendar: DataFrame
    prices: DataFrame


SOURCE_NAMES = SourceNames()


def get_table_path(data_dir: str, name: str) -> str:
    """Return a table's Parquet path within a data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a data directory."""
    return spark.read.parquet(get_table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named Parquet tables from a data directory."""
    return [read_table(spark, data_dir, name) for name in names]


def get_required_source_types(
    sales_columns: Iterable[str], last_day: int | None = None
) -> list[dict[str, str]]:
    """Return the required columns and types for the sales, calendar and price tables.

    Sales must have a column for every day up to ``last_day``, which defaults to the latest in ``sales_columns``.
    """
    last_day = last_day or max(
        map(day_of, filter_day_columns(sales_columns)), default=1
    )
    return [sales_types(last_day), CALENDAR_TYPES, PRICE_TYPES]


def validate_sources(sources: Sources, last_day: int | None = None) -> Sources:
    """Return the sources with lowercase column names, raising if a required column fails schema validation.

    If ``last_day`` is set, later day columns are dropped from the sales history.
    """
    sources = Sources(*map(_with_lower_case_names, sources))
    for name, df, required_types in zip(
        SOURCE_NAMES,
        sources,
        get_required_source_types(sources.sales.columns, last_day),
    ):
        require_columns(df, name, required_types)
    columns_to_drop = get_day_columns(sources.sales)[last_day:] if last_day else []
    return (
        sources._replace(sales=sources.sales.drop(*columns_to_drop))
        if columns_to_drop
        else sources
    )


def _with_lower_case_names(table: DataFrame) -> DataFrame:
    lowercase_names = [name.lower() for name in table.columns]
    return table if lowercase_names == table.columns else table.toDF(*lowercase_names)


def read_sources(
    spark: SparkSession, data_dir: str, last_day: int | None = None
) -> Sources:
    """Read and validate the sales, calendar and price tables from a data directory."""
    return validate_sources(
        Sources(*read_tables(spark, data_dir, *SOURCE_NAMES)), last_day
    )


def read_catalog_sources(
    spark: SparkSession, database: str, last_day: int | None = None
) -> Sources:
    """Read and validate the sales, calendar and price tables from a catalog database."""
    return validate_sources(
        Sources(*(spark.table(f"{database}.{name}") for name in SOURCE_NAMES)), last_day
    )


def register_tables(
    spark: SparkSession, database: str, paths: Mapping[str, str]
) -> None:
    """Register Parquet paths as external tables in the Spark catalog. No data is copied or deleted."""
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database) LOCATION :location",
        {
            "database": database,
            "location": Folder(spark, new_workspace_path(spark, "database")).path,
        },
    )
    for name, path in paths.items():
        table = f"{database}.{quoted(name)}"
        if spark.catalog.tableExists(table):
            if spark.catalog.getTable(table).tableType != "EXTERNAL":
                raise ValueError(
                    f"{table} exists and is not an external table, so it is not replaced"
                )
            spark.sql("DROP TABLE IDENTIFIER(:table)", {"table": table})
        # Qualify the path, since Spark resolves relative locations against the database directory.
        sql_args = {"table": table, "location": Folder(spark, path).path}
        spark.sql(
            "CREATE TABLE IDENTIFIER(:table) USING parquet LOCATION :location", sql_args
        )


def register_sources(spark: SparkSession, database: str, data_dir: str) -> None:
    """Register a data directory's sales, calendar and price tables in a catalog database."""
    register_tables(
        spark, database, {name: get_table_path(data_dir, name) for name in SOURCE_NAMES}
    )
