"""Profiling job that computes column statistics for crawled tables, to check incoming data before it is used."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import get, lit

from demandflow.functions.text import array_literal, quoted
from demandflow.operators.reshape import pack
from demandflow.session import checkpoint
from demandflow.sources.catalog import Catalog
from demandflow.sources.tables import SnapshotTable

_TABLES_PER_PASS = 16
_COLUMN_KEY = ["table_name", "column_name"]
_COLUMN_STATS_SCHEMA = """
    table_name string, column_name string, n_rows bigint, n_null bigint, n_distinct bigint,
    min_number double, max_number double, min_text string, max_text string
"""


def profile_catalog(catalog: Catalog, output: str) -> DataFrame:
    """Profile each column of the catalog's published tables, write the result to ``<output>/profile`` and return it.

    Each row holds the table's row and quarantined line counts, and the column's null count (including empty
    strings), exact distinct count, and min and max. Min and max are numeric, or text for dates and strings.
    """
    spark = catalog.spark
    names = list(catalog.published())
    column_stats = spark.createDataFrame([], _COLUMN_STATS_SCHEMA).limit(0)
    for start in range(0, len(names), _TABLES_PER_PASS):
        tables = {
            name: spark.table(f"{catalog.database}.{quoted(name)}")
            for name in names[start:][:_TABLES_PER_PASS]
        }
        unpivoted = reduce(
            DataFrame.union,
            (
                df
                for name, table in tables.items()
                for df in _unpivot_by_type(name, table)
            ),
        )
        column_stats = column_stats.union(checkpoint(_compute_column_stats(unpivoted)))

    quarantined = catalog.current_quarantine().where("column_name IS NULL")
    profile = (
        catalog.columns()
        .join(column_stats, _COLUMN_KEY, "left")
        .join(
            quarantined.groupBy("table_name").agg(
                F.sum("n_copies").alias("n_quarantined")
            ),
            "table_name",
            "left",
        )
        .fillna(0, ["n_rows", "n_quarantined", "n_null", "n_distinct"])
        .select(
            *_COLUMN_KEY,
            "data_type",
            "n_rows",
            "n_quarantined",
            *column_stats.columns[3:],
        )
    )
    return SnapshotTable(spark, f"{output}/profile").write(profile)


def _unpivot_by_type(table_name: str, df: DataFrame) -> list[DataFrame]:
    """Unpivot the table into one DataFrame per data type, normalizing equal values to the same string."""
    columns_by_type: dict[str, list[str]] = {}
    for column, data_type in df.dtypes:
        columns_by_type.setdefault(data_type, []).append(column)
    return [
        df.selectExpr(f"posexplode_outer({pack(columns)}) AS (position, cell)").select(
            lit(table_name).alias("table_name"),
            get(array_literal(columns, "string"), "position").alias("column_name"),
            lit(data_type in ("bigint", "double")).alias("is_number"),
            # Adding zero normalizes -0.0 to 0.0.
            F.expr(
                f"nullif(string({'cell + 0' if data_type == 'double' else 'cell'}), '') AS value"
            ),
        )
        for data_type, columns in columns_by_type.items()
    ]


def _compute_column_stats(unpivoted: DataFrame) -> DataFrame:
    numeric_expr = "if(is_number, try_cast(value AS DOUBLE), NULL)"
    text_expr = "if(is_number, NULL, value)"
    return (
        unpivoted.groupBy(*unpivoted.columns)
        .count()
        .groupBy(*_COLUMN_KEY)
        .agg(
            F.expr("sum(count)"),
            F.expr("sum(if(value IS NULL, count, 0))"),
            F.expr("count(value)"),
            *(
                F.expr(f"{agg_func}({expr})")
                for expr in (numeric_expr, text_expr)
                for agg_func in ("min", "max")
            ),
        )
    )
