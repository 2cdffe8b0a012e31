"""Reshape wide tables with one column per day into one array per series or one row per day."""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, spark_partition_id

from demandflow.functions.days import get_day_columns
from demandflow.functions.text import array_literal, quoted
from demandflow.placement import is_underpartitioned
from demandflow.schema import SERIES_COLUMNS
from demandflow.session import checkpoint, cores

# Minimum number of columns per batch to justify a separate scan.
MIN_STRIPE_COLUMNS = 200
# Split the columns into batches when a single task would melt more cells than this.
CELLS_PER_TASK = 2_000_000


def pack(columns: Sequence[str]) -> str:
    """Return a SQL expression that packs the given columns into an array.

    The identity ``transform`` makes Spark fill the array in a loop. Otherwise it would generate
    a statement per column, which takes twice as long for a table of 2,000 columns.
    """
    return f"transform(array({', '.join(map(quoted, columns))}), cell -> cell)"


def _split_into_column_batches(
    wide_df: DataFrame, ids: Sequence[str], columns: Sequence[str], min_batches: int = 1
) -> list[DataFrame]:
    """Return one scan per column batch, with the ids, a ``_cells`` array and its start offset, ``_first``.

    A large, very wide table can have so few row groups that reading it would leave most cores idle, so it is
    also split by column. A table that already has enough parallelism gets only ``min_batches`` scans.
    """
    n_batches = min(len(columns) // MIN_STRIPE_COLUMNS, cores(wide_df.sparkSession))
    if n_batches < 2 or not is_underpartitioned(wide_df):
        n_batches = 1
    n_batches = max(n_batches, min_batches)
    boundaries = (
        len(columns) * batch_index // n_batches for batch_index in range(n_batches + 1)
    )
    return [
        wide_df.selectExpr(
            *ids, f"{start} AS _first", f"{pack(columns[start:end])} AS _cells"
        )
        for start, end in pairwise(boundaries)
    ]


def _estimate_melt_batch_count(wide_df: DataFrame, n_columns: int) -> int:
    """Estimate how many batches keep tasks short. Spark sizes tasks by stored bytes, and each may become a row."""
    max_batches = n_columns // MIN_STRIPE_COLUMNS
    if max_batches < 2:
        return 1
    partition_sizes = (
        wide_df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    max_partition_rows = partition_sizes.agg(F.max("count")).first()[0] or 1
    return min(max_batches, math.ceil(max_partition_rows * n_columns / CELLS_PER_TASK))


def melt(
    wide_df: DataFrame,
    id_columns: Sequence[str] = SERIES_COLUMNS,
    value_columns: Sequence[str] | None = None,
    variable_name: str = "variable",
    value_name: str = "value",
) -> DataFrame:
    """Unpivot to one row per input row and value column, keeping nulls. Defaults to all day columns.

    The data is not shuffled. ``DataFrame.unpivot`` returns the same rows, but plans a projection per column
    and is many times slower on wide tables.
    """
    value_columns = get_day_columns(wide_df) if value_columns is None else value_columns
    if not value_columns:
        raise ValueError("There are no value columns to melt")
    ids = [quoted(column) for column in id_columns]
    names = array_literal(value_columns, "string")
    return (
        reduce(
            DataFrame.union,
            _split_into_column_batches(
                wide_df,
                ids,
                value_columns,
                _estimate_melt_batch_count(wide_df, len(value_columns)),
            ),
        )
        .selectExpr(*ids, "_first", "posexplode_outer(_cells) AS (_offset, _cell)")
        .select(
            *ids,
            get(names, expr("_first + _offset")).alias(variable_name),
            col("_cell").alias(value_name),
        )
    )


def pack_series(sales: DataFrame, days: Sequence[str]) -> DataFrame:
    """Return one row per series with its id, labels and a ``units`` array of values for the given days."""
    batches = _split_into_column_batches(sales, SERIES_COLUMNS, days)
    if len(batches) == 1:
        return batches[0].selectExpr(
            *SERIES_COLUMNS, "CAST(_cells AS ARRAY<BIGINT>) AS units"
        )
    units_sql = "CAST(flatten(sort_array(collect_list(struct(_first, _cells)))._cells) AS ARRAY<BIGINT>) AS units"
    combined_batches = reduce(DataFrame.union, batches).repartition(
        cores(sales.sparkSession), "id"
    )
    # Checkpoint to truncate the lineage: plans with several scans of 2,000 columns are slow to optimise.
    return checkpoint(combined_batches.groupBy(*SERIES_COLUMNS).agg(expr(units_sql)))
