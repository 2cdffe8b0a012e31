"""Compute lag features on long-format data and update them incrementally as cells arrive."""

from bisect import bisect_left
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, collect_set, expr, lag, lit

from demandflow.functions.days import get_day_columns
from demandflow.operators.calendar import CalendarIndex, sort_days_by_date
from demandflow.operators.groups import SortOrder
from demandflow.operators.reshape import pack_series
from demandflow.placement import disable_broadcast
from demandflow.schema import CELL_KEY, LAGS
from demandflow.session import checkpoint


def with_lags(df: DataFrame, order: SortOrder, lags: Sequence[int] = LAGS) -> DataFrame:
    """Add lagged ``value`` columns per series. Window partitions are bounded at one row per day label."""
    series_window = Window.partitionBy("id").orderBy(*order)
    return df.withColumns(
        {f"lag_{offset}": lag("value", offset).over(series_window) for offset in lags}
    )


def recompute_affected_lags(
    sales: DataFrame,
    cells: DataFrame,
    changed_keys: DataFrame,
    dates: CalendarIndex,
    lags: Sequence[int] = LAGS,
) -> DataFrame:
    """Recompute the value and lags of every row that the series and days in ``changed_keys`` can affect.

    ``cells`` overrides the wide history and must contain all deduplicated arrivals for the changed series. If
    ``dates`` is empty, days are ordered by day number. A cell affects up to ``max(lags)`` following rows and depends
    on as many preceding rows, so only those history cells are fetched and only their day columns are read.
    """
    max_lag = max(lags)
    changed_keys = (
        changed_keys.select(*CELL_KEY).distinct().withColumn("is_touched", lit(True))
    )
    cells = checkpoint(
        cells.select(*CELL_KEY, "value").join(changed_keys, list(CELL_KEY), "left")
    )
    reported_days = dict(cells.groupBy("variable").agg(bool_or("is_touched")).collect())
    nearby_days, day_table = _find_nearby_days(
        get_day_columns(sales), reported_days, dates, max_lag
    )
    days = broadcast(sales.sparkSession.createDataFrame(day_table).coalesce(1))

    arrivals = cells.join(days, "variable")
    positions_expr = f"array_distinct(flatten(transform(places, p -> sequence(p - {max_lag}, p + {max_lag}))))"
    history_cells = (
        arrivals.groupBy("id")
        .agg(
            expr("collect_set(place) FILTER (WHERE is_touched) AS places"),
            collect_set("rank").alias("replaced"),
        )
        .join(disable_broadcast(pack_series(sales, nearby_days)), "id")
        .selectExpr(
            "id",
            "replaced",
            f"inline(transform({positions_expr}, p -> struct(p AS place, get(units, p) AS value)))",
        )
        .join(days.where("is_nearby"), "place")
        .where("NOT array_contains(replaced, rank)")
        .withColumn("is_touched", lit(False))
    )
    columns = [*CELL_KEY, "value", "rank", "is_touched"]
    lagged = with_lags(
        arrivals.select(*columns).union(history_cells.select(*columns)), ["rank"], lags
    )
    lookback_window = (
        Window.partitionBy("id")
        .orderBy("rank")
        .rowsBetween(-max_lag, Window.currentRow)
    )
    affected = lagged.withColumn(
        "is_touched", F.max("is_touched").over(lookback_window)
    ).where("is_touched")
    return affected.drop("rank", "is_touched")


def _find_nearby_days(
    history_days: Sequence[str],
    reported_days: Mapping[str, bool | None],
    dates: CalendarIndex,
    max_lag: int,
) -> tuple[list[str], pa.Table]:
    """Return the sorted history days within ``max_lag`` positions of a changed day, and a day lookup table.

    ``reported_days`` maps each reported day to whether it changed. The table covers the nearby days and all
    reported days: ``rank`` is a day's sort position among all days, and ``place`` counts the nearby days before it.
    """
    rank = {
        day: position
        for position, day in enumerate(
            sort_days_by_date({*history_days, *reported_days}, dates)
        )
    }
    history_days = sorted(history_days, key=rank.get)
    changed_positions = (
        bisect_left(history_days, rank[day], key=rank.get)
        for day in reported_days
        if reported_days[day]
    )
    days_in_range = {
        day
        for pos in changed_positions
        for day in history_days[max(pos - max_lag, 0) : pos + max_lag + 1]
    }
    nearby_days = sorted(days_in_range, key=rank.get)
    days = sorted({*days_in_range, *reported_days})
    return nearby_days, pa.table(
        {
            "variable": pa.array(days, pa.string()),
            "rank": pa.array([rank[day] for day in days], pa.int32()),
            "place": pa.array(
                [bisect_left(nearby_days, rank[day], key=rank.get) for day in days],
                pa.int32(),
            ),
            "is_nearby": pa.array([day in days_in_range for day in days], pa.bool_()),
        }
    )
