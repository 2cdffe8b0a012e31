"""Data quality checks for sales, calendar and price issues that would silently distort the feature matrix."""

from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    col,
    collect_set,
    count,
    expr,
    when,
)

from demandflow.functions.days import get_day_columns
from demandflow.functions.text import array_literal
from demandflow.operators.calendar import build_calendar_index, split_into_week_spans
from demandflow.operators.prices import filter_valid_prices
from demandflow.operators.reshape import melt, pack_series
from demandflow.placement import prepare_for_skew_join, disable_broadcast
from demandflow.schema import PRICE_KEY, SERIES_LABELS, STORE_ITEM_KEY
from demandflow.sources.inputs import Sources


def _run_checks(df: DataFrame, **checks: str) -> DataFrame:
    totals = df.selectExpr(
        *(
            f"bigint(coalesce({count_sql}, 0)) AS {name}"
            for name, count_sql in checks.items()
        )
    )
    return totals.unpivot([], list(checks), "check_name", "n_faults")


def count_violations(sources: Sources) -> DataFrame:
    """Return ``check_name`` and ``n_faults`` for every check, including those with no violations."""
    sales, calendar, prices = sources
    days = get_day_columns(sales)
    null_label_sql = " OR ".join(f"{label} IS NULL" for label in SERIES_LABELS)
    store_items = (
        sales.select(*STORE_ITEM_KEY)
        .dropna()
        .groupBy(*STORE_ITEM_KEY)
        .agg(count("*").alias("n_series"))
    )
    price_key_stats = (
        prices.withColumn(
            "usable",
            expr("if(sell_price > 0 AND NOT isnan(sell_price), sell_price, NULL)"),
        )
        .groupBy(*PRICE_KEY)
        .agg(
            expr("count(*) AS n_rows"),
            expr("count(usable) AS n_usable"),
            expr("min(usable) < max(usable) AS conflicting"),
        )
        .withColumn(
            "complete",
            expr(" AND ".join(f"{column} IS NOT NULL" for column in PRICE_KEY)),
        )
        .join(prepare_for_skew_join(store_items), list(STORE_ITEM_KEY), "left")
    )
    reports = [
        _run_checks(sales, series_label_null=f"count_if({null_label_sql})"),
        _run_checks(
            melt(sales, []),
            units_null="count_if(value IS NULL)",
            units_negative="count_if(value < 0)",
        ),
        _run_checks(store_items, series_pair_repeated="count_if(n_series > 1)"),
        _run_checks(
            calendar.where(array_contains(array_literal(days, "string"), col("d"))),
            day_not_in_calendar=f"{len(days)} - count(DISTINCT d)",
        ),
        _run_checks(
            price_key_stats,
            price_key_null="sum(n_rows) FILTER (WHERE NOT complete)",
            price_unusable="sum(n_rows - n_usable)",
            price_key_repeated="count_if(complete AND n_rows > 1)",
            price_key_conflict="count_if(complete AND conflicting)",
            price_without_series="sum(n_rows) FILTER (WHERE complete AND n_series IS NULL)",
        ),
    ]
    return reduce(DataFrame.union, reports)


def find_price_gaps(sources: Sources) -> DataFrame:
    """Find each maximal run of days on which a series has no valid price, with the units sold during it.

    The days in a span (consecutive days of one week) are either all priced or all unpriced. A gap is a run
    of adjacent unpriced spans, so its boundaries can be found without exploding to one row per day.
    """
    sales, calendar, prices = sources
    days = get_day_columns(sales)
    weeks, span_starts, span_ends = zip(
        *split_into_week_spans(days, build_calendar_index(calendar, len(days)))
    )
    span_weeks = pa.table(
        {
            "span": pa.array(range(len(weeks)), pa.int32()),
            "wm_yr_wk": pa.array(weeks, pa.int64()),
        }
    )
    priced_spans = (
        filter_valid_prices(prices)
        .join(broadcast(sales.sparkSession.createDataFrame(span_weeks)), "wm_yr_wk")
        .groupBy(*STORE_ITEM_KEY)
        .agg(collect_set("span").alias("priced"))
    )
    gaps = (
        pack_series(sales, days)
        .join(
            disable_broadcast(prepare_for_skew_join(priced_spans)),
            list(STORE_ITEM_KEY),
            "left",
        )
        .withColumn(
            "unpriced",
            expr(
                f"array_except(sequence(0, {len(weeks) - 1}), coalesce(priced, array()))"
            ),
        )
        .selectExpr(
            "id",
            "units AS cells",
            "sort_array(array_except(unpriced, transform(unpriced, span -> span + 1))) AS opening",
            "sort_array(array_except(unpriced, transform(unpriced, span -> span - 1))) AS closing",
        )
        .withColumns(
            {
                "firsts": array_literal((start + 1 for start in span_starts), "int"),
                "lasts": array_literal((end + 1 for end in span_ends), "int"),
            }
        )
        .selectExpr(
            "id",
            """inline(zip_with(opening, closing, (o, c) -> named_struct(
                'first_day', firsts[o],
                'last_day', lasts[c],
                'units', aggregate(slice(cells, firsts[o], lasts[c] - firsts[o] + 1), 0L,
                                   (total, cell) -> total + coalesce(cell, 0)))))""",
        )
    )
    is_leading = col("first_day") == 1
    is_trailing = col("last_day") == len(days)
    kind = (
        when(is_leading & is_trailing, "whole")
        .when(is_leading, "leading")
        .when(is_trailing, "trailing")
    )
    n_days = expr("last_day - first_day + 1 AS n_days")
    return gaps.select(
        "id",
        "first_day",
        "last_day",
        n_days,
        "units",
        kind.otherwise("inner").alias("kind"),
    )
