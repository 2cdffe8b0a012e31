"""Weekly store-item prices, joined to long-format sales or grouped into arrays for whole series."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    lit,
    monotonically_increasing_id,
)

from demandflow.functions.metrics import nan_to_null
from demandflow.functions.text import array_literal
from demandflow.operators.calendar import WeekSpan
from demandflow.operators.groups import top
from demandflow.placement import (
    materialize_and_broadcast_if_small,
    prepare_for_skew_join,
)
from demandflow.schema import PRICE_KEY, STORE_ITEM_KEY
from demandflow.session import checkpoint, cores

# Store-items with more price rows than this are truncated before being collected into an array.
MAX_PRICES_PER_STORE_ITEM = 10_000


def price_or_zero() -> Column:
    """Return ``sell_price`` with null and NaN replaced by 0."""
    return coalesce(nan_to_null("sell_price"), lit(0.0))


def filter_valid_prices(prices: DataFrame) -> DataFrame:
    """Keep rows with a complete key and a price that is neither null nor NaN."""
    return prices.dropna(subset=[*PRICE_KEY, "sell_price"])


def get_lowest_prices(prices: DataFrame) -> DataFrame:
    """Return the lowest valid price per store, item and week."""
    return (
        filter_valid_prices(prices)
        .groupBy(*PRICE_KEY)
        .agg(F.min("sell_price").alias("sell_price"))
    )


def join_lowest_price(sales: DataFrame, prices: DataFrame) -> DataFrame:
    """Add the lowest weekly ``sell_price``, or 0, to sales with calendar fields. Only matching weeks are read."""
    weeks = [
        row.wm_yr_wk for row in sales.select("wm_yr_wk").dropna().distinct().collect()
    ]
    lowest_prices = prepare_for_skew_join(
        get_lowest_prices(_filter_by_weeks(prices, weeks))
    )
    return sales.join(lowest_prices, list(PRICE_KEY), "left").withColumn(
        "sell_price", price_or_zero()
    )


@dataclass(frozen=True)
class StoreItemPrices:
    """Prices for a sales history, grouped by store-item so each series gets all its prices in a single join.

    Attributes:
        offers: One row per store-item, with the prices for all weeks in a bounded-length ``offers`` array.
        has_repeats: Whether a week can have multiple offers, which produces multiple rows per day.
        surplus: Overflow price rows that did not fit into the arrays, if any.
    """

    offers: DataFrame
    has_repeats: bool = False
    surplus: DataFrame | None = None

    @classmethod
    def of_lowest(cls, prices: DataFrame, spans: Sequence[WeekSpan]) -> StoreItemPrices:
        """Build one offer per week, using its lowest price."""
        return cls(
            _group_prices_by_store_item(
                get_lowest_prices(_filter_by_weeks(prices, _get_distinct_weeks(spans)))
            )
        )

    @classmethod
    def of_all(
        cls, prices: DataFrame, spans: Sequence[WeekSpan], keep: int
    ) -> StoreItemPrices:
        """Build one offer per row. Oversized store-items retain the ``keep`` lowest per week; the rest is surplus."""
        key_columns = list(STORE_ITEM_KEY)
        prices = _filter_by_weeks(prices, _get_distinct_weeks(spans)).dropna(
            subset=key_columns
        )
        prices = prices.select(*PRICE_KEY, price_or_zero().alias("sell_price"))
        hot_keys = checkpoint(
            prices.groupBy(key_columns)
            .count()
            .where(col("count") > MAX_PRICES_PER_STORE_ITEM)
        )
        surplus = None
        if not hot_keys.isEmpty():
            hot_keys = materialize_and_broadcast_if_small(hot_keys)
            hot_key_prices = prices.join(
                hot_keys, key_columns, "left_semi"
            ).repartition(cores(prices.sparkSession))
            hot_key_prices = checkpoint(
                hot_key_prices.withColumn("row_id", monotonically_increasing_id())
            )
            lowest_prices = checkpoint(
                top(hot_key_prices, PRICE_KEY, ["sell_price", "row_id"], keep)
            )
            surplus = hot_key_prices.join(
                materialize_and_broadcast_if_small(lowest_prices.select("row_id")),
                "row_id",
                "left_anti",
            ).drop("row_id")
            prices = prices.join(hot_keys, key_columns, "left_anti").unionByName(
                lowest_prices.select(*prices.columns)
            )
        return cls(
            checkpoint(_group_prices_by_store_item(prices)),
            has_repeats=True,
            surplus=surplus,
        )

    def repeats(self) -> DataFrame:
        """Count duplicate price rows by price key, excluding the first row of each week."""
        counts = (
            self.offers.where("size(offers) > size(array_distinct(offers.week))")
            .selectExpr(*STORE_ITEM_KEY, "explode(offers.week) AS wm_yr_wk")
            .groupBy(*PRICE_KEY)
            .agg(expr("count(*) - 1 AS count"))
            .where("count > 0")
        )
        return (
            counts
            if self.surplus is None
            else counts.union(self.surplus.groupBy(*PRICE_KEY).count())
        )


def explode_priced_days(
    series: DataFrame, spans: Sequence[WeekSpan], lags: Sequence[int]
) -> DataFrame:
    """Explode ``units`` and ``offers`` into one row per day and offer. A day with no offer still gets one row.

    Each series' rows are first built as an array ordered by day and price, so lags are array lookups.
    """
    # Slot 0 is reserved for days without a week: a null week sorts first and has no offer.
    slot_by_week = {
        week: slot for slot, week in enumerate([None, *_get_distinct_weeks(spans)])
    }
    # Encode each row as a bigint: the day position in the high 32 bits and the offer rank in the low 32 bits.
    encoded_spans = [
        {
            "slot": slot_by_week[week],
            "days": [position << 32 for position in range(first, last + 1)],
        }
        for week, first, last in spans
    ]
    slot_by_day = array_literal(
        (span["slot"] for span in encoded_spans for _ in span["days"]), "int"
    )
    series_with_spans = series.withColumns(
        {
            "offers": expr("coalesce(offers, array())"),
            "weeks": array_literal(slot_by_week, "bigint"),
            "spans": array_literal(
                encoded_spans, "struct<slot: int, days: array<bigint>>"
            ),
        }
    )
    # Sort the offers, adding a null-price placeholder for each week that has none.
    sorted_offers_sql = """sort_array(concat(offers, transform(
        array_except(weeks, offers.week), week -> named_struct('week', week, 'price', double(NULL)))))"""
    # Start offset of each week in the sorted offers, followed by the end offset of the last week.
    week_offsets_sql = """filter(sequence(0, size(listed)),
        i -> i = 0 OR i = size(listed) OR get(listed, i).week IS DISTINCT FROM get(listed, i - 1).week)"""
    # Single-offer weeks have the same encoded entries in every series, so only multi-offer weeks are expanded.
    last_rank_sql = "starts[span.slot + 1] - starts[span.slot] - 1"
    entries_sql = f"""flatten(transform(spans, span -> if({last_rank_sql} = 0,
        span.days, flatten(transform(span.days, day -> sequence(day, day + {last_rank_sql}))))))"""
    return (
        series_with_spans.selectExpr("*", f"{sorted_offers_sql} AS listed")
        .selectExpr("*", f"{week_offsets_sql} AS starts")
        .selectExpr("*", f"{entries_sql} AS entries")
        .selectExpr("*", "posexplode_outer(entries) AS (row_no, entry)")
        .selectExpr("*", "int(entry >> 32) AS position")
        .withColumn("slot", get(slot_by_day, "position"))
        .selectExpr(
            "*",
            "get(listed, get(starts, slot) + int(entry & 4294967295)).price AS price",
        )
        .selectExpr(
            *(column for column in series.columns if column not in ("units", "offers")),
            "position",
            "get(units, position) AS value",
            "coalesce(price, 0D) AS sell_price",
            "price IS NOT NULL AS has_price_row",
            *(
                f"get(units, int(get(entries, row_no - {offset}) >> 32)) AS lag_{offset}"
                for offset in lags
            ),
        )
    )


def _get_distinct_weeks(spans: Sequence[WeekSpan]) -> list[int]:
    return sorted({span.week for span in spans if span.week is not None})


def _filter_by_weeks(prices: DataFrame, weeks: Sequence[int]) -> DataFrame:
    return prices.where(f"wm_yr_wk IN ({', '.join(map(str, weeks)) or 'NULL'})")


def _group_prices_by_store_item(prices: DataFrame) -> DataFrame:
    offers_sql = "collect_list(struct(bigint(wm_yr_wk) AS week, double(sell_price) AS price)) AS offers"
    return prices.groupBy(*STORE_ITEM_KEY).agg(expr(offers_sql))
