"""Sales history enriched with calendar fields, prices, category codes and lags.

In long format the history has about 2,000 rows per series. Each series is therefore kept as a single
row, with its units in an array, during joins and encoding, and is exploded last. Lags become array
lookups, and the exploded rows are never shuffled or sorted.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    get,
    lit,
    posexplode,
)

from demandflow.functions.days import get_day_columns, get_last_day
from demandflow.functions.text import array_literal, quoted
from demandflow.operators.calendar import (
    WeekSpan,
    build_calendar_index,
    sort_days_by_date,
    split_into_week_spans,
)
from demandflow.operators.encoding import Encoder, extract_weighted_labels
from demandflow.operators.prices import StoreItemPrices, explode_priced_days
from demandflow.operators.reshape import pack_series
from demandflow.placement import (
    materialize_and_broadcast_if_small,
    prepare_for_skew_join,
    is_underpartitioned,
    disable_broadcast,
    spread,
)
from demandflow.schema import (
    DAY_LABELS,
    LAGS,
    PRICE_KEY,
    SERIES_COLUMNS,
    SERIES_LABELS,
    STORE_ITEM_KEY,
    day_names,
    lag_names,
)
from demandflow.session import checkpoint, cores

# Approximate maximum number of output rows per task when exploding a large history with prices.
ROWS_PER_TASK = 3_000_000


@dataclass(frozen=True)
class SalesHistory:
    """Builder for long-format sales. Create it with :meth:`of`, add prices and codes as needed, then call :meth:`rows`.

    Attributes:
        series: One row per series, with its id, labels and a ``units`` array holding one element per day.
        days: One row per day column, with its ``position`` in ``units`` and its calendar fields.
        spans: The ranges of positions covered by each week.
        lags: The offsets of the lag columns.
        is_small: Whether a join would leave the series in too few partitions for the exploded row count.
        by: Grouping columns, present in both ``series`` and ``days``, that define independent histories.
        shelves: The store-item prices, or ``None`` if prices have not been added.
    """

    series: DataFrame
    days: DataFrame
    spans: Sequence[WeekSpan]
    lags: Sequence[int] = ()
    is_small: bool = False
    by: Sequence[str] = ()
    shelves: StoreItemPrices | None = None

    def __post_init__(self) -> None:
        if any(offset < 1 for offset in self.lags):
            raise ValueError(f"Lag offsets must be positive, not {list(self.lags)}")

    @classmethod
    def of(
        cls,
        sales: DataFrame,
        calendar: DataFrame,
        lags: Sequence[int] = LAGS,
        by_date: bool = True,
    ) -> SalesHistory:
        """Build a history from a wide sales table. Lags count rows by date if ``by_date``, otherwise by day number."""
        calendar_index = build_calendar_index(calendar, get_last_day(sales))
        day_columns = sort_days_by_date(
            get_day_columns(sales), calendar_index if by_date else {}
        )
        series = pack_series(sales, day_columns)
        return cls(
            series,
            _build_day_table(day_columns, calendar),
            split_into_week_spans(day_columns, calendar_index),
            lags,
            is_underpartitioned(sales),
        )

    @classmethod
    def of_packed(
        cls,
        series: DataFrame,
        last_day: int,
        calendar: DataFrame,
        lags: Sequence[int] = LAGS,
    ) -> SalesHistory:
        """Build a history from series whose ``units`` cover day 1 to ``last_day``. Lags are day offsets."""
        day_columns = day_names(1, last_day)
        spans = split_into_week_spans(
            day_columns, build_calendar_index(calendar, last_day)
        )
        return cls(
            series,
            _build_day_table(day_columns, calendar),
            spans,
            lags,
            is_underpartitioned(series),
        )

    @classmethod
    def of_labels(cls, sales: DataFrame, calendar: DataFrame) -> SalesHistory:
        """Build a labels-only history from a wide sales table. Day columns are not read, so all values are null."""
        day_columns = get_day_columns(sales)
        series = checkpoint(spread(sales.select(*SERIES_COLUMNS)))
        null_units = expr(f"array_repeat(bigint(NULL), {len(day_columns)})")
        return cls(
            series.withColumn("units", null_units),
            _build_day_table(day_columns, calendar),
            split_into_week_spans(day_columns, {}),
        )

    def with_lowest_price(self, prices: DataFrame) -> SalesHistory:
        """Attach the week's lowest price to each day, so duplicate price keys never fan out sales rows."""
        return replace(self, shelves=StoreItemPrices.of_lowest(prices, self.spans))

    def with_every_price(self, prices: DataFrame) -> SalesHistory:
        """Attach all of the week's prices to each day with left join semantics: one row per price, lowest first."""
        return replace(
            self,
            shelves=StoreItemPrices.of_all(
                prices, self.spans, keep=max(self.lags, default=1)
            ),
        )

    def without_prices(self) -> SalesHistory:
        """Return the history without prices, with one row per series and day."""
        return replace(self, shelves=None)

    def divided(
        self, name: str, values: Sequence[str], series_group: Column | None = None
    ) -> SalesHistory:
        """Split the history into one group per value, keyed by the new column ``name``, each with its own labels.

        ``series_group`` assigns each series to a group. If omitted, every series is replicated to all groups.
        """
        all_groups = explode(array_literal(values, "string"))
        series = self.series.withColumn(
            name, all_groups if series_group is None else series_group
        )
        series = series.where(col(name).isin(*values))
        return replace(
            self,
            series=series,
            days=self.days.withColumn(name, all_groups),
            by=[*self.by, name],
        )

    def checkpointed(self) -> SalesHistory:
        """Return a checkpointed copy, so multi-pass jobs read the wide table and prices only once."""
        prices = self.shelves and replace(
            self.shelves, offers=checkpoint(self.shelves.offers)
        )
        return replace(
            self,
            series=checkpoint(self.series),
            days=checkpoint(self.days),
            shelves=prices,
        )

    def encoded(self, dictionaries: DataFrame) -> SalesHistory:
        """Add category codes, looking up each label once per series or day rather than once per exploded row."""
        encoder = Encoder(dictionaries, self.by)
        series = encoder.encode(self.series, SERIES_LABELS)
        days = encoder.encode(self.days, DAY_LABELS)
        return replace(self, series=series, days=days)

    def labels(self) -> DataFrame:
        """Return the weighted labels of all rows for fitting dictionaries, without materializing the rows."""
        if self.by:
            return self.labels_where(lit(True))
        n_days = lit(self.spans[-1].last + 1)
        n_series = self.series.select(count("*")).scalar()
        labels = extract_weighted_labels(self.series, SERIES_LABELS, n_days)
        labels = labels.union(extract_weighted_labels(self.days, DAY_LABELS, n_series))
        if not self._has_repeats:
            return labels
        duplicates = self.series.join(
            self.shelves.repeats(), list(STORE_ITEM_KEY)
        ).join(broadcast(self.days), "wm_yr_wk")
        return labels.union(
            extract_weighted_labels(
                duplicates, SERIES_LABELS + DAY_LABELS, col("count")
            )
        )

    def labels_where(self, condition: Column) -> DataFrame:
        """Return the weighted labels of rows matching ``condition``, which must not reference the price."""
        series_keys = [*self.by, *SERIES_LABELS]
        day_keys = [*self.by, "position"]
        rows = (self if self._has_repeats else self.without_prices()).rows()
        grouped = rows.where(condition).groupingSets(
            [series_keys, day_keys], *series_keys, "position"
        )
        counts = checkpoint(grouped.agg(count("*").alias("n")))
        series = counts.where("position IS NULL")
        days = counts.select(*day_keys, "n").join(self.days, day_keys)
        labels = extract_weighted_labels(series, SERIES_LABELS, col("n"), self.by)
        return labels.union(
            extract_weighted_labels(days, DAY_LABELS, col("n"), self.by)
        )

    def rows(self) -> DataFrame:
        """Return the history in long format, with all series and day columns, ``value`` and the lags.

        If prices were added, the result also includes ``sell_price`` (0 if missing) and ``has_price_row``.
        """
        cells = self._priced_cells() if self.shelves else self._plain_cells()
        # The day table has one row per day column and ``by`` group. Take the join keys from that side so Spark
        # evaluates predicates on the day and group once per day rather than once per cell.
        key_aliases = {name: f"_cell_{name}" for name in (*self.by, "position")}
        join_condition = [
            col(cell_key) == col(day_key) for day_key, cell_key in key_aliases.items()
        ]
        rows = cells.withColumnsRenamed(key_aliases).join(
            broadcast(self.days), join_condition
        )
        rows = rows.select(
            *map(
                quoted,
                dict.fromkeys([*key_aliases, *cells.columns, *self.days.columns]),
            )
        )
        if self.shelves and self.shelves.surplus is not None:
            return rows.union(
                self._surplus_rows(self.shelves.surplus).select(*rows.columns)
            )
        return rows

    @property
    def _has_repeats(self) -> bool:
        return self.shelves is not None and self.shelves.has_repeats

    def _plain_cells(self) -> DataFrame:
        cells = self.series.selectExpr(
            "*", "posexplode_outer(units) AS (position, value)"
        )
        lag_exprs = [
            f"get(units, position - {offset}) AS lag_{offset}" for offset in self.lags
        ]
        return cells.selectExpr("* EXCEPT (units)", *lag_exprs)

    def _priced_cells(self) -> DataFrame:
        series = self.series.join(
            disable_broadcast(prepare_for_skew_join(self.shelves.offers)),
            list(STORE_ITEM_KEY),
            "left",
        )
        return explode_priced_days(
            series.repartition(self._n_tasks(), "id"), self.spans, self.lags
        )

    def _n_tasks(self) -> int:
        """Return a partition count that keeps tasks short and is a multiple of the core count.

        Spark would otherwise size partitions by the packed series' bytes rather than the exploded row count.
        """
        n_cores = cores(self.series.sparkSession)
        n_rows = 0 if self.is_small else self.series.count() * (self.spans[-1].last + 1)
        return n_cores * max(1, math.ceil(n_rows / n_cores / ROWS_PER_TASK))

    def _surplus_rows(self, surplus_prices: DataFrame) -> DataFrame:
        """Build the rows for duplicate prices that exceed the per-week limit.

        Each is preceded by at least ``max(lags)`` rows for the same day, so all its lags equal that day's value.
        No adjacent rows are needed, so the surplus prices can stay distributed across all tasks.
        """
        value_columns = dict.fromkeys(
            ["value", *lag_names(self.lags)], get("units", "position")
        )
        surplus_days = (
            disable_broadcast(self.series)
            .join(surplus_prices.select(*PRICE_KEY).distinct(), list(STORE_ITEM_KEY))
            .join(broadcast(self.days), [*self.by, "wm_yr_wk"])
            .withColumns({**value_columns, "has_price_row": lit(True)})
            .drop("units")
        )
        return surplus_prices.join(
            materialize_and_broadcast_if_small(surplus_days), list(PRICE_KEY)
        )


def _build_day_table(day_columns: Sequence[str], calendar: DataFrame) -> DataFrame:
    positions = posexplode(array_literal(day_columns, "string")).alias(
        "position", "variable"
    )
    days = calendar.sparkSession.range(1, numPartitions=1).select(positions)
    return days.join(calendar, col("variable") == col("d"), "left")
