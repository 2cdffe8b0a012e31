"""Streaming jobs for the daily sales feed."""

from pyspark.sql import DataFrame

from demandflow.functions.days import parse_day_number, get_last_day
from demandflow.operators.arrivals import (
    feed_completeness,
    placeable,
    store_rosters,
    unplaceable,
)
from demandflow.operators.calendar import join_calendar
from demandflow.operators.lags import recompute_affected_lags
from demandflow.operators.prices import join_lowest_price
from demandflow.plans.updates import SalesLedger, lag_history
from demandflow.schema import ARRIVALS_SCHEMA
from demandflow.session import checkpoint
from demandflow.sources.tables import AppendOnlyTable
from demandflow.sources.upserts import UpsertTable
from demandflow.streaming.runner import StreamJob

_ENRICHED_ARRIVALS_SCHEMA = """
    arrival_id bigint, id string, variable string, value bigint, date date, wm_yr_wk bigint,
    event_name_1 string, sell_price double
"""
_COMPLETENESS_SCHEMA = """
    store_id string, variable string, n_expected bigint, n_reported bigint, units bigint, complete boolean
"""


class ArrivalEnrichmentJob(StreamJob):
    """Deduplicates arrivals and enriches each with its calendar fields and its week's lowest price."""

    schema = ARRIVALS_SCHEMA

    def __init__(self, calendar: DataFrame, prices: DataFrame, output: str) -> None:
        super().__init__(calendar.sparkSession, output)
        self._calendar, self._prices = calendar, prices
        self.table = AppendOnlyTable(
            self.spark, f"{output}/landed", _ENRICHED_ARRIVALS_SCHEMA
        )
        self.quarantine = AppendOnlyTable(
            self.spark, f"{output}/quarantine", f"{ARRIVALS_SCHEMA}, problem string"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.dropDuplicates(["arrival_id"])

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        self.quarantine.append(unplaceable(batch_df), batch_id)
        self.table.append(
            join_lowest_price(
                join_calendar(placeable(batch_df), self._calendar), self._prices
            ),
            batch_id,
        )


class _IncrementalSalesJob(StreamJob):
    """Base job for days after the wide sales history. Its ledger holds the current record per series and day."""

    schema = ARRIVALS_SCHEMA

    def __init__(self, sales: DataFrame, output: str) -> None:
        super().__init__(sales.sparkSession, output)
        self._sales = sales
        self._is_new_day = parse_day_number("variable") > get_last_day(sales)
        self.ledger = SalesLedger(sales, f"{output}/ledger")


class NewDayLagsJob(_IncrementalSalesJob):
    """Maintains lag features for new days. Late or corrected records update the lags of subsequent days."""

    def __init__(self, sales: DataFrame, output: str) -> None:
        super().__init__(sales, output)
        self.table = lag_history(sales, f"{output}/lags").revisions

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        self.ledger.merge(batch_df)
        current_sales_df = self.ledger.winners_of_series(batch_df)
        self.table.upsert(
            recompute_affected_lags(
                self._sales, current_sales_df, placeable(batch_df), dates={}
            ).where(self._is_new_day)
        )


class FeedCompletenessJob(_IncrementalSalesJob):
    """Tracks whether each store has reported all its series for a day. Only the days in a batch are recomputed."""

    def __init__(self, sales: DataFrame, output: str) -> None:
        super().__init__(sales, output)
        self._rosters = checkpoint(store_rosters(sales))
        self.table = UpsertTable(
            self.spark,
            f"{output}/status",
            _COMPLETENESS_SCHEMA,
            ["store_id", "variable"],
        )

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        self.ledger.merge(batch_df)
        current_sales_df = self.ledger.winners_of_days(batch_df.where(self._is_new_day))
        self.table.upsert(feed_completeness(self._rosters, current_sales_df))
