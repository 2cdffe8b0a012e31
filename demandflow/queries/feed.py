"""Batch and streaming queries over the daily sales feed."""

from pyspark.sql import DataFrame, SparkSession

from demandflow.operators import drift
from demandflow.plans.updates import (
    LagFeatures,
    SalesLedger,
    extend_wide_table,
    in_periods,
)
from demandflow.session import new_workspace_path
from demandflow.sources.inputs import read_table, read_tables
from demandflow.streaming.sales import (
    ArrivalEnrichmentJob,
    FeedCompletenessJob,
    NewDayLagsJob,
)


def sales_upsert(spark: SparkSession, data_dir: str, n_batches: int = 3) -> DataFrame:
    """Upsert the feed into the long-format sales history in batches and return the merged table."""
    sales, arrivals = read_tables(spark, data_dir, "sales_wide", "sales_arrivals")
    ledger = SalesLedger(sales, new_workspace_path(spark, "ledger"))
    ledger.load()
    for batch in in_periods(arrivals, n_batches):
        ledger.merge(batch)
    return ledger.read().drop("received_at")


def lag_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored lag features from the feed and return the inserted or updated rows."""
    sales, calendar, arrivals = read_tables(
        spark, data_dir, "sales_wide", "calendar", "sales_arrivals"
    )
    features = LagFeatures(sales, calendar, new_workspace_path(spark, "lags"))
    features.load()
    return features.refresh(arrivals)


def wide_day_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide table with 28 new day columns and return those columns for each series."""
    sales, arrivals = read_tables(spark, data_dir, "sales_wide", "sales_arrivals")
    return extend_wide_table(sales, arrivals, new_workspace_path(spark, "wide"))


def category_code_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which category codes change when the encoding dictionaries are refitted to include the feed."""
    return drift.compute_encoding_drift(
        *read_tables(spark, data_dir, "sales_wide", "calendar", "sales_arrivals")
    )


def approx_label_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct ids and labels seen in the feed, by day."""
    return drift.estimate_label_cardinality(
        read_table(spark, data_dir, "sales_arrivals")
    )


def stream_enrich_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full feed and return the landed arrivals, enriched with calendar fields and price."""
    calendar, prices, arrivals = read_tables(
        spark, data_dir, "calendar", "sell_prices", "sales_arrivals"
    )
    return ArrivalEnrichmentJob(
        calendar, prices, new_workspace_path(spark, "arrivals")
    ).backfill(arrivals)


def stream_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full feed and return lag features for the days after the sales history ends."""
    sales, arrivals = read_tables(spark, data_dir, "sales_wide", "sales_arrivals")
    return NewDayLagsJob(sales, new_workspace_path(spark, "new-lags")).backfill(
        arrivals
    )


def stream_feed_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full feed and return reporting completeness for each store and new day."""
    sales, arrivals = read_tables(spark, data_dir, "sales_wide", "sales_arrivals")
    return FeedCompletenessJob(
        sales, new_workspace_path(spark, "completeness")
    ).backfill(arrivals)
