"""Queries over the sales history: reshaping, joins, lag features, categorical encoding, splits and exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from demandflow.operators import quality, reshape, splits
from demandflow.operators.calendar import join_calendar
from demandflow.operators.encoding import Encoder
from demandflow.operators.features import first_joined_rows
from demandflow.operators.history import SalesHistory
from demandflow.plans import features as jobs
from demandflow.schema import (
    CALENDAR_TYPES,
    CATEGORICALS,
    CELL_KEY,
    PRICE_KEY,
    code_names,
    lag_names,
)
from demandflow.session import new_workspace_path
from demandflow.sources.inputs import (
    read_sources,
    read_table,
    read_tables,
    register_sources,
)

DATABASE = "demandflow_sources"

# Pre-aggregate sales by item and week so the price join processes only a seventh of the rows.
WEEKLY_REVENUE = """
    WITH weekly AS (
        SELECT store_id, item_id, dept_id, wm_yr_wk, count(*) AS n_rows, coalesce(sum(value), 0) AS units
        FROM sales_long LEFT JOIN calendar ON variable = d
        GROUP BY store_id, item_id, dept_id, wm_yr_wk
    ), lowest AS (
        SELECT store_id, item_id, wm_yr_wk, min(sell_price) AS price
        FROM sell_prices
        WHERE NOT isnan(sell_price)
        GROUP BY store_id, item_id, wm_yr_wk
    )
    SELECT store_id, dept_id, wm_yr_wk,
           sum(n_rows) AS n_rows, sum(units) AS units, sum(units * coalesce(price, 0)) AS revenue
    FROM weekly LEFT JOIN lowest USING (store_id, item_id, wm_yr_wk)
    GROUP BY store_id, dept_id, wm_yr_wk
"""


def _load_history(spark: SparkSession, data_dir: str) -> SalesHistory:
    return SalesHistory.of(*read_tables(spark, data_dir, "sales_wide", "calendar"))


def _read_long_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return reshape.melt(read_table(spark, data_dir, "sales_wide"), ["id"])


def demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature matrix of units sold and 17 features per series, day and matching price."""
    register_sources(spark, DATABASE, data_dir)
    return jobs.build_feature_table(
        spark, DATABASE, new_workspace_path(spark, "features")
    )


def training_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feature matrix to the training and validation CSV folders, and read them back."""
    register_sources(spark, DATABASE, data_dir)
    channels = jobs.export_training_data(
        spark, "training export", DATABASE, new_workspace_path(spark, "export")
    )
    return channels.read_rows().drop("channel")


def melt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide sales table to one row per series and day."""
    return reshape.melt(read_table(spark, data_dir, "sales_wide"))


def calendar_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join daily sales to the calendar, leaving calendar columns null for unmatched days."""
    sales_with_calendar = join_calendar(
        _read_long_sales(spark, data_dir), read_table(spark, data_dir, "calendar")
    )
    return sales_with_calendar.select(*CELL_KEY, "value", *CALENDAR_TYPES)


def price_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join daily sales to all matching weekly prices, suffixing the price table's join keys with ``_1``."""
    joined = (
        _load_history(spark, data_dir)
        .with_every_price(read_table(spark, data_dir, "sell_prices"))
        .rows()
    )
    price_key_cols = [
        expr(f"if(has_price_row, {column}, NULL) AS {column}_1") for column in PRICE_KEY
    ]
    return joined.select(*CELL_KEY, "value", "wm_yr_wk", *price_key_cols, "sell_price")


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series and day with units sold lagged by one, three and five rows."""
    return (
        _load_history(spark, data_dir)
        .rows()
        .select(*CELL_KEY, "date", "value", *lag_names())
    )


def category_index_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and return the encoding dictionaries for the 13 categorical columns."""
    history = SalesHistory.of_labels(
        *read_tables(spark, data_dir, "sales_wide", "calendar")
    )
    return jobs.store_dictionaries(
        history.labels(), new_workspace_path(spark, "dictionaries")
    )


def encode_keep_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each arrival's categorical columns with the saved dictionaries fitted on the sales history."""
    encoder = Encoder(category_index_fit(spark, data_dir))
    arrivals = read_table(spark, data_dir, "sales_arrivals").dropDuplicates(
        ["arrival_id"]
    )
    arrivals_with_calendar = join_calendar(
        arrivals, read_table(spark, data_dir, "calendar")
    )
    return encoder.encode(arrivals_with_calendar, CATEGORICALS).select(
        "arrival_id", *code_names()
    )


def train_only_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series and day with its channel and category codes, fitted on training rows to avoid leakage."""
    sales, calendar = read_tables(spark, data_dir, "sales_wide", "calendar")
    return jobs.encode_without_leakage(
        sales, calendar, new_workspace_path(spark, "encoding")
    )


def row_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 5,000 rows of the joined sales, selected deterministically."""
    joined = first_joined_rows(read_sources(spark, data_dir))
    return joined.select(*CELL_KEY, "date", "wm_yr_wk", "value", "sell_price")


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign each series and day to a channel (about 80% training) and return the persisted split."""
    return jobs.write_random_split(
        _read_long_sales(spark, data_dir), new_workspace_path(spark, "split")
    )


def keyed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each series and day a bucket and channel by hashing its key."""
    return splits.keyed_split(_read_long_sales(spark, data_dir))


def next_day_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each series' 17 features for the first day after the sales history."""
    sources = read_sources(spark, data_dir)
    output = new_workspace_path(spark, "next-day")
    dictionaries = jobs.store_dictionaries(
        SalesHistory.of_labels(sources.sales, sources.calendar).labels(), output
    )
    return jobs.export_next_day(sources, dictionaries, output)


def sql_over_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly units and revenue by store and department using Spark SQL."""
    return jobs.run_sql(read_sources(spark, data_dir), WEEKLY_REVENUE)


def source_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each of the ten data quality checks on sales, calendar and prices."""
    return jobs.validate_sources(
        read_sources(spark, data_dir), new_workspace_path(spark, "validation")
    )


def price_fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of consecutive days on which a series' missing price is filled with 0."""
    return quality.find_price_gaps(read_sources(spark, data_dir))
