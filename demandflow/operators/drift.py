"""Drift, skew and leakage checks across training, validation, serving and newly arrived data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)

from demandflow.functions.days import utc_date
from demandflow.operators.arrivals import winners, with_history_flag
from demandflow.operators.calendar import join_calendar
from demandflow.operators.encoding import fit_dictionaries, extract_weighted_labels
from demandflow.operators.history import SalesHistory
from demandflow.placement import prepare_for_skew_join
from demandflow.schema import CATEGORICALS, FEATURES, SERIES_COLUMNS, TRAIN, VALIDATION
from demandflow.session import checkpoint

# 2**14 registers give a standard error below 1%; a sketch takes at most 16 KB.
_SKETCH_BITS = 14
# Approximate quantiles have a relative rank error of about 1 / accuracy.
QUANTILE_ACCURACY = 2_000


def compute_encoding_drift(
    sales: DataFrame, calendar: DataFrame, arrivals: DataFrame
) -> DataFrame:
    """Compare each label's code before and after refitting on the history plus newly arrived cells."""
    old_labels = SalesHistory.of_labels(sales, calendar).labels()
    new_cells = with_history_flag(winners(arrivals), sales).where("NOT in_history")
    new_labels = extract_weighted_labels(
        join_calendar(new_cells, calendar), CATEGORICALS, lit(1)
    )
    dictionaries = fit_dictionaries(
        old_labels.selectExpr("*", "explode(array('old', 'new')) AS fit"),
        new_labels.selectExpr("*", "'new' AS fit"),
        by=["fit"],
    )
    return (
        dictionaries.groupBy("column_name", "label")
        .agg(
            *(
                expr(f"max(code) FILTER (WHERE fit = '{fit}') AS {fit}_code")
                for fit in ("old", "new")
            )
        )
        .selectExpr(
            "*",
            "CASE WHEN old_code IS NULL THEN 'added' WHEN old_code = new_code THEN 'same' ELSE 'moved' END AS change",
        )
    )


def estimate_label_cardinality(arrivals: DataFrame) -> DataFrame:
    """Estimate each identifier's distinct count per UTC day (``n_day``) and cumulatively (``n_so_far``).

    The cumulative count merges daily HyperLogLog sketches, so the feed is read once and no labels are shuffled.
    """
    # Hash the labels first because HLL sketches ignore empty strings.
    sketch_aggs = [
        expr(
            f"hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {_SKETCH_BITS}) AS {column}"
        )
        for column in SERIES_COLUMNS
    ]
    daily_sketches = arrivals.groupBy(utc_date("received_at").alias("received_on")).agg(
        *sketch_aggs
    )
    cumulative_window = Window.partitionBy("column_name").orderBy("received_on")
    return daily_sketches.unpivot(
        "received_on", list(SERIES_COLUMNS), "column_name", "sketch"
    ).select(
        "received_on",
        "column_name",
        hll_sketch_estimate("sketch").alias("n_day"),
        hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
            "n_so_far"
        ),
    )


def compute_channel_overlap(lines: DataFrame) -> DataFrame:
    """Count the lines in each validation file that have an exact duplicate in the training channel."""
    lines = lines.where("line != ''")
    train_lines = (
        lines.where(col("channel") == TRAIN)
        .select("line")
        .distinct()
        .withColumn("seen", lit(True))
    )
    return (
        lines.where(col("channel") == VALIDATION)
        .groupBy("file_name", "line")
        .agg(count("*").alias("copies"))
        .join(prepare_for_skew_join(train_lines), "line", "left")
        .groupBy("file_name")
        .agg(
            expr("sum(copies) AS n_lines"),
            expr("sum(if(seen, copies, 0)) AS n_in_train"),
            expr("count(seen) AS n_distinct_in_train"),
        )
        .selectExpr("*", "n_in_train / n_lines AS overlap")
    )


def estimate_field_deciles(examples: DataFrame) -> DataFrame:
    """Estimate per-channel deciles of the label (``field`` 0) and of each feature."""
    deciles = [decile / 10 for decile in range(1, 10)]
    return (
        examples.selectExpr(
            "channel",
            "posexplode_outer(concat(array(label), features)) AS (field, value)",
        )
        .where("value IS NOT NULL")
        .groupBy("channel", "field")
        .agg(
            count("*").alias("n_values"),
            percentile_approx("value", deciles, QUANTILE_ACCURACY).alias("estimates"),
        )
        .selectExpr("*", "posexplode(estimates) AS (position, estimate)")
        .selectExpr(
            "channel", "field", "position + 1 AS decile", "n_values", "estimate"
        )
    )


def explode_features(df: DataFrame) -> DataFrame:
    """Explode ``features`` into one row per element, with its 1-based ``feature`` index and ``value``."""
    exploded = df.selectExpr("posexplode_outer(features) AS (position, value)").where(
        "position IS NOT NULL"
    )
    return exploded.selectExpr("position + 1 AS feature", "value")


def compute_feature_skew(train_df: DataFrame, serving_df: DataFrame) -> DataFrame:
    """Measure training-serving skew by comparing each feature's served values with its training range and mean."""
    feature_ids = train_df.sparkSession.range(
        1, len(FEATURES) + 1, numPartitions=1
    ).selectExpr("int(id) AS feature")
    train_stats = (
        explode_features(train_df)
        .groupBy("feature")
        .agg(
            expr("count(value) AS n_train"),
            expr("avg(value) AS train_mean"),
            expr("min(value) AS train_min"),
            expr("max(value) AS train_max"),
        )
    )
    # One row per feature.
    train_stats = checkpoint(feature_ids.join(train_stats, "feature", "left"))
    serving_stats = (
        explode_features(serving_df)
        .join(broadcast(train_stats), "feature")
        .groupBy("feature")
        .agg(
            expr("count(value) AS n_served"),
            expr("count_if(value IS NULL) AS n_served_missing"),
            expr("avg(value) AS served_mean"),
            expr("count_if(value NOT BETWEEN train_min AND train_max) AS n_outside"),
        )
    )
    count_columns = ["n_train", "n_served", "n_served_missing", "n_outside"]
    return train_stats.join(serving_stats, "feature", "left").fillna(0, count_columns)
