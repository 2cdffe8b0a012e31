"""Error metrics for logged predictions and naive baseline forecasts.

A logged row is usable if its actual ``value`` is non-null and its ``prediction`` is finite.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    expr,
    lit,
    percentile_approx,
    row_number,
)

from demandflow.functions.days import week_start
from demandflow.functions.metrics import (
    APPROVAL_THRESHOLD,
    absolute_error,
    approval,
    round_metric,
)
from demandflow.operators.drift import QUANTILE_ACCURACY
from demandflow.operators.groups import top
from demandflow.operators.history import SalesHistory
from demandflow.placement import materialize_and_broadcast_if_small
from demandflow.schema import TRAIN, VALIDATION, lag_names
from demandflow.session import checkpoint

HIERARCHY = ("state_id", "store_id", "cat_id", "dept_id")

# Approximate maximum number of right-side trials per salted join key in a pairwise comparison.
RIVALS_PER_KEY = 32


def _with_absolute_error(predictions: DataFrame) -> DataFrame:
    return predictions.withColumn("error", absolute_error())


def _get_validation_errors(predictions: DataFrame) -> DataFrame:
    return _with_absolute_error(predictions).where(
        f"channel = '{VALIDATION}' AND error IS NOT NULL"
    )


def compute_mean_absolute_error(predictions: DataFrame) -> DataFrame:
    """Compute MAE per run and channel, with total and usable row counts."""
    agg_exprs = ["count(*) AS n_rows", "count(error) AS n_usable", "avg(error) AS mae"]
    return (
        _with_absolute_error(predictions)
        .groupBy("run_name", "channel")
        .agg(*map(expr, agg_exprs))
    )


def gate(predictions: DataFrame, threshold: float = APPROVAL_THRESHOLD) -> DataFrame:
    """Determine each run's approval from validation MAE, and flag runs where training MAE would change the result."""
    mae_aggs = [
        expr(f"avg(error) FILTER (WHERE channel = '{channel}') AS {channel}_mae")
        for channel in (VALIDATION, TRAIN)
    ]
    validation_mae = round_metric("validation_mae")
    train_mae = round_metric("train_mae")
    decision_columns = {
        "approval": approval(validation_mae, threshold),
        "train_disagrees": (validation_mae < threshold) != (train_mae < threshold),
    }
    return (
        _with_absolute_error(predictions)
        .groupBy("run_name")
        .agg(*mae_aggs)
        .withColumns(decision_columns)
    )


def weekly_error(
    predictions: DataFrame, threshold: float = APPROVAL_THRESHOLD
) -> DataFrame:
    """Compute validation MAE per run and retail week, flagging any threshold ``breach``. Supports streaming input."""
    return (
        _get_validation_errors(predictions)
        .where("date IS NOT NULL")
        .groupBy("run_name", week_start("date").alias("week_start"))
        .agg(count("*").alias("n_rows"), avg("error").alias("mae"))
        .withColumn("breach", round_metric("mae") >= threshold)
    )


def estimate_error_quantiles(predictions: DataFrame) -> DataFrame:
    """Compute the approximate p50, p90 and p99 and the exact maximum of absolute error per run and channel."""
    return (
        _with_absolute_error(predictions)
        .where("error IS NOT NULL")
        .groupBy("run_name", "channel")
        .agg(
            count("*").alias("n_rows"),
            percentile_approx("error", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("q"),
            F.max("error").alias("max_error"),
        )
        .selectExpr(
            "run_name",
            "channel",
            "n_rows",
            "q[0] AS p50",
            "q[1] AS p90",
            "q[2] AS p99",
            "max_error",
        )
    )


def compute_error_by_hierarchy(predictions: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute each run's validation MAE and units, overall and per ``segment`` of each hierarchy ``level``."""
    series_totals = (
        _get_validation_errors(predictions)
        .groupBy("run_name", "id")
        .agg(
            count("*").alias("n_rows"),
            *(
                F.sum(column).alias(column)
                for column in ("value", "prediction", "error")
            ),
        )
    )
    return (
        series_totals.join(sales.select("id", *HIERARCHY), "id", "left")
        .withColumn("total", lit("all"))
        .unpivot(series_totals.columns, ["total", *HIERARCHY], "level", "segment")
        .groupBy("run_name", "level", "segment")
        .agg(
            expr("sum(n_rows) AS n_rows"),
            expr("sum(value) AS units"),
            expr("sum(prediction) AS predicted_units"),
            expr("sum(error) / sum(n_rows) AS mae"),
        )
    )


def find_worst_series(predictions: DataFrame, k: int = 10) -> DataFrame:
    """Return each run's top ``k`` series by total validation error, with their share of the run's error."""
    series_totals = (
        _get_validation_errors(predictions)
        .where("id IS NOT NULL")
        .groupBy("run_name", "id")
        .agg(expr("count(*) AS n_rows"), expr("round(sum(error), 6) AS total_error"))
    )
    run_totals = series_totals.groupBy("run_name").agg(
        F.sum("total_error").alias("run_error")
    )
    return (
        top(series_totals, ["run_name"], [desc("total_error"), "id"], k)
        .join(run_totals, "run_name")
        .selectExpr(
            "run_name",
            "place",
            "id",
            "n_rows",
            "total_error",
            "try_divide(total_error, run_error) AS error_share",
        )
    )


def compare_trials_pairwise(predictions: DataFrame, runs: DataFrame) -> DataFrame:
    """Compare every pair of trials in a search on the validation series and days that both scored.

    Trials are self-joined on search, series and date. Join keys shared by many trials are salted into
    buckets to reduce skew.
    """
    join_keys = ["search_id", "id", "date"]
    errors = checkpoint(
        _get_validation_errors(predictions)
        .dropna(subset=["id", "date"])
        .groupBy("run_name", "id", "date")
        .agg(F.max("error").alias("error"))
        .join(runs.select("run_name", "search_id"), "run_name")
    )
    bucket_counts = errors.groupBy(*join_keys).agg(
        expr(f"int(ceil(count(*) / {RIVALS_PER_KEY})) AS n_buckets")
    )
    cells = errors.join(
        materialize_and_broadcast_if_small(bucket_counts.where("n_buckets > 1")),
        join_keys,
        "left",
    ).fillna(1, ["n_buckets"])
    replicated = cells.selectExpr(
        *join_keys,
        "run_name AS run_a",
        "error AS error_a",
        "explode(sequence(0, n_buckets - 1)) AS bucket",
    )
    salted = cells.selectExpr(
        *join_keys,
        "run_name AS run_b",
        "error AS error_b",
        "pmod(hash(run_name), n_buckets) AS bucket",
    )
    return (
        replicated.join(salted, [*join_keys, "bucket"])
        .where("run_a < run_b")
        .groupBy("search_id", "run_a", "run_b")
        .agg(
            expr("count(*) AS n_shared"),
            expr("avg(error_a) AS mae_a"),
            expr("avg(error_b) AS mae_b"),
            expr("count_if(error_a < error_b) AS wins_a"),
            expr("count_if(error_b < error_a) AS wins_b"),
        )
    )


def evaluate_naive_baselines(
    history: SalesHistory, threshold: float = APPROVAL_THRESHOLD
) -> DataFrame:
    """Compute the per-store MAE of predicting each lag or a constant zero, on days where all lags are present."""
    lag_columns = lag_names(history.lags)
    forecasts = {**{lag: lag for lag in lag_columns}, "zero": "0"}
    error_aggs = (
        expr(f"sum(abs(value - {forecast})) AS {model}")
        for model, forecast in forecasts.items()
    )
    return (
        history.rows()
        .dropna(subset=["value", *lag_columns])
        .groupBy("store_id")
        .agg(count("*").alias("n_rows"), *error_aggs)
        .unpivot(["store_id", "n_rows"], list(forecasts), "model", "total")
        .withColumn("mae", expr("total / n_rows"))
        .withColumn(
            "place",
            row_number().over(Window.partitionBy("store_id").orderBy("total", "model")),
        )
        .select(
            "store_id",
            "model",
            "n_rows",
            "mae",
            "place",
            (col("mae") < threshold).alias("passes"),
        )
    )
