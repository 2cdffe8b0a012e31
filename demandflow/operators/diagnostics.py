"""Model diagnostics on labelled examples: errors, learning curves, leaf statistics and feature importance."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    element_at,
    explode,
    expr,
    lit,
    map_from_arrays,
    row_number,
)

from demandflow.boosting.model import Model
from demandflow.boosting.scoring import Scorer
from demandflow.functions.text import array_literal
from demandflow.operators.drift import explode_features
from demandflow.schema import TRAIN, VALIDATION


def compute_validation_errors(
    models: Mapping[str, Model], examples: DataFrame
) -> DataFrame:
    """Compute ``n_validation``, ``validation_mae`` and ``baseline_mae`` for each run.

    The baseline predicts the run's mean training label. If ``examples`` has a ``run_name`` column, each
    example is scored for that run only; otherwise it is scored for every run.
    """
    run_names = array_literal(models, "string")
    validation = examples.where(col("channel") == VALIDATION)
    if "run_name" not in validation.columns:
        validation = validation.withColumn("run_name", explode(run_names))
    label_means = map_from_arrays(
        run_names,
        array_literal((model.label_mean for model in models.values()), "double"),
    )
    label = col("label")
    return (
        Scorer(examples.sparkSession, models)
        .score(
            validation.where(col("run_name").isin(*models)).select(
                "run_name", "label", "features"
            )
        )
        .groupBy("run_name")
        .agg(
            count("*").alias("n_validation"),
            avg(F.abs(label - col("prediction"))).alias("validation_mae"),
            avg(F.abs(label - label_means[col("run_name")])).alias("baseline_mae"),
        )
    )


def compute_baseline_error(examples: DataFrame) -> float | None:
    """Compute the validation MAE of always predicting the mean training label."""
    label_mean = examples.where(col("channel") == TRAIN).agg(avg("label")).scalar()
    return (
        examples.where(col("channel") == VALIDATION)
        .agg(avg(F.abs(col("label") - label_mean)))
        .first()[0]
    )


def _compute_round_residuals(model: Model, examples: DataFrame) -> DataFrame:
    """Return one row per example and boosting round, with the ``residual`` before that round."""
    return (
        Scorer(examples.sparkSession, {"": model})
        .trace(examples.select("channel", "label", "features"), "")
        .selectExpr("channel", "label", "posexplode_outer(steps) AS (position, taken)")
        .selectExpr(
            "channel",
            "label",
            "position + 1 AS round_no",
            "label - taken.before AS residual",
            "taken.*",
        )
    )


def compute_learning_curve(model: Model, examples: DataFrame) -> DataFrame:
    """Compute training and validation MAE after each round. ``is_best`` flags the lowest validation MAE."""
    train_filter, validation_filter = (
        f"FILTER (WHERE channel = '{channel}')" for channel in (TRAIN, VALIDATION)
    )
    curve = (
        _compute_round_residuals(model, examples)
        .withColumn("mean", lit(model.label_mean))
        .groupBy("round_no")
        .agg(
            expr(f"count(*) {train_filter} AS n_train"),
            expr(f"count(*) {validation_filter} AS n_validation"),
            expr(f"avg(abs(residual - step)) {train_filter} AS train_mae"),
            expr(f"avg(abs(residual - step)) {validation_filter} AS validation_mae"),
            expr(f"avg(abs(label - mean)) {validation_filter} AS baseline_mae"),
        )
    )
    return curve.withColumn(
        "is_best", row_number().over(Window.orderBy("validation_mae", "round_no")) == 1
    )


def build_leaf_report(model: Model, examples: DataFrame) -> DataFrame:
    """Report the training residual statistics and output value for every leaf of every tree."""
    leaf_stats = (
        _compute_round_residuals(model, examples.where(col("channel") == TRAIN))
        .groupBy("round_no", "node")
        .agg(
            expr("count(*) AS n_rows"),
            expr("sum(residual) AS residual_sum"),
            expr("sum(residual * residual) AS residual_squares"),
            expr("max(step) AS leaf_value"),
        )
    )
    return leaf_stats.select(
        "round_no",
        row_number().over(Window.partitionBy("round_no").orderBy("node")).alias("leaf"),
        lit(model.n_train).cast("bigint").alias("n_train"),
        *leaf_stats.columns[2:],
    )


def compute_feature_importance(model: Model, examples: DataFrame) -> DataFrame:
    """Compute each feature's share of total gain (squared error reduction) and count its distinct training values."""
    gains = sum(
        np.bincount(tree.feature, tree.gain, model.n_features) for tree in model.trees
    )
    importances = array_literal((gains / (gains.sum() or 1.0)).tolist(), "double")
    return (
        explode_features(examples.where(col("channel") == TRAIN))
        .groupBy("feature")
        .agg(count_distinct("value").alias("n_distinct"))
        .withColumn("importance", element_at(importances, col("feature")))
        .withColumn(
            "place", row_number().over(Window.orderBy(desc("importance"), "feature"))
        )
    )
