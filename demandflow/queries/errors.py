"""Queries that evaluate forecast errors."""

from pyspark.sql import DataFrame, SparkSession

from demandflow.operators import evaluation
from demandflow.operators.history import SalesHistory
from demandflow.plans.promotion import write_gate_decisions
from demandflow.session import new_workspace_path
from demandflow.sources.inputs import read_table, read_tables
from demandflow.streaming.models import WeeklyErrorJob


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "predictions")


def mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean absolute error per run and channel."""
    return evaluation.compute_mean_absolute_error(_read_predictions(spark, data_dir))


def approval_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each run's approval decision, based on its logged validation predictions."""
    return write_gate_decisions(
        _read_predictions(spark, data_dir), new_workspace_path(spark, "gate")
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of each run's absolute errors."""
    return evaluation.estimate_error_quantiles(_read_predictions(spark, data_dir))


def worst_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten series that contribute most to each run's validation error."""
    return evaluation.find_worst_series(_read_predictions(spark, data_dir))


def mae_by_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's validation MAE by state, store, category and department."""
    return evaluation.compute_error_by_hierarchy(
        *read_tables(spark, data_dir, "predictions", "sales_wide")
    )


def paired_trial_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each search's trials pairwise on their shared validation days."""
    return evaluation.compare_trials_pairwise(
        *read_tables(spark, data_dir, "predictions", "training_runs")
    )


def lag_baseline_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MAE of the naive lag and constant-zero baselines for each store."""
    return evaluation.evaluate_naive_baselines(
        SalesHistory.of(*read_tables(spark, data_dir, "sales_wide", "calendar"))
    )


def stream_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the streaming job from the full prediction log and return each run's weekly validation MAE."""
    return WeeklyErrorJob(spark, new_workspace_path(spark, "weekly-error")).backfill(
        _read_predictions(spark, data_dir)
    )
