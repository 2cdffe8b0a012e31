"""Queries over hyperparameter search logs and the model registry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from demandflow.functions.metrics import APPROVED, PENDING, REJECTED
from demandflow.operators import registry, searches
from demandflow.placement import prepare_for_skew_join
from demandflow.plans.promotion import Registry, finished
from demandflow.session import new_workspace_path
from demandflow.sources.inputs import read_table, read_tables
from demandflow.streaming.models import PromotionJob


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "training_runs")


def objective_metric_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's objective metric, or the reason it is missing."""
    return searches.extract_objectives(_runs(spark, data_dir))


def best_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best trial so far for each search."""
    return searches.get_best_trials(_runs(spark, data_dir))


def hyperparameter_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how validation error varies across each hyperparameter's search range."""
    return searches.compute_hyperparameter_effects(_runs(spark, data_dir))


def run_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trial with its search's launch record and its model artifact path."""
    return searches.build_launch_records(_runs(spark, data_dir))


def search_limit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trials that violated a search range, the trial budget or the runtime limit."""
    return searches.find_limit_violations(_runs(spark, data_dir))


def search_next_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next workflow action for each search: deploy, wait or halt."""
    return searches.determine_next_actions(
        *read_tables(spark, data_dir, "search_polls", "training_runs")
    )


def promote_best_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submit the best model of each completed search for promotion and return the logged outcomes."""
    runs = finished(*read_tables(spark, data_dir, "training_runs", "search_polls"))
    return Registry(spark, new_workspace_path(spark, "registry")).promote(runs)


def registry_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry after adding unregistered best models and evaluating pending approvals.

    ``package_id`` references ``model_packages``, so it is null for inserted entries in this result.
    """
    packages, runs, polls = read_tables(
        spark, data_dir, "model_packages", "training_runs", "search_polls"
    )
    model_registry = Registry(spark, new_workspace_path(spark, "registry"))
    model_registry.load(packages)
    package_id_expr = "if(change = 'inserted', NULL, package_id) AS package_id"
    return model_registry.merge(runs, polls).selectExpr(
        "model_group", "version", package_id_expr, "run_name", "approval", "change"
    )


def manual_approval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each package's approval status and its endpoint's serving model, before and after manual review."""
    packages, runs = read_tables(spark, data_dir, "model_packages", "training_runs")
    model_registry = Registry(spark, new_workspace_path(spark, "registry"))

    def get_serving_ids(alias: str) -> DataFrame:
        return prepare_for_skew_join(model_registry.serving()).selectExpr(
            "endpoint", f"package_id AS {alias}"
        )

    model_registry.load(packages.withColumn("approval", lit(PENDING)))
    model_registry.gate(runs)
    gate_results = model_registry.entries.read().selectExpr(
        "package_id", "endpoint", "approval AS gate_approval"
    )
    before_review = gate_results.join(
        get_serving_ids("old_serving_id"), "endpoint", "left"
    )
    model_registry.decide(packages.where(col("approval").isin(APPROVED, REJECTED)))
    after_review = (
        model_registry.entries.read()
        .join(get_serving_ids("serving_id"), "endpoint", "left")
        .drop("endpoint")
    )
    return before_review.join(after_review, "package_id").select(
        *gate_results.columns, "approval", "decided_by", "old_serving_id", "serving_id"
    )


def champion_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which packages would have been promoted if each also had to outperform the deployed model."""
    packages, runs = read_tables(spark, data_dir, "model_packages", "training_runs")
    return registry.replay_champion_challenger(
        packages, searches.extract_objectives(runs)
    )


def serving_model_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest approved model for each scoring request's endpoint as of the request time."""
    return registry.resolve_serving_models(
        *read_tables(spark, data_dir, "score_requests", "model_packages")
    )


def stream_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all status polls and return the promotion decision for each completed search."""
    runs, polls = read_tables(spark, data_dir, "training_runs", "search_polls")
    return PromotionJob(runs, new_workspace_path(spark, "promotion")).backfill(polls)
