"""Model registry operators for registration, approval and resolving the serving model.

A registry has one row per ``model_group`` and ``version``, with ``package_id``, ``run_name`` and ``approval``.
``decided_by`` is ``gate`` or ``person``. The latest manual decision also records its time and what it ``replaced``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    current_timestamp,
    expr,
    format_string,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from demandflow.functions.metrics import (
    APPROVAL_THRESHOLD,
    APPROVED,
    OBJECTIVE,
    PENDING,
    approval,
    get_metric,
)
from demandflow.functions.naming import COMPLETED, ENDPOINT, MODEL_GROUP, MODEL_PATH
from demandflow.operators.groups import (
    latest,
    with_row_number,
    with_preceding_aggregate,
)
from demandflow.operators.searches import get_top_runs
from demandflow.placement import prepare_for_skew_join
from demandflow.session import checkpoint

BY_GATE, BY_PERSON = "gate", "person"

REGISTRY_SCHEMA = """
    model_group string, version bigint, package_id bigint, run_name string, approval string, endpoint string,
    registered_at timestamp, decided_by string, decided_at timestamp, replaced string
"""
OUTCOME_SCHEMA = """
    search_id bigint, run_name string, model_group string, model_path string, objective double, approval string,
    endpoint string, stage string, status string, message string
"""

_REGISTRATION_ORDER = ["registered_at", "package_id"]


def get_completed_searches(polls: DataFrame) -> DataFrame:
    """Return the distinct searches that any poll reported as completed. Supports streaming input."""
    return polls.where(col("status") == COMPLETED).select("search_id").distinct()


def select_candidates(runs: DataFrame) -> DataFrame:
    """Select the best run of each search as a deployment candidate."""
    return to_candidates(get_top_runs(runs, 1))


def to_candidates(runs: DataFrame) -> DataFrame:
    """Convert runs to candidates with their ``objective``, model group, model path and endpoint."""
    model_path = (
        col("model_path")
        if "model_path" in runs.columns
        else format_string(MODEL_PATH, "run_name")
    )
    return runs.select(
        "search_id",
        "run_name",
        format_string(MODEL_GROUP, "owner").alias("model_group"),
        model_path.alias("model_path"),
        get_metric(OBJECTIVE).alias("objective"),
        format_string(ENDPOINT, "owner").alias("endpoint"),
    )


def assign_versions(packages: DataFrame) -> DataFrame:
    """Build a registry from existing packages, versioned in registration order within each model group."""
    versioned = with_row_number(
        packages, "version", ["model_group"], _REGISTRATION_ORDER
    )
    return _to_registry_entries(versioned)


def build_new_entries(registry: DataFrame, candidates: DataFrame) -> DataFrame:
    """Build pending entries for unregistered candidates, assigning the next versions and package ids."""
    unregistered = checkpoint(
        candidates.join(registry.select("run_name").distinct(), "run_name", "left_anti")
    )
    last_versions = registry.groupBy("model_group").agg(
        F.max("version").alias("last_version")
    )
    last_id = registry.agg(F.max("package_id")).first()[0] or 0
    order_by = ["search_id", "run_name"]
    numbered = with_row_number(unregistered, "position", ["model_group"], order_by)
    return _to_registry_entries(
        with_row_number(numbered, "package_id", [], order_by, start=last_id + 1)
        .join(prepare_for_skew_join(last_versions), "model_group", "left")
        .withColumn("version", zeroifnull("last_version") + col("position"))
        .withColumns({"approval": lit(PENDING), "registered_at": current_timestamp()})
    )


def _to_registry_entries(packages: DataFrame) -> DataFrame:
    """Project packages onto the registry schema, treating existing approvals and rejections as manual."""
    return packages.selectExpr(
        *(
            "model_group",
            "version",
            "package_id",
            "run_name",
            "approval",
            "endpoint",
            "registered_at",
        ),
        f"if(approval = '{PENDING}', NULL, '{BY_PERSON}') AS decided_by",
        "timestamp(NULL) AS decided_at",
        "string(NULL) AS replaced",
    )


def apply_approval_gate(
    registry: DataFrame, objectives: DataFrame, threshold: float = APPROVAL_THRESHOLD
) -> DataFrame:
    """Approve or reject pending entries based on their run's ``objective``; ``decided`` flags updated rows.

    Entries that are already approved or rejected, for example manually, are left unchanged.
    """
    should_update = (col("approval") == PENDING) & isnotnull("objective")
    new_approval = when(should_update, approval(col("objective"), threshold)).otherwise(
        col("approval")
    )
    decided_by = when(should_update, BY_GATE).otherwise(col("decided_by"))
    return (
        registry.join(objectives.select("run_name", "objective"), "run_name", "left")
        .withColumns(
            {
                "approval": new_approval,
                "decided": should_update,
                "decided_by": decided_by,
            }
        )
        .select(*registry.columns, "decided")
    )


def apply_manual_decisions(registry: DataFrame, decisions: DataFrame) -> DataFrame:
    """Apply manual ``approval`` decisions that are not already recorded; ``decided`` flags updated rows."""
    should_update = expr(
        f"decision IS NOT NULL AND NOT (decision = approval AND decided_by <=> '{BY_PERSON}')"
    )
    updates = {
        "approval": col("decision"),
        "decided_by": lit(BY_PERSON),
        "decided_at": current_timestamp(),
        "replaced": col("approval"),
    }
    return (
        registry.join(
            decisions.selectExpr("package_id", "approval AS decision"),
            "package_id",
            "left",
        )
        .withColumn("decided", should_update)
        .withColumns(
            {
                name: when(col("decided"), value).otherwise(col(name))
                for name, value in updates.items()
            }
        )
        .select(*registry.columns, "decided")
    )


def get_serving_packages(registry: DataFrame) -> DataFrame:
    """Return the most recently registered approved package for each endpoint."""
    approved = registry.where((col("approval") == APPROVED) & isnotnull("endpoint"))
    return latest(approved, ["endpoint"], _REGISTRATION_ORDER).select(
        "endpoint", "package_id", "run_name"
    )


def deployment_status() -> Column:
    """Derive a model's deployment status from its ``approval``."""
    return when(col("approval") == APPROVED, "Creating").otherwise("Not deployed")


def build_deployment_outcomes(candidates: DataFrame, registry: DataFrame) -> DataFrame:
    """Build a deployment record for each candidate from its latest registry entry."""
    approvals = registry.groupBy("run_name").agg(
        max_by("approval", "version").alias("approval")
    )
    status_message = (
        when(col("approval") == APPROVED, format_string("goes live at %s", "endpoint"))
        .when(
            col("approval") == PENDING, "has no objective and awaits a manual decision"
        )
        .otherwise("is held back: its error is too high")
    )
    return candidates.join(approvals, "run_name").select(
        "search_id",
        "run_name",
        "model_group",
        "model_path",
        "objective",
        "approval",
        "endpoint",
        lit("Deployment").alias("stage"),
        deployment_status().alias("status"),
        concat_ws(" ", "run_name", status_message).alias("message"),
    )


def replay_champion_challenger(
    packages: DataFrame, objectives: DataFrame, threshold: float = APPROVAL_THRESHOLD
) -> DataFrame:
    """Replay each model group with a gate that also requires beating the champion (the last promoted model).

    The champion is the best preceding package that passed the threshold, with ties going to the earliest.
    The replay is therefore a running minimum and needs no loop.
    """
    entries = packages.select("model_group", "run_name", *_REGISTRATION_ORDER).join(
        objectives.select("run_name", "objective"), "run_name", "left"
    )
    passing = when(
        col("objective") < threshold, struct("objective", *_REGISTRATION_ORDER)
    )
    promotion_threshold = coalesce("champion.objective", lit(threshold))
    return with_preceding_aggregate(
        entries, "champion", "min", passing, ["model_group"], _REGISTRATION_ORDER
    ).select(
        "package_id",
        "model_group",
        "objective",
        col("champion.package_id").alias("champion_id"),
        col("champion.objective").alias("champion_objective"),
        coalesce(col("objective") < promotion_threshold, lit(False)).alias("promoted"),
    )


def resolve_serving_models(requests: DataFrame, packages: DataFrame) -> DataFrame:
    """Match each request to the latest approved package for its endpoint as of the time it was received.

    This as-of join unions requests and packages into one timeline per endpoint. A regular join on the
    endpoint would pair every request with all earlier packages.
    """
    releases = packages.where(
        f"approval = '{APPROVED}' AND endpoint IS NOT NULL"
    ).selectExpr(
        "endpoint",
        "registered_at AS moment",
        "struct(registered_at, package_id, run_name) AS package",
    )
    unique_requests = requests.selectExpr(
        "request_id", "endpoint", "received_at AS moment"
    ).dropDuplicates(["request_id"])
    timeline = unique_requests.unionByName(releases, allowMissingColumns=True)
    # Releases have a null request id, so they sort before requests with the same timestamp.
    resolved = with_preceding_aggregate(
        timeline,
        "serving",
        "max",
        col("package"),
        ["endpoint"],
        ["moment", "request_id"],
    )
    return resolved.where("package IS NULL").selectExpr(
        "request_id",
        "endpoint",
        "serving.package_id",
        "serving.run_name",
        "(unix_micros(moment) - unix_micros(serving.registered_at)) DIV 1000000 AS model_age_seconds",
    )
