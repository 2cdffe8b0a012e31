"""Operators for hyperparameter search logs: ``runs`` has one row per trial, ``polls`` one per status check."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    col,
    count,
    count_if,
    expr,
    format_string,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from demandflow.boosting.settings import MAX_TRIAL_SECONDS, MAX_TRIALS, SEARCH_RANGES
from demandflow.functions.days import seconds_between, utc_stamp
from demandflow.functions.metrics import (
    APPROVAL_THRESHOLD,
    OBJECTIVE,
    VALIDATION_MAE,
    get_metric,
    get_metric_entries,
    nan_to_null,
)
from demandflow.functions.naming import COMPLETED, IN_PROGRESS, MODEL_PATH, SEARCH_NAME
from demandflow.operators.groups import top, with_row_number, with_preceding_aggregate
from demandflow.placement import prepare_for_skew_join
from demandflow.session import checkpoint


def extract_objectives(runs: DataFrame) -> DataFrame:
    """Return each run's ``objective``, its number of matching metric entries, and a ``problem`` if it is missing."""
    return runs.select(
        "run_name",
        get_metric(OBJECTIVE).alias("objective"),
        zeroifnull(array_size(get_metric_entries(OBJECTIVE))).alias("n_matches"),
        zeroifnull(array_size("metrics")).alias("n_metrics"),
    ).selectExpr(
        "* EXCEPT (n_metrics)",
        """CASE WHEN n_metrics = 0 THEN 'no_metrics'
                WHEN n_matches = 0 THEN 'no_objective'
                WHEN objective IS NULL THEN 'no_value' END AS problem""",
    )


def filter_eligible_runs(runs: DataFrame) -> DataFrame:
    """Return the completed runs that have a ``validation_mae``."""
    completed = runs.where(col("status") == COMPLETED)
    return completed.withColumn("validation_mae", get_metric(VALIDATION_MAE)).where(
        "validation_mae IS NOT NULL"
    )


def get_top_runs(runs: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` eligible runs with the lowest validation MAE per search, breaking ties by run name."""
    return top(
        filter_eligible_runs(runs), ["search_id"], ["validation_mae", "run_name"], k
    )


def get_best_trials(runs: DataFrame) -> DataFrame:
    """Return every search with its best trial so far, that trial's hyperparameters, and the runner-up's MAE."""
    is_eligible = (col("status") == COMPLETED) & get_metric(VALIDATION_MAE).isNotNull()
    counts = runs.groupBy("search_id").agg(
        count("*").alias("n_trials"), count_if(is_eligible).alias("n_eligible")
    )
    best_trials = (
        get_top_runs(runs, 2)
        .groupBy("search_id")
        .agg(
            min_by(struct("run_name", "validation_mae", *SEARCH_RANGES), "place").alias(
                "best"
            ),
            expr("max(validation_mae) FILTER (WHERE place = 2) AS runner_up_mae"),
        )
    )
    return counts.join(best_trials, "search_id", "left").select(
        *counts.columns, "best.*", "runner_up_mae"
    )


def compute_hyperparameter_effects(
    runs: DataFrame, threshold: float = APPROVAL_THRESHOLD
) -> DataFrame:
    """Compute validation MAE statistics for each ``quarter`` (equal-width bin) of each search range.

    The exact median is computed from cumulative counts over the sorted errors, because ``median`` would
    hold all of a bin's errors in one task's memory.
    """
    bin_exprs = []
    for name, (low, high) in SEARCH_RANGES.items():
        bin_number_sql = " + ".join(
            f"int({name} >= {low + (high - low) * edge / 4}D)" for edge in range(4)
        )
        bin_exprs.append(
            f"if({name} BETWEEN {low} AND {high}, {bin_number_sql}, NULL) AS {name}"
        )
    group_columns = ["parameter", "quarter"]
    mae_counts = checkpoint(
        filter_eligible_runs(runs)
        .selectExpr("validation_mae AS mae", *bin_exprs)
        .unpivot("mae", list(SEARCH_RANGES), *group_columns)
        .where("quarter IS NOT NULL")
        .groupBy(*group_columns, "mae")
        .agg(count("*").alias("n"))
    )
    # Safe to broadcast: at most four rows per hyperparameter.
    bin_sizes = broadcast(
        mae_counts.groupBy(*group_columns).agg(F.sum("n").alias("size"))
    )
    return (
        with_preceding_aggregate(
            mae_counts, "below", "sum", col("n"), group_columns, ["mae"]
        )
        .fillna(0, ["below"])
        .join(bin_sizes, group_columns)
        .groupBy(*group_columns)
        .agg(
            expr("sum(n) AS n_trials"),
            expr("sum(mae * n) / sum(n) AS mean_mae"),
            expr(
                "avg(mae) FILTER (WHERE size / 2 BETWEEN below AND below + n) AS median_mae"
            ),
            expr("min(mae) AS best_mae"),
            F.sum(when(col("mae") < threshold, col("n")).otherwise(0)).alias(
                "n_passing"
            ),
        )
    )


def build_launch_records(runs: DataFrame) -> DataFrame:
    """Build a record per run with its search name, launch status, artifact path and a name collision flag.

    Search names use the first run's owner and start time at second precision, so two searches can collide.
    """
    search_names = (
        runs.groupBy("search_id")
        .agg(F.min(struct("started_at", "run_name", "owner")).alias("first"))
        .select(
            "search_id",
            format_string(
                SEARCH_NAME, "first.owner", utc_stamp("first.started_at")
            ).alias("search_name"),
        )
    )
    collision_flags = search_names.groupBy("search_name").agg(
        expr("count(*) > 1 AS name_clash")
    )
    launches = search_names.join(prepare_for_skew_join(collision_flags), "search_name")
    return runs.join(prepare_for_skew_join(launches), "search_id").select(
        "run_name",
        "search_id",
        "search_name",
        lit("Training").alias("stage"),
        lit(IN_PROGRESS).alias("launch_status"),
        format_string(MODEL_PATH, "run_name").alias("model_path"),
        "name_clash",
    )


def determine_next_actions(polls: DataFrame, runs: DataFrame) -> DataFrame:
    """Choose ``deploy``, ``wait`` or ``halt`` for each search based on its latest non-null poll status."""
    poll_summary = (
        polls.dropDuplicates(["poll_id"])
        .groupBy("search_id")
        .agg(
            expr("count(*) AS n_polls"),
            expr(
                "max(struct(polled_at, poll_id, status)) FILTER (WHERE status IS NOT NULL) AS answer"
            ),
        )
    )
    trial_counts = runs.groupBy("search_id").agg(
        expr("count(*) AS n_trials"),
        expr(f"count_if(status = '{COMPLETED}') AS n_completed"),
    )
    return poll_summary.join(trial_counts, "search_id", "full").selectExpr(
        "search_id",
        "coalesce(n_polls, 0) AS n_polls",
        "answer.status",
        "answer.polled_at",
        f"""CASE coalesce(answer.status, '{IN_PROGRESS}')
                WHEN '{COMPLETED}' THEN 'deploy' WHEN '{IN_PROGRESS}' THEN 'wait' ELSE 'halt' END AS action""",
        "coalesce(n_trials, 0) AS n_trials",
        "coalesce(n_completed, 0) AS n_completed",
    )


def find_limit_violations(
    runs: DataFrame, max_trials: int = MAX_TRIALS, max_seconds: int = MAX_TRIAL_SECONDS
) -> DataFrame:
    """Return one row per run and violated ``rule``, with the ``observed`` value."""
    runtime = seconds_between("started_at", "ended_at")
    rules = {
        "runtime": (runtime, runtime > max_seconds),
        "budget": (col("trial"), col("trial") > max_trials),
    }
    for name, (low, high) in SEARCH_RANGES.items():
        param_value = nan_to_null(name)
        rules[name] = (
            param_value,
            param_value.isNull() | ~param_value.between(low, high),
        )
    violation_columns = [
        when(is_violated, struct(observed.cast("double").alias("observed"))).alias(rule)
        for rule, (observed, is_violated) in rules.items()
    ]
    return (
        with_row_number(
            runs.drop("metrics"), "trial", ["search_id"], ["started_at", "run_name"]
        )
        .select("run_name", "search_id", *violation_columns)
        .unpivot(["run_name", "search_id"], list(rules), "rule", "finding")
        .where("finding IS NOT NULL")
        .select("run_name", "rule", "search_id", "finding.observed")
    )
