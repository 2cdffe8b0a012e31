"""DuckDB reference SQL for the hyperparameter search and model registry queries."""


def _metric_sql(name: str) -> str:
    return f"nullif(([m.value FOR m IN metrics IF m.metricname = '{name}'])[1], 'NaN'::DOUBLE)"


_APPROVAL = "CASE objective < 0.9 WHEN true THEN 'Approved' WHEN false THEN 'Rejected' ELSE 'PendingManualApproval' END"
_STATUS = "CASE WHEN objective < 0.9 THEN 'Creating' ELSE 'Not deployed' END"

_WITH_RUNS = f"""
    WITH runs AS (
        SELECT *, {_metric_sql("validation:mae")} AS mae, {_metric_sql("ObjectiveMetric")} AS objective FROM training_runs
    ), ranked AS (
        SELECT *, row_number() OVER (PARTITION BY search_id ORDER BY mae, run_name) AS place
        FROM runs WHERE status = 'Completed' AND mae IS NOT NULL
    ), ready AS (
        SELECT DISTINCT search_id FROM search_polls WHERE status = 'Completed'
    ), offered AS (
        SELECT * FROM ranked JOIN ready USING (search_id) WHERE place = 1
    ), settings AS (
        SELECT *, unnest(['eta', 'alpha', 'min_child_weight', 'max_depth']) AS parameter,
               nullif(unnest([eta, alpha, min_child_weight, max_depth]), 'NaN'::DOUBLE) AS setting,
               unnest([0, 0, 1, 10]) AS low, unnest([1, 2, 10, 20]) AS high
        FROM runs
    )
"""

OBJECTIVES = f"""{_WITH_RUNS}
    SELECT run_name, objective,
           coalesce(len([m FOR m IN metrics IF m.metricname = 'ObjectiveMetric']), 0)::INT AS n_matches,
           CASE WHEN coalesce(len(metrics), 0) = 0 THEN 'no_metrics' WHEN n_matches = 0 THEN 'no_objective'
                WHEN objective IS NULL THEN 'no_value' END AS problem
    FROM runs
"""

BEST_TRIALS = f"""{_WITH_RUNS}
    SELECT s.*, b.run_name, b.mae AS validation_mae, b.eta, b.alpha, b.min_child_weight, b.max_depth,
           r.mae AS runner_up_mae
    FROM (
        SELECT search_id, count(*) AS n_trials, count(mae) FILTER (status = 'Completed') AS n_eligible
        FROM runs GROUP BY search_id
    ) s
    LEFT JOIN ranked b ON b.search_id = s.search_id AND b.place = 1
    LEFT JOIN ranked r ON r.search_id = s.search_id AND r.place = 2
"""

HYPERPARAMETER_EFFECTS = f"""{_WITH_RUNS}
    SELECT parameter, least(floor(4 * (setting - low) / (high - low)) + 1, 4)::INT AS quarter, count(*) AS n_trials,
           avg(mae) AS mean_mae, median(mae) AS median_mae, min(mae) AS best_mae,
           count(*) FILTER (mae < 0.9) AS n_passing
    FROM settings WHERE status = 'Completed' AND mae IS NOT NULL AND setting BETWEEN low AND high
    GROUP BY ALL
"""

LAUNCH_RECORDS = """
    WITH names AS (
        SELECT search_id,
               owner || '-hptuning-' || strftime(make_timestamp(epoch_us(started_at)), '%Y%m%d%H%M%S') AS name
        FROM training_runs QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY started_at, run_name) = 1
    )
    SELECT run_name, search_id, name AS search_name, 'Training' AS stage, 'InProgress' AS launch_status,
           'models/' || run_name || '/output/model.tar.gz' AS model_path,
           count(DISTINCT search_id) OVER (PARTITION BY name) > 1 AS name_clash
    FROM training_runs JOIN names USING (search_id)
"""

LIMIT_VIOLATIONS = f"""{_WITH_RUNS}
    SELECT run_name, parameter AS rule, search_id, setting AS observed
    FROM settings WHERE setting IS NULL OR setting NOT BETWEEN low AND high
    UNION ALL
    SELECT run_name, 'runtime', search_id, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS observed
    FROM runs WHERE observed > 86400
    UNION ALL
    SELECT run_name, 'budget', search_id, row_number() OVER (PARTITION BY search_id ORDER BY started_at, run_name) AS n
    FROM runs QUALIFY n > 5
"""

NEXT_ACTIONS = """
    WITH answers AS (
        SELECT * FROM search_polls WHERE status IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY polled_at DESC, poll_id DESC) = 1
    )
    SELECT search_id, (SELECT count(DISTINCT poll_id) FROM search_polls p WHERE p.search_id = s.search_id) AS n_polls,
           status, polled_at,
           CASE WHEN status = 'Completed' THEN 'deploy' WHEN status != 'InProgress' THEN 'halt'
                ELSE 'wait' END AS action,
           (SELECT count(*) FROM training_runs r WHERE r.search_id = s.search_id) AS n_trials,
           (SELECT count(*) FROM training_runs r
            WHERE r.search_id = s.search_id AND r.status = 'Completed') AS n_completed
    FROM (SELECT search_id FROM search_polls UNION SELECT search_id FROM training_runs) s
    LEFT JOIN answers USING (search_id)
"""

PROMOTION_OUTCOMES = f"""{_WITH_RUNS}
    SELECT search_id, run_name, owner || '-model-package' AS model_group,
           'models/' || run_name || '/output/model.tar.gz' AS model_path, objective, {_APPROVAL} AS approval,
           owner || '-deployed' AS endpoint, 'Deployment' AS stage, {_STATUS} AS status,
           run_name || CASE approval WHEN 'Approved' THEN ' goes live at ' || endpoint
                                     WHEN 'Rejected' THEN ' is held back: its error is too high'
                                     ELSE ' has no objective and awaits a manual decision' END AS message
    FROM offered
"""

MERGED_REGISTRY = f"""{_WITH_RUNS}, entries AS (
        SELECT * FROM model_packages UNION ALL BY NAME
        SELECT owner || '-model-package' AS model_group, run_name, search_id, 'PendingManualApproval' AS approval
        FROM offered ANTI JOIN model_packages USING (run_name)
    )
    SELECT model_group,
           row_number() OVER (PARTITION BY model_group
                              ORDER BY registered_at NULLS LAST, package_id, e.search_id) AS version,
           package_id, run_name,
           CASE e.approval WHEN 'PendingManualApproval' THEN {_APPROVAL} ELSE e.approval END AS approval,
           CASE WHEN package_id IS NULL THEN 'inserted'
                WHEN e.approval = 'PendingManualApproval' AND objective IS NOT NULL THEN 'decided'
                ELSE 'kept' END AS change
    FROM entries e LEFT JOIN runs USING (run_name)
"""

CHAMPION_CHALLENGER = f"""{_WITH_RUNS}, judged AS (
        SELECT package_id, model_group, objective, row_number() OVER line AS turn,
               coalesce(objective < least(0.9, min(objective) OVER earlier), false) AS promoted
        FROM model_packages LEFT JOIN runs USING (run_name)
        WINDOW line AS (PARTITION BY model_group ORDER BY registered_at, package_id),
               earlier AS (line ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    )
    SELECT p.package_id, p.model_group, p.objective, c.package_id AS champion_id, c.objective AS champion_objective,
           p.promoted
    FROM judged p ASOF LEFT JOIN (SELECT * FROM judged WHERE promoted) c
      ON p.model_group = c.model_group AND p.turn > c.turn
"""

SERVING_MODELS = """
    SELECT request_id, r.endpoint, package_id, run_name,
           (epoch_us(received_at) - epoch_us(registered_at)) // 1000000 AS model_age_seconds
    FROM score_requests r
    LEFT JOIN model_packages p ON p.endpoint = r.endpoint AND approval = 'Approved' AND registered_at <= received_at
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY registered_at DESC, package_id DESC) = 1
"""

SEARCH_DECISIONS = f"""{_WITH_RUNS}
    SELECT search_id, run_name, objective, CASE WHEN run_name IS NOT NULL THEN {_APPROVAL} END AS approval,
           {_STATUS} AS status
    FROM ready LEFT JOIN offered USING (search_id)
"""

MANUAL_DECISIONS = f"""{_WITH_RUNS}, gated AS (
        SELECT package_id, endpoint, registered_at, {_APPROVAL} AS gate_approval,
               if(approval IN ('Approved', 'Rejected'), approval, NULL) AS decision
        FROM model_packages LEFT JOIN runs USING (run_name)
    )
    SELECT package_id, endpoint, gate_approval, coalesce(decision, gate_approval) AS approval,
           CASE WHEN decision IS NOT NULL THEN 'person'
                WHEN gate_approval != 'PendingManualApproval' THEN 'gate' END AS decided_by,
           arg_max(package_id, (registered_at, package_id))
               FILTER (WHERE gate_approval = 'Approved' AND endpoint IS NOT NULL) OVER shared AS old_serving_id,
           arg_max(package_id, (registered_at, package_id))
               FILTER (WHERE approval = 'Approved' AND endpoint IS NOT NULL) OVER shared AS serving_id
    FROM gated WINDOW shared AS (PARTITION BY endpoint)
"""
