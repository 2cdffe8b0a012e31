"""DuckDB reference SQL for the forecast error queries."""

from demandflow.queries.features_sql import LAGGED_SALES

WITH_ERRORS = """
    WITH errors AS (
        SELECT *, CASE WHEN isfinite(prediction) THEN abs(value - prediction) END AS error FROM predictions
    ), held_out AS (
        SELECT * FROM errors WHERE channel = 'validation' AND error IS NOT NULL
    )
"""

CHANNEL_ERRORS = f"""{WITH_ERRORS}
    SELECT run_name, channel, count(*) AS n_rows, count(error) AS n_usable, avg(error) AS mae FROM errors GROUP BY ALL
"""

GATE_DECISIONS = f"""{WITH_ERRORS}
    SELECT *, CASE round(validation_mae, 9) < 0.9 WHEN true THEN 'Approved' WHEN false THEN 'Rejected'
                   ELSE 'PendingManualApproval' END AS approval,
           (round(validation_mae, 9) < 0.9) != (round(train_mae, 9) < 0.9) AS train_disagrees
    FROM (
        SELECT run_name, avg(error) FILTER (channel = 'validation') AS validation_mae,
               avg(error) FILTER (channel = 'train') AS train_mae
        FROM errors GROUP BY run_name
    )
"""

WORST_SERIES = f"""{WITH_ERRORS}
    SELECT run_name, row_number() OVER (PARTITION BY run_name ORDER BY total_error DESC, id)::INT AS place,
           id, n_rows, total_error,
           total_error / nullif(sum(total_error) OVER (PARTITION BY run_name), 0) AS error_share
    FROM (
        SELECT run_name, id, count(*) AS n_rows, round(sum(error), 6) AS total_error
        FROM held_out WHERE id IS NOT NULL GROUP BY ALL
    )
    QUALIFY place <= 10
"""

HIERARCHY_ERRORS = f"""{WITH_ERRORS}
    SELECT run_name, level, segment, count(*) AS n_rows, sum(value)::BIGINT AS units,
           sum(prediction) AS predicted_units, avg(error) AS mae
    FROM (
        SELECT held_out.*, unnest(['total', 'state_id', 'store_id', 'cat_id', 'dept_id']) AS level,
               unnest(['all', state_id, store_id, cat_id, dept_id]) AS segment
        FROM held_out LEFT JOIN sales_wide USING (id)
    )
    GROUP BY ALL
"""

PAIRWISE_COMPARISON = f"""{WITH_ERRORS}, cells AS (
        SELECT search_id, run_name, id, date, max(error) AS error
        FROM held_out JOIN training_runs USING (run_name) GROUP BY ALL
    )
    SELECT search_id, a.run_name AS run_a, b.run_name AS run_b, count(*) AS n_shared,
           avg(a.error) AS mae_a, avg(b.error) AS mae_b,
           count(*) FILTER (a.error < b.error) AS wins_a, count(*) FILTER (a.error > b.error) AS wins_b
    FROM cells a JOIN cells b USING (search_id, id, date) WHERE a.run_name < b.run_name
    GROUP BY ALL
"""

NAIVE_ERRORS = f"""
    SELECT store_id, model, count(*) AS n_rows, sum(error) / count(*) AS mae,
           row_number() OVER (PARTITION BY store_id ORDER BY sum(error), model)::INT AS place,
           10 * sum(error) < 9 * count(*) AS passes
    FROM (
        SELECT store_id, unnest(['lag_1', 'lag_3', 'lag_5', 'zero']) AS model,
               abs(value - unnest([lag_1, lag_3, lag_5, 0])) AS error
        FROM ({LAGGED_SALES}) JOIN sales_wide USING (id) WHERE value + lag_1 + lag_3 + lag_5 IS NOT NULL
    )
    GROUP BY store_id, model
"""

WEEKLY_ERRORS = f"""{WITH_ERRORS}
    SELECT run_name, date - ((dayofweek(date) + 1) % 7)::INT AS week_start, count(*) AS n_rows, avg(error) AS mae,
           round(avg(error), 9) >= 0.9 AS breach
    FROM held_out WHERE date IS NOT NULL GROUP BY ALL
"""
