"""DuckDB reference SQL for the push event queries."""

_WITH_PATHS = """
    WITH documents AS (
        SELECT DISTINCT event_id, received_at,
               CASE WHEN json_valid(coalesce(body, '{}')) THEN coalesce(body, '{}') END AS doc
        FROM push_events
    ), events AS (
        SELECT event_id, received_at, json_extract(doc, '$.commits[*]') AS commits,
               CASE WHEN doc IS NULL THEN 'bad_json'
                    WHEN json_type(doc) != 'OBJECT' THEN 'not_object'
                    WHEN json_type(doc, '$.commits') IS DISTINCT FROM 'ARRAY' THEN 'no_commits'
                    WHEN list_bool_or([
                        json_type(c, '$.modified') IS DISTINCT FROM 'ARRAY'
                        OR NOT list_has_all(['VARCHAR'], json_type(c, '$.modified[*]')) FOR c IN commits])
                    THEN 'bad_commit' END AS problem
        FROM documents
    ), paths AS (
        SELECT event_id, received_at, commit_no, generate_subscripts(modified, 1)::INT AS path_no,
               unnest(modified) AS path
        FROM (
            SELECT *, generate_subscripts(commits, 1)::INT AS commit_no,
                   json_extract_string(unnest(commits), '$.modified[*]') AS modified
            FROM events WHERE problem IS NULL
        )
    ), routed AS (
        SELECT *, split_part(path, '/', 1) AS folder, 'retail-' || folder AS target
        FROM paths WHERE contains(path, 'lambda') AND contains(path, '/')
    )
"""

EVENT_SIZES = f"""{_WITH_PATHS}
    SELECT event_id, problem, CASE WHEN problem IS NULL THEN len(commits)::INT END AS n_commits,
           CASE WHEN problem IS NULL
                THEN (SELECT count(*)::INT FROM paths p WHERE p.event_id = e.event_id) END AS n_paths
    FROM events e
"""

MODIFIED_PATHS = f"""{_WITH_PATHS}
    SELECT event_id, commit_no, path_no, path, contains(path, 'lambda') AS matches,
           CASE WHEN contains(path, '/') THEN split_part(path, '/', 1) END AS folder
    FROM paths
"""

DISTINCT_TARGETS = f"""{_WITH_PATHS}
    SELECT event_id, target,
           row_number() OVER (PARTITION BY event_id ORDER BY min([commit_no, path_no]))::INT AS target_no,
           count(*)::INT AS n_paths
    FROM routed GROUP BY event_id, target
"""

REPLIES = f"""{_WITH_PATHS}, gathered AS (
        SELECT event_id, coalesce(list(target ORDER BY commit_no, path_no) FILTER (target IS NOT NULL), []) AS targets,
               200 AS status_code,
               concat('Modified project in repo:', string_agg(folder, '; ' ORDER BY commit_no, path_no)) AS message
        FROM events LEFT JOIN routed USING (event_id) WHERE problem IS NULL GROUP BY event_id
    )
    SELECT event_id, problem IS NULL AS valid, targets, status_code, message, to_json(message)::VARCHAR AS reply
    FROM events LEFT JOIN gathered USING (event_id)
"""

PATH_TARGETS = f"{_WITH_PATHS} SELECT event_id, commit_no, path_no, received_at, target FROM routed"
