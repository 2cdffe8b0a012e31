"""DuckDB reference SQL for the channel queries."""

_ALL_NUMERIC = (
    "list_bool_and([regexp_full_match(f, '(-?[0-9]+([.][0-9]+)?)?') FOR f IN fields])"
)
_NUMBERS = "[try_cast(f AS DOUBLE) FOR f IN fields]"

PARSED_LINES = f"""
    SELECT line_id, channel, problem, CASE WHEN problem IS NULL THEN numbers[1] END AS label,
           CASE WHEN problem IS NULL THEN numbers[2:] END AS features
    FROM (
        SELECT *, {_NUMBERS} AS numbers,
               CASE WHEN coalesce(line, '') = '' THEN 'empty' WHEN len(fields) != 18 THEN 'field_count'
                    WHEN NOT {_ALL_NUMERIC} THEN 'not_numeric' WHEN fields[1] = '' THEN 'no_label' END AS problem
        FROM (SELECT *, string_split(line, ',') AS fields FROM channel_lines)
    )
"""

REQUEST_LINES = rf"""
    SELECT request_id, line_no, endpoint, len(fields) = 17 AND {_ALL_NUMERIC} AS accepted, {_NUMBERS} AS features
    FROM (
        SELECT *, generate_subscripts(lines, 1)::INT AS line_no, string_split(unnest(lines), ',') AS fields
        FROM (SELECT DISTINCT *, regexp_split_to_array(body, '\r?\n') AS lines FROM score_requests)
        WHERE content_type = 'text/csv'
    )
    WHERE fields != ['']
"""

SINGLE_FILES = """
    SELECT CASE channel WHEN 'train' THEN 'train-data' ELSE 'val-data' END AS folder, 1 AS n_files,
           count(*) AS n_lines, count(DISTINCT line) AS n_distinct_lines, sum(strlen(line) + 1)::BIGINT AS n_bytes
    FROM channel_lines
    WHERE channel IN ('train', 'validation') AND line != '' AND NOT contains(line, chr(10))
      AND NOT contains(line, chr(13))
    GROUP BY channel
"""

VALIDATION_OVERLAP = """
    SELECT file_name, count(*) AS n_lines, count(*) FILTER (seen) AS n_in_train,
           count(DISTINCT line) FILTER (seen) AS n_distinct_in_train, count(*) FILTER (seen) / count(*) AS overlap
    FROM (SELECT *, line IN (SELECT line FROM channel_lines WHERE channel = 'train') AS seen FROM channel_lines)
    WHERE channel = 'validation' AND line != ''
    GROUP BY file_name
"""

FEATURE_SKEW = f"""
    WITH positions AS (SELECT range::INT AS feature FROM range(1, 18)), trained AS (
        SELECT generate_subscripts(features, 1) AS feature, unnest(features) AS value
        FROM ({PARSED_LINES}) WHERE channel = 'train'
    ), served AS (
        SELECT request_id, generate_subscripts(features, 1) AS feature, unnest(features) AS value
        FROM ({REQUEST_LINES}) WHERE accepted
    ), ranges AS (
        SELECT feature, count(value) AS n_train, avg(value) AS train_mean, min(value) AS train_min,
               max(value) AS train_max
        FROM positions LEFT JOIN trained USING (feature) GROUP BY feature
    )
    SELECT ranges.*, count(value) AS n_served, count(request_id) - count(value) AS n_served_missing,
           avg(value) AS served_mean, count(*) FILTER (value < train_min OR value > train_max) AS n_outside
    FROM ranges LEFT JOIN served USING (feature) GROUP BY ALL
"""
