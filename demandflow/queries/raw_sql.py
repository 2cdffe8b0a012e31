"""DuckDB reference SQL for the raw file queries."""

from demandflow.schema import CALENDAR_TYPES

FIRST_RUN_FILTER = "modified_at < TIMESTAMPTZ '2024-06-15 00:00:00+00'"
TABLE_NAME = "lower(regexp_replace(split_part(path, '/', 1), '[^A-Za-z0-9]', '_', 'g'))"
_INTEGER_PATTERN = "'-?[0-9]{1,18}'"
_DECIMAL_PATTERN = "'-?[0-9]+([.][0-9]+)?'"
_FIELD_PATTERN = """',("(?:[^"]|"")*(?:"[^,]*|$)|[^,]*)'"""
_QUOTED_FIELD_PATTERN = """'(?s)^"((?:[^"]|"")*)"?(.*)$'"""


def current_files_sql(predicate: str = "true") -> str:
    return f"""
        SELECT * FROM raw_objects WHERE {predicate}
        QUALIFY version_id = max(version_id) OVER (PARTITION BY path) AND content IS NOT NULL
    """


def csv_lines_sql(files_sql: str) -> str:
    """Build SQL that selects each non-empty CSV line in ``files_sql`` with its parsed fields and file header."""
    return rf"""
        WITH texts AS (
            SELECT path, version_id, regexp_split_to_array(regexp_replace(content, '^\x{{FEFF}}', ''), '\r?\n') AS text
            FROM ({files_sql}) WHERE ends_with(path, '.csv') AND NOT starts_with(path, 'logs/')
        ), split AS (
            SELECT *, [
                CASE WHEN starts_with(f, '"')
                     THEN replace(regexp_extract(f, {_QUOTED_FIELD_PATTERN}, 1), '""', '"') || regexp_extract(f, {_QUOTED_FIELD_PATTERN}, 2)
                     ELSE f END
                FOR f IN regexp_extract_all(',' || line, {_FIELD_PATTERN}, 1)] AS fields
            FROM (SELECT path, version_id, unnest(text) AS line, generate_subscripts(text, 1)::INT AS line_no
                  FROM texts)
            WHERE line != ''
        ), headers AS (
            SELECT version_id, min(line_no) AS header_no, arg_min([lower(f) FOR f IN fields], line_no) AS header
            FROM split GROUP BY version_id
        )
        SELECT *, line_no > header_no AND len(fields) = len(header) AS is_data
        FROM split JOIN headers USING (version_id)
    """


def _text_field_sql(name: str) -> str:
    return f"nullif(fields[list_position(header, '{name}')], '')"


def _parse_number_sql(expr: str, pattern: str, data_type: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, {pattern}) THEN try_cast({expr} AS {data_type}) END"


def _price_lines_sql(files_sql: str) -> str:
    return f"""
        SELECT *, {_text_field_sql("store_id")} AS store_id, {_text_field_sql("item_id")} AS item_id, {_text_field_sql("promo_note")} AS promo_note,
               {_parse_number_sql(_text_field_sql("wm_yr_wk"), _INTEGER_PATTERN, "BIGINT")} AS wm_yr_wk,
               {_parse_number_sql(_text_field_sql("sell_price"), _DECIMAL_PATTERN, "DOUBLE")} AS sell_price
        FROM ({csv_lines_sql(files_sql)}) WHERE is_data AND starts_with(path, 'sell_prices/')
    """


def explode_fields_sql(lines_sql: str) -> str:
    return f"""
        SELECT * FROM (
            SELECT * EXCLUDE (header, fields, line), unnest(header) AS name, unnest(fields) AS field,
                   generate_subscripts(header, 1) AS place
            FROM ({lines_sql}) WHERE len(fields) = len(header))
        QUALIFY place = min(place) OVER (PARTITION BY version_id, name)
    """


def infer_columns_sql(files_sql: str) -> str:
    is_valid_date = "regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(value AS DATE) >= '0001-01-01'"
    return f"""
        SELECT {TABLE_NAME} AS table_name, name AS column_name,
               CASE WHEN count(value) = 0 THEN 'string'
                    WHEN bool_and(regexp_full_match(value, {_INTEGER_PATTERN})) THEN 'bigint'
                    WHEN bool_and(regexp_full_match(value, {_DECIMAL_PATTERN})) THEN 'double'
                    WHEN count(value) = count(*) FILTER ({is_valid_date}) THEN 'date'
                    ELSE 'string' END AS data_type,
               count(DISTINCT path) AS n_files, count(value) AS n_values
        FROM (SELECT *, CASE WHEN is_data THEN nullif(field, '') END AS value FROM ({explode_fields_sql(csv_lines_sql(files_sql))}))
        GROUP BY 1, 2
    """


FILE_LISTING = f"""
    SELECT path, version_id, strlen(content) AS n_bytes,
           CASE WHEN starts_with(path, 'logs/') THEN 'logs/**'
                WHEN ends_with(path, '.ipynb') AND NOT contains(path, '/') THEN '*.ipynb' END AS excluded_by
    FROM ({current_files_sql()})
"""

CATALOG_COLUMNS = infer_columns_sql(current_files_sql())

CATALOG_CHANGES = f"""
    WITH earlier AS ({infer_columns_sql(current_files_sql(FIRST_RUN_FILTER))}), later AS ({CATALOG_COLUMNS}), compared AS (
        SELECT table_name, column_name, e.data_type AS old_type, l.data_type AS new_type,
               table_name NOT IN (SELECT table_name FROM later) AS vanished
        FROM earlier e FULL JOIN later l USING (table_name, column_name)
    )
    SELECT table_name, column_name, old_type, CASE WHEN vanished THEN old_type ELSE new_type END AS data_type,
           CASE WHEN vanished THEN 'table_vanished' WHEN old_type IS NULL THEN 'added'
                WHEN new_type IS NULL THEN 'dropped' WHEN old_type = new_type THEN 'unchanged'
                ELSE 'retyped' END AS change
    FROM compared
"""

DELIVERED_CALENDAR = f"""
    SELECT {", ".join(f"try_cast({_text_field_sql(name)} AS {dtype}) AS {name}" for name, dtype in CALENDAR_TYPES.items())}
    FROM ({csv_lines_sql(current_files_sql())}) WHERE is_data AND lower(split_part(path, '/', 1)) = 'calendar'
"""

PRICE_LINES = f"""
    SELECT path, line_no, store_id, item_id, wm_yr_wk, sell_price, promo_note,
           list_sort([name FOR name IN list_distinct(header)
                      IF name NOT IN ('store_id', 'item_id', 'wm_yr_wk', 'sell_price', 'promo_note')]) AS other_columns
    FROM ({_price_lines_sql(current_files_sql())})
"""

_SALES_LINES = f"""
    SELECT *, {_text_field_sql("id")} AS id, {_text_field_sql("item_id")} AS item_id, {_text_field_sql("store_id")} AS store_id
    FROM ({csv_lines_sql(current_files_sql())}) WHERE is_data AND starts_with(path, 'sales_wide/')
"""

REPORTED_SALES = f"""
    SELECT id, name AS variable, item_id, store_id, {_parse_number_sql("field", _INTEGER_PATTERN, "BIGINT")} AS value, version_id,
           count(*) OVER (PARTITION BY id, name) AS n_reports
    FROM ({explode_fields_sql(_SALES_LINES)}) WHERE id IS NOT NULL AND regexp_full_match(name, 'd_[1-9][0-9]{{0,3}}')
    QUALIFY row_number() OVER (PARTITION BY id, name ORDER BY version_id DESC, line_no DESC) = 1
"""

MALFORMED_LINES = f"""
    SELECT path, line_no, version_id, len(header)::INT AS expected_fields, len(fields)::INT AS found_fields, line
    FROM ({csv_lines_sql(current_files_sql())}) WHERE len(fields) != len(header)
"""

LANDED_PRICES = f"""
    SELECT CASE WHEN version_id IN (SELECT version_id FROM ({current_files_sql(FIRST_RUN_FILTER)})) THEN 1 ELSE 2 END AS run_no,
           path, version_id, line_no, store_id, item_id, wm_yr_wk, sell_price
    FROM ({_price_lines_sql(f"({current_files_sql(FIRST_RUN_FILTER)}) UNION ({current_files_sql()})")})
"""

MERGED_PRICES = f"""
    WITH stored AS (
        SELECT store_id, item_id, wm_yr_wk, min(sell_price) AS old_price
        FROM sell_prices WHERE store_id || item_id || wm_yr_wk IS NOT NULL AND NOT isnan(sell_price) GROUP BY ALL
    ), delivered AS (
        SELECT * FROM ({_price_lines_sql(current_files_sql())}) WHERE store_id || item_id || wm_yr_wk || sell_price IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY store_id, item_id, wm_yr_wk ORDER BY version_id DESC, line_no DESC) = 1
    )
    SELECT store_id, item_id, wm_yr_wk, old_price, coalesce(d.sell_price, old_price) AS sell_price,
           CASE WHEN old_price IS NULL THEN 'inserted' WHEN old_price != d.sell_price THEN 'updated'
                ELSE 'kept' END AS change
    FROM stored FULL JOIN delivered d USING (store_id, item_id, wm_yr_wk)
"""
