"""DuckDB reference SQL for the sales history queries."""

from collections.abc import Sequence

from demandflow.schema import CATEGORICALS, FEATURES, LAGS, code_names

_CODES = ", ".join(code_names())


def lag_columns_sql(order_by: str) -> str:
    """Build SQL for the lag columns, partitioned by series and ordered by ``order_by``."""
    return ", ".join(
        f"lag(value, {k}) OVER (PARTITION BY id ORDER BY {order_by}) AS lag_{k}"
        for k in LAGS
    )


def dictionary(relation: str, columns: Sequence[str] = CATEGORICALS) -> str:
    """Build SQL for a relation's category dictionaries, assigning codes by descending frequency."""
    counts_sql = " UNION ALL ".join(
        f"SELECT '{column}' AS column_name, {column}::VARCHAR AS label, count(*) AS n_rows "
        f"FROM {relation} WHERE {column} IS NOT NULL GROUP BY {column}"
        for column in columns
    )
    code_expr = (
        "row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, label) - 1"
    )
    return f"SELECT *, {code_expr} AS code FROM ({counts_sql})"


def _encode_sql(relation: str) -> str:
    code_exprs = ", ".join(
        f"coalesce((SELECT code FROM codes WHERE column_name = '{column}' AND label = r.{column}::VARCHAR), "
        f"(SELECT count(*) FROM codes WHERE column_name = '{column}'))::DOUBLE AS {column}_encoded"
        for column in CATEGORICALS
    )
    return f"SELECT r.*, {code_exprs} FROM {relation} r"


BUCKET = "('0x' || substr(md5('13|' || id || '|' || variable), 1, 8))::BIGINT"
CHANNEL = f"CASE WHEN {BUCKET} < 3435973836 THEN 'train' ELSE 'validation' END"

WITH_HISTORY = """
    WITH long AS (
        SELECT *, substr(variable, 3)::INT AS day
        FROM sales_wide UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS('^d_[0-9]+$')))
    ), dated AS (
        SELECT * FROM long LEFT JOIN calendar ON variable = d
    ), priced AS (
        SELECT s.*, p.store_id AS store_id_1, p.item_id AS item_id_1, p.wm_yr_wk AS wm_yr_wk_1,
               CASE WHEN NOT isnan(p.sell_price) THEN p.sell_price ELSE 0 END AS sell_price
        FROM dated s LEFT JOIN sell_prices p
          ON s.store_id = p.store_id AND s.item_id = p.item_id AND s.wm_yr_wk = p.wm_yr_wk
    ), lowest AS (
        SELECT store_id, item_id, wm_yr_wk, min(sell_price) AS price
        FROM sell_prices WHERE NOT isnan(sell_price) GROUP BY ALL
    )
"""

LONG_SALES = f"{WITH_HISTORY} SELECT id, item_id, dept_id, cat_id, store_id, state_id, variable, value FROM long"

DATED_SALES = f"""{WITH_HISTORY}
    SELECT id, variable, value, d, date, wm_yr_wk, weekday, month, event_name_1, event_name_2,
           snap_ca, snap_tx, snap_wi
    FROM dated
"""

PRICED_SALES = f"""{WITH_HISTORY}
    SELECT id, variable, value, wm_yr_wk, store_id_1, item_id_1, wm_yr_wk_1, sell_price FROM priced
"""

LAGGED_SALES = f"{WITH_HISTORY} SELECT id, variable, date, value, {lag_columns_sql('date NULLS FIRST, day')} FROM dated"

FEATURE_MATRIX = f"""{WITH_HISTORY}, codes AS ({dictionary("priced")})
    SELECT id, variable, value, {_CODES}, sell_price, {lag_columns_sql("date NULLS FIRST, day, sell_price")}
    FROM ({_encode_sql("priced")})
"""

EXPORTED_LINES = f"""
    SELECT CASE {CHANNEL} WHEN 'train' THEN 'train-data' ELSE 'val-data' END AS folder, value, {", ".join(FEATURES)}
    FROM ({FEATURE_MATRIX})
"""

CATEGORY_DICTIONARIES = f"{WITH_HISTORY} {dictionary('dated')}"

ARRIVAL_CODES = f"""{WITH_HISTORY}, codes AS ({dictionary("dated")}),
    arrived AS (SELECT DISTINCT * FROM sales_arrivals LEFT JOIN calendar ON variable = d)
    SELECT arrival_id, {_CODES} FROM ({_encode_sql("arrived")})
"""

TRAIN_ONLY_CODES = f"""{WITH_HISTORY},
    split AS (SELECT *, {CHANNEL} AS channel FROM dated),
    trained AS (SELECT * FROM split WHERE channel = 'train'),
    codes AS ({dictionary("trained")})
    SELECT id, variable, channel, {_CODES} FROM ({_encode_sql("split")})
"""

FIRST_JOINED_ROWS = f"""{WITH_HISTORY}
    SELECT id, variable, date, wm_yr_wk, value, sell_price
    FROM priced ORDER BY id, date NULLS FIRST, day, sell_price LIMIT 5000
"""

KEYED_CHANNELS = f"{WITH_HISTORY} SELECT id, variable, value, {BUCKET} AS bucket, {CHANNEL} AS channel FROM long"

NEXT_DAY_FEATURES = f"""{WITH_HISTORY}, codes AS ({dictionary("dated")}),
    tomorrow AS (
        SELECT id, item_id, dept_id, cat_id, store_id, state_id,
               d_1941 AS lag_1, d_1939 AS lag_3, d_1937 AS lag_5, calendar.*
        FROM sales_wide LEFT JOIN calendar ON d = 'd_1942'
    )
    SELECT id, {_CODES}, coalesce(price, 0) AS sell_price, lag_1, lag_3, lag_5
    FROM ({_encode_sql("tomorrow")}) LEFT JOIN lowest USING (store_id, item_id, wm_yr_wk)
"""

WEEKLY_REVENUE = f"""{WITH_HISTORY}
    SELECT store_id, dept_id, wm_yr_wk, count(*) AS n_rows, coalesce(sum(value), 0)::BIGINT AS units,
           coalesce(sum(value * coalesce(price, 0)), 0) AS revenue
    FROM dated LEFT JOIN lowest USING (store_id, item_id, wm_yr_wk)
    GROUP BY ALL
"""

SOURCE_VIOLATIONS = f"""{WITH_HISTORY},
    checked AS (
        SELECT *, store_id IS NOT NULL AND item_id IS NOT NULL AND wm_yr_wk IS NOT NULL AS complete,
               CASE WHEN sell_price > 0 AND NOT isnan(sell_price) THEN sell_price END AS usable
        FROM sell_prices
    ), keys AS (
        SELECT count(*) AS n_rows, count(DISTINCT usable) AS n_prices
        FROM checked WHERE complete GROUP BY store_id, item_id, wm_yr_wk
    )
    SELECT 'series_label_null' AS check_name, count(*) AS n_faults
    FROM sales_wide WHERE item_id || dept_id || cat_id || store_id || state_id IS NULL
    UNION ALL SELECT 'series_pair_repeated', count(*) FROM (
        SELECT 1 FROM sales_wide WHERE item_id || store_id IS NOT NULL GROUP BY item_id, store_id HAVING count(*) > 1)
    UNION ALL SELECT 'units_null', count(*) FROM long WHERE value IS NULL
    UNION ALL SELECT 'units_negative', count(*) FROM long WHERE value < 0
    UNION ALL SELECT 'day_not_in_calendar', count(*) FROM range(1, 1942) t(n) ANTI JOIN calendar ON d = 'd_' || n
    UNION ALL SELECT 'price_key_null', count(*) FROM checked WHERE NOT complete
    UNION ALL SELECT 'price_unusable', count(*) FROM checked WHERE usable IS NULL
    UNION ALL SELECT 'price_key_repeated', count(*) FROM keys WHERE n_rows > 1
    UNION ALL SELECT 'price_key_conflict', count(*) FROM keys WHERE n_prices > 1
    UNION ALL SELECT 'price_without_series', count(*)
    FROM checked ANTI JOIN sales_wide USING (store_id, item_id) WHERE complete
"""

PRICE_GAPS = f"""{WITH_HISTORY},
    unpriced AS (
        SELECT id, day, value, day - row_number() OVER (PARTITION BY id ORDER BY day) AS stretch
        FROM dated ANTI JOIN lowest USING (store_id, item_id, wm_yr_wk)
    )
    SELECT id, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS n_days,
           coalesce(sum(value), 0)::BIGINT AS units,
           CASE WHEN count(*) = 1941 THEN 'whole' WHEN min(day) = 1 THEN 'leading'
                WHEN max(day) = 1941 THEN 'trailing' ELSE 'inner' END AS kind
    FROM unpriced GROUP BY id, stretch
"""
