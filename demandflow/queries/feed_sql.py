"""DuckDB reference SQL for the sales feed queries."""

from demandflow.queries.features_sql import WITH_HISTORY, dictionary, lag_columns_sql
from demandflow.schema import day_names

_WITH_FEED = f"""{WITH_HISTORY},
    placed AS (
        SELECT DISTINCT *, try_cast(substr(variable, 3) AS INT) AS day
        FROM sales_arrivals WHERE id IS NOT NULL AND regexp_full_match(variable, 'd_[1-9][0-9]{{0,3}}')
    ), winners AS (
        SELECT * FROM placed
        QUALIFY row_number() OVER (PARTITION BY id, variable ORDER BY received_at DESC, arrival_id DESC) = 1
    ), merged AS (
        SELECT id, variable, day, CASE WHEN arrival_id IS NULL THEN l.value ELSE w.value END AS value, arrival_id,
               CASE WHEN arrival_id IS NULL THEN 'kept' WHEN l.id IS NULL THEN 'inserted' ELSE 'updated' END AS change
        FROM long l FULL JOIN winners w USING (id, variable, day)
    )
"""
_LAGS_BY_DATE = lag_columns_sql("date NULLS FIRST, day")
_NEW_DAYS = ", ".join(
    f"max(value) FILTER (variable = '{day}') AS {day}" for day in day_names(1942, 1969)
)

MERGED_HISTORY = (
    f"{_WITH_FEED} SELECT id, variable, value, arrival_id, change FROM merged"
)

CHANGED_LAGS = f"""{_WITH_FEED},
    changed AS (
        SELECT id, variable, value, {_LAGS_BY_DATE} FROM merged LEFT JOIN calendar ON variable = d
        EXCEPT SELECT id, variable, value, {_LAGS_BY_DATE} FROM dated
    )
    SELECT c.*, CASE change WHEN 'inserted' THEN change ELSE 'updated' END AS change
    FROM changed c JOIN merged USING (id, variable)
"""

APPENDED_DAYS = f"""{_WITH_FEED}
    SELECT id, bool_and(s.id IS NULL) AS is_new, count(variable)::INT AS n_reported, {_NEW_DAYS}
    FROM (SELECT id FROM sales_wide) s FULL JOIN (SELECT * FROM winners WHERE day BETWEEN 1942 AND 1969) USING (id)
    GROUP BY id
"""

ENCODING_DRIFT = f"""{_WITH_FEED},
    extended AS (
        SELECT * FROM dated UNION ALL BY NAME
        SELECT * FROM winners ANTI JOIN long USING (id, variable) LEFT JOIN calendar ON variable = d
    )
    SELECT column_name, label, o.code AS old_code, n.code AS new_code,
           CASE WHEN o.code IS NULL THEN 'added' WHEN o.code = n.code THEN 'same' ELSE 'moved' END AS change
    FROM ({dictionary("extended")}) n LEFT JOIN ({dictionary("dated")}) o USING (column_name, label)
"""

ENRICHED_ARRIVALS = f"""{_WITH_FEED}
    SELECT arrival_id, id, variable, value, date, wm_yr_wk, event_name_1, coalesce(price, 0) AS sell_price
    FROM placed LEFT JOIN calendar ON variable = d LEFT JOIN lowest USING (store_id, item_id, wm_yr_wk)
"""

NEW_DAY_LAGS = f"{_WITH_FEED} SELECT id, variable, value, {lag_columns_sql('day')} FROM merged QUALIFY day > 1941"

FEED_COMPLETENESS = f"""{_WITH_FEED},
    stores AS (SELECT id, store_id, count(*) OVER (PARTITION BY store_id) AS n_expected FROM sales_wide)
    SELECT s.store_id, variable, n_expected, count(value) AS n_reported, coalesce(sum(value), 0)::BIGINT AS units,
           count(value) = n_expected AS complete
    FROM winners JOIN stores s USING (id) WHERE day > 1941
    GROUP BY s.store_id, variable, n_expected
"""
