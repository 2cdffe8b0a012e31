"""Parse delivered price and sales files into typed rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_except,
    arrays_zip,
    col,
    count,
    expr,
    greatest,
    sort_array,
    when,
)

from demandflow.functions.days import is_day_label
from demandflow.functions.text import array_literal, parse_decimal, parse_integer
from demandflow.operators.groups import latest
from demandflow.schema import CELL_KEY, PRICE_KEY
from demandflow.sources.raw import RawFiles, data_lines, field, fits_header

PRICE_FILES_PREFIX = "sell_prices/"
SALES_FILES_PREFIX = "sales_wide/"


def parse_price_lines(files: RawFiles) -> DataFrame:
    """Parse every data line of the current price files, resolving columns by header name.

    Missing, empty or unparseable fields become null. ``fits`` is true if the line's field count matches
    the header, and ``other_columns`` lists any extra header columns.
    """
    columns = {
        "store_id": field("store_id"),
        "item_id": field("item_id"),
        "wm_yr_wk": parse_integer(field("wm_yr_wk")),
        "sell_price": parse_decimal(field("sell_price")),
        "promo_note": field("promo_note"),
    }
    extra_columns = sort_array(
        array_except("header", array_literal([*columns, None], "string"))
    )
    return data_lines(files, PRICE_FILES_PREFIX).select(
        "path",
        "version_id",
        "line_no",
        *(column.alias(name) for name, column in columns.items()),
        extra_columns.alias("other_columns"),
        fits_header().alias("fits"),
        "line",
    )


def merge_prices(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Upsert delivered prices into stored prices, adding ``old_price`` and the ``change`` type for each key.

    Both inputs track lineage in ``version_id`` and ``line_no``, which are null if there is no source file.
    The latest price per key is kept, so the merge is idempotent and independent of file order.
    """
    price_struct = "struct(version_id, line_no, sell_price)"
    return (
        stored.selectExpr(*PRICE_KEY, f"{price_struct} AS old")
        .join(
            delivered.groupBy(*PRICE_KEY).agg(expr(f"max({price_struct}) AS new")),
            list(PRICE_KEY),
            "full",
        )
        .withColumn("kept", greatest("old", "new"))
        .selectExpr(
            *PRICE_KEY,
            "old.sell_price AS old_price",
            "kept.*",
            """CASE WHEN old IS NULL THEN 'inserted'
                    WHEN old.sell_price != kept.sell_price THEN 'updated'
                    ELSE 'kept' END AS change""",
        )
    )


def parse_reported_sales(files: RawFiles) -> DataFrame:
    """Unpivot the current wide sales files, keeping the latest record per series and day.

    Day columns may differ between files. ``n_reports`` is the record count before deduplication.
    """
    id_columns = [field(name).alias(name) for name in ("id", "item_id", "store_id")]
    cells = when(
        fits_header() & field("id").isNotNull(), arrays_zip("header", "fields")
    )
    reports = (
        data_lines(files, SALES_FILES_PREFIX)
        .select("version_id", "path", "line_no", *id_columns, cells.alias("cells"))
        .selectExpr("* EXCEPT (cells)", "inline_outer(cells) AS (variable, value)")
        .where(is_day_label(col("variable")))
        .withColumn("value", parse_integer(col("value")))
    )
    deduped = latest(
        reports,
        CELL_KEY,
        ["version_id", "path", "line_no"],
        count("*").alias("n_reports"),
    )
    return deduped.select(
        *CELL_KEY, "item_id", "store_id", "value", "version_id", "n_reports"
    )


def find_malformed_lines(files: RawFiles, prefix: str = "") -> DataFrame:
    """Return lines of the current CSV files under ``prefix`` whose field count does not match the header."""
    return (
        data_lines(files, prefix)
        .where(~fits_header())
        .selectExpr(
            "path",
            "line_no",
            "version_id",
            "size(header) AS expected_fields",
            "size(fields) AS found_fields",
            "line",
        )
    )
