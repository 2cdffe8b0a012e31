"""Tests for crawling and ingesting raw CSV files. All files, including their malformed lines, are synthetic."""

import os
from datetime import date

import pytest

from demandflow.functions.text import BYTE_ORDER_MARK as BOM
from demandflow.operators.deliveries import parse_price_lines, parse_reported_sales
from tests.support import make_df, collect_sorted_rows

PRICE_HEADER = "store_id,item_id,wm_yr_wk,sell_price\n"
FILES = {
    "Stock %+/a b.csv": BOM
    + '\r\nItem,COUNT,day,item,note\r\n007,1,2024-02-29,x,"a,""b"""\r\n\r\nshort\r\n',
    "Stock %+/deep/b.csv": 'count,item,unused,note\n2.5,8,,""',
    "days.csv": "day\n2023-02-29\n",
    "only_header.csv": "a\n",
    "_t/a.csv": "n\n1\nn\n",
    "_t/.b:c.csv": "n\n2\n",
    "empty.csv": "",
    "logs/run.csv": "level\nINFO\n",
    "notes.ipynb": "{}",
}
EXPECTED_COLUMNS = [
    ("_t", "n", "string", 2, 3),
    ("days_csv", "day", "string", 1, 1),
    ("only_header_csv", "a", "string", 1, 0),
    ("stock___", "count", "double", 2, 2),
    ("stock___", "day", "date", 1, 1),
    ("stock___", "item", "bigint", 2, 2),
    ("stock___", "note", "string", 2, 1),
    ("stock___", "unused", "string", 1, 0),
]


def create_objects_df(spark, files, first_version=1):
    rows = [
        (version, path, content)
        for version, (path, content) in enumerate(files, first_version)
    ]
    return make_df(spark, "version_id bigint, path string, content string", rows)


def corrupt_file_preserving_metadata(path):
    """Overwrite a file's contents, preserving its size and timestamps, so tests can detect a re-read."""
    original_stat = path.stat()
    path.write_bytes(b"?" * original_stat.st_size)
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def test_price_columns_are_matched_by_name(spark):
    files = [
        (
            "sell_prices/a.csv",
            "\nPRICE,Item_ID,item_id,wm_yr_wk,aisle\n1.5, i ,other,1e2,3\n",
        )
    ]
    columns = [
        "line_no",
        "store_id",
        "item_id",
        "wm_yr_wk",
        "sell_price",
        "other_columns",
    ]
    price_lines_df = parse_price_lines(create_objects_df(spark, files))
    assert collect_sorted_rows(price_lines_df, *columns) == [
        (3, None, " i ", None, None, ["aisle", "price"])
    ]


def test_keeps_latest_sales_record_per_series_and_day_even_if_null(spark):
    files = [
        ("sales_wide/a.csv", "id,item_id,d_1,d_2,d_02\ns,old,1,2,9\n,none,3,3,3"),
        ("sales_wide/b.csv", "D_2,id,d_2\n5,s,6\nx,s,7\n8,s"),
    ]
    assert collect_sorted_rows(
        parse_reported_sales(create_objects_df(spark, files))
    ) == [
        ("s", "d_1", "old", None, 1, 1, 1),
        ("s", "d_2", None, None, None, 2, 3),
    ]
