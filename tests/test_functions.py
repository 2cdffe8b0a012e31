"""Tests for column expressions, using Python's standard parsers as the reference where available."""

import csv
from datetime import UTC, date, datetime
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from demandflow.functions.days import is_day_label, utc_date, utc_stamp, week_start
from demandflow.functions.text import (
    csv_fields,
    lower,
    matches_glob,
    parse_decimal,
    parse_integer,
    format_plain_decimal,
)
from tests.support import make_df


def apply_column_function(spark, function, values, data_type="string"):
    df = make_df(spark, f"position int, x {data_type}", enumerate(values))
    return [
        result
        for _, result in sorted(df.select("position", function(col("x"))).collect())
    ]


def test_csv_fields_matches_csv_module_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(1, 7)
        for chars in product('a," ', repeat=length)
    ]
    actual = [
        [field or "" for field in fields]
        for fields in apply_column_function(spark, csv_fields, lines)
    ]
    assert actual == [next(csv.reader([line])) for line in lines]


def test_csv_fields_distinguishes_null_from_empty_string(spark):
    assert apply_column_function(spark, csv_fields, [',"",a,']) == [
        [None, "", "a", None]
    ]


def test_csv_fields_parses_very_long_quoted_field(spark):
    assert apply_column_function(
        spark, csv_fields, ['"' + 'x"",' * 50_000 + '",end']
    ) == [['x",' * 50_000, "end"]]


def test_numeric_parsers_accept_only_plain_notation(spark):
    inputs = [
        "7",
        "-007",
        "1.50",
        "1.",
        ".5",
        "1e3",
        " 7",
        "7\n",
        "NaN",
        "٣",
        "9" * 19,
        "",
        None,
    ]
    assert apply_column_function(spark, parse_integer, inputs) == [7, -7] + [None] * 11
    assert apply_column_function(spark, parse_decimal, inputs) == [7, -7, 1.5] + [
        None
    ] * 7 + [1e19, None, None]


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=30))
def test_formatted_doubles_round_trip_exactly(spark, numbers):
    numbers = [*numbers, 0.0, 1e7, 9.9e-4, 12_345_678.0, 5e-324]
    assert (
        apply_column_function(
            spark, lambda x: parse_decimal(format_plain_decimal(x)), numbers, "double"
        )
        == numbers
    )


@pytest.mark.parametrize(
    ("glob", "matching", "other"),
    [
        (
            "logs/**",
            ["logs/a.csv", "logs/a/b.csv", "logs/a\nb"],
            ["Logs/a.csv", "logs_old/a.csv", "a/logs/b.csv"],
        ),
        (
            "*.ipynb",
            ["x.ipynb", ".ipynb"],
            ["a/x.ipynb", "x.ipynb.csv", "xipynb", "x.ipynb\n"],
        ),
        ("a+(?) é", ["a+(1) é"], ["aa1 é", "a+(/) é"]),
    ],
)
def test_globs_match_full_path(spark, glob, matching, other):
    expected = [True] * len(matching) + [False] * len(other)
    assert (
        apply_column_function(
            spark, lambda path: matches_glob(path, glob), matching + other
        )
        == expected
    )


def test_lower_supports_unicode(spark):
    assert apply_column_function(spark, lower, ["Snap_CA", "CAFÉ", ""]) == [
        "snap_ca",
        "café",
        "",
    ]


def test_day_labels(spark):
    labels = ["d_1", "d_9999", "d_0", "d_01", "D_1", "d_10000", " d_1", "d_1\n", "d_"]
    assert (
        apply_column_function(spark, is_day_label, labels) == [True, True] + [False] * 7
    )


def test_weeks_start_on_saturday(spark):
    days = [date(2024, 5, 31), date(2024, 6, 1), date(2024, 6, 2)]
    assert apply_column_function(spark, week_start, days, "date") == [
        date(2024, 5, 25),
        date(2024, 6, 1),
        date(2024, 6, 1),
    ]


def test_timestamps_use_utc_and_truncate_to_seconds(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 0, tzinfo=UTC),
        datetime(2024, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC),
    ]
    assert apply_column_function(spark, utc_stamp, timestamps, "timestamp") == [
        f"{ts:%Y%m%d%H%M%S}" for ts in timestamps
    ]
    assert apply_column_function(spark, utc_date, timestamps, "timestamp") == [
        ts.date() for ts in timestamps
    ]
