"""Tests for the feature matrix and its transforms, against a brute-force reference and Spark's built-in operators."""

import math
import random
from collections import Counter
from hashlib import md5

import pytest
from pyspark.ml.feature import StringIndexer
from pyspark.sql.functions import col, lit

from demandflow.operators import encoding, prices, reshape
from demandflow.operators.encoding import (
    Encoder,
    fit_dictionaries,
    extract_weighted_labels,
)
from demandflow.operators.history import SalesHistory
from demandflow.operators.quality import count_violations, find_price_gaps
from demandflow.schema import CATEGORICALS, DAY_LABELS, code_names
from demandflow.sources.inputs import Sources
from tests.support import (
    make_calendar,
    get_executed_plan,
    make_df,
    sort_rows,
    make_prices,
    collect_sorted_rows,
    make_wide_sales,
)

N_DAYS = 23
KNOWN_DAYS = [day for day in range(1, 26) if day not in (4, 12)]
_random = random.Random(2)
SERIES = [
    (
        series_id,
        item_id,
        store_id,
        [_random.choice([None, 0, 1, 2, 3, 40]) for _ in range(N_DAYS)],
    )
    for series_id, item_id, store_id in [
        ("a", "i", "x"),
        ("b", "i", "x"),
        ("c", "é", "x"),
        ("d", None, "y"),
        ("", "i", ""),
    ]
]
PRICES = [
    *[("x", "i", 100, price) for price in (3.0, 1.0, 1.0, None, 2.0, 9.0, 9.0, 0.5)],
    *[("x", "i", 101, price) for price in (2.0, math.nan)],
    *[("x", "é", 102, price) for price in (-1.0, 1e-4, 2e7)],
    ("x", "i", 103, 4.0),
    ("x", "i", 999, 4.0),
    ("", "i", 101, 0.0),
    ("y", None, 100, 5.0),
    ("x", "i", None, 6.0),
]


@pytest.fixture(scope="module")
def sources(spark):
    return Sources(
        make_wide_sales(spark, SERIES),
        make_calendar(spark, KNOWN_DAYS),
        make_prices(spark, PRICES),
    )


def compute_expected_feature_matrix(sources, lags=(1, 3, 5)):
    calendar = {row.d: row.asDict() for row in sources.calendar.collect()}
    rows = []
    for series in sources.sales.collect():
        series_rows = []
        for day in sorted(
            range(1, N_DAYS + 1), key=lambda day: (day in KNOWN_DAYS, day)
        ):
            calendar_fields = calendar.get(f"d_{day}", dict.fromkeys(DAY_LABELS))
            join_key = (series.store_id, series.item_id, calendar_fields["wm_yr_wk"])
            matched_prices = [
                row[3] for row in PRICES if row[:3] == join_key and None not in join_key
            ] or [None]
            for price in sorted(
                0.0 if price is None or math.isnan(price) else price
                for price in matched_prices
            ):
                lag_values = [
                    series_rows[-k]["value"] if len(series_rows) >= k else None
                    for k in lags
                ]
                sales_fields = {
                    "variable": f"d_{day}",
                    "value": series[f"d_{day}"],
                    "rest": (price, *lag_values),
                }
                series_rows.append(
                    {**series.asDict(), **calendar_fields, **sales_fields}
                )
        rows += series_rows
    codes = []
    for column in CATEGORICALS:
        counts = Counter(row[column] for row in rows if row[column] is not None)
        labels = [*sorted(counts, key=lambda label: (-counts[label], str(label))), None]
        codes.append([labels.index(row[column]) for row in rows])
    return sort_rows(
        (row["id"], row["variable"], row["value"], *row_codes, *row["rest"])
        for row, *row_codes in zip(rows, *codes)
    )


def test_exploded_rows_are_not_shuffled_or_sorted(sources):
    plan = get_executed_plan(
        SalesHistory.of(sources.sales, sources.calendar)
        .with_every_price(sources.prices)
        .rows()
    )
    post_explode_plan = plan[: plan.index("Generate posexplode(entries")]
    assert "BroadcastHashJoin" in post_explode_plan
    assert not any(
        operator in post_explode_plan for operator in ("Exchange", "Sort", "Window")
    )


def test_rejects_calendar_with_duplicate_days(spark, sources):
    with pytest.raises(ValueError, match="more than one row"):
        SalesHistory.of(sources.sales, make_calendar(spark, [1, 2, 2]))


@pytest.mark.parametrize("stripe_columns", [200, 5], ids=["one scan", "stripes"])
def test_melt_matches_unpivot_without_shuffle(sources, monkeypatch, stripe_columns):
    monkeypatch.setattr(reshape, "MIN_STRIPE_COLUMNS", stripe_columns)
    sales_df = sources.sales.coalesce(1)
    day_columns = sources.sales.columns[6:]
    melted_df = reshape.melt(sales_df, ["item_id"], day_columns, "day", "units")
    assert melted_df.columns == ["item_id", "day", "units"]
    assert collect_sorted_rows(melted_df) == collect_sorted_rows(
        sales_df.unpivot("item_id", day_columns, "day", "units")
    )
    assert "Exchange" not in get_executed_plan(melted_df)
    packed_df = reshape.pack_series(sales_df, day_columns[::-1])
    assert collect_sorted_rows(packed_df, "id", "units") == sorted(
        (series_id, units[::-1]) for series_id, _, _, units in SERIES
    )


def test_melt_supports_special_characters_in_column_names(spark):
    wide_df = make_df(
        spark, "`the.id` string, `a b` int, `c``` double", [("r", 1, None)]
    )
    assert collect_sorted_rows(reshape.melt(wide_df, ["the.id"], ["a b", "c`"])) == [
        ("r", "a b", 1.0),
        ("r", "c`", None),
    ]


@pytest.mark.parametrize(("inline", "broadcast"), [(64, 1 << 20), (1, 1 << 20), (1, 0)])
def test_encoder_matches_string_indexer(spark, monkeypatch, inline, broadcast):
    monkeypatch.setattr(encoding, "MAX_INLINE_LABELS", inline)
    monkeypatch.setattr(encoding, "MAX_BROADCAST_BYTES", broadcast)
    schema = "size int, tag string, blank string"
    columns = ["size", "tag", "blank"]
    train_rows = [
        (2, "a", None),
        (10, "A", None),
        (7, "a ", None),
        (7, "it's ${x}", None),
        (None, "", None),
    ]
    train_df = make_df(spark, schema, train_rows)
    test_df = make_df(spark, schema, [*train_rows, (99, "new", "new")])
    indexer = StringIndexer(
        inputCols=columns, outputCols=["a", "b", "c"], handleInvalid="keep"
    ).fit(train_df)
    encoder = Encoder(
        fit_dictionaries(extract_weighted_labels(train_df, columns, lit(1)))
    )
    assert collect_sorted_rows(encoder.encode(test_df, columns)) == collect_sorted_rows(
        indexer.transform(test_df)
    )


def test_grouped_history_fits_dictionaries_per_group(sources):
    def collect_encoded_rows(history):
        dictionaries = fit_dictionaries(
            history.labels_where(col("value") > 0), by=history.by
        )
        return collect_sorted_rows(
            history.encoded(dictionaries).rows().where("store_id = 'x'"),
            "id",
            "variable",
            *code_names(),
        )

    grouped_history = SalesHistory.of(sources.sales, sources.calendar).divided(
        "part", ["x", "y"], col("store_id")
    )
    assert collect_encoded_rows(grouped_history) == collect_encoded_rows(
        SalesHistory.of(sources.sales.where("store_id = 'x'"), sources.calendar)
    )


def test_price_gaps_merge_consecutive_unpriced_days(sources):
    gaps = collect_sorted_rows(find_price_gaps(sources).where("id IN ('a', 'c', 'd')"))
    units = {
        series_id: [value or 0 for value in daily_units]
        for series_id, _, _, daily_units in SERIES
    }
    expected_gaps = [
        ("a", 4, 4, "inner"),
        ("a", 12, 12, "inner"),
        ("a", 15, 21, "inner"),
        ("c", 1, 14, "leading"),
        ("c", 22, 23, "trailing"),
        ("d", 1, 23, "whole"),
    ]
    assert gaps == [
        (
            series_id,
            start,
            end,
            end - start + 1,
            sum(units[series_id][start - 1 : end]),
            kind,
        )
        for series_id, start, end, kind in expected_gaps
    ]


def test_counts_data_quality_violations(sources):
    assert dict(count_violations(sources).collect()) == {
        "series_label_null": 1,
        "series_pair_repeated": 1,
        "units_null": sum(units.count(None) for *_, units in SERIES),
        "units_negative": 0,
        "day_not_in_calendar": 2,
        "price_key_null": 2,
        "price_unusable": 4,
        "price_key_repeated": 3,
        "price_key_conflict": 2,
        "price_without_series": 0,
    }
