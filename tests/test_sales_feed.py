"""Tests for merging and streaming the sales feed, checked against a full recompute in plain Python."""

import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from demandflow.operators.drift import estimate_label_cardinality
from demandflow.streaming.sales import (
    ArrivalEnrichmentJob,
    FeedCompletenessJob,
    NewDayLagsJob,
)
from tests.support import (
    make_arrivals,
    make_calendar,
    write_stream_file,
    sort_rows,
    make_prices,
    collect_sorted_rows,
    make_wide_sales,
)

N_DAYS = 40
UNDATED_DAYS = (7, 43, 300)
_random_choice = random.Random(4).choice
SERIES = [
    (
        series_id,
        "item",
        store_id,
        [_random_choice([None, 0, 1, 2, 3]) for _ in range(N_DAYS)],
    )
    for series_id, store_id in [("a", "x"), ("b", "x"), ("c", None), ("quiet", "y")]
]
DAYS = [
    "d_1",
    "d_7",
    "d_20",
    "d_39",
    "d_41",
    "d_42",
    "d_43",
    "d_45",
    "d_46",
    "d_200",
    "d_300",
    "d_041",
    None,
]
FEED = [
    (
        i,
        _random_choice(range(5)),
        _random_choice([*"abc", "new", None]),
        _random_choice(DAYS),
        _random_choice([None, 1, 9]),
    )
    for i in range(90)
]
BATCHES = [FEED[50:], FEED[:10], FEED[5:60]]


@pytest.fixture(scope="module")
def sales(spark):
    return make_wide_sales(spark, SERIES)


@pytest.fixture(scope="module")
def calendar(spark):
    return make_calendar(
        spark, (day for day in range(1, 250) if day not in UNDATED_DAYS)
    )


def is_placeable(arrival):
    return arrival[2] is not None and arrival[3] not in ("d_041", None)


def compute_expected_cells(arrivals):
    cells = {
        (series_id, f"d_{day}"): (value, None)
        for series_id, _, _, units in SERIES
        for day, value in enumerate(units, 1)
    }
    for arrival_id, _, series_id, day, value in sorted(
        filter(is_placeable, arrivals), key=lambda row: (row[1], row[0])
    ):
        cells[series_id, day] = (value, arrival_id)
    return cells


def compute_expected_lags(arrivals, undated=UNDATED_DAYS):
    rows, history_by_series = [], {}
    cells = compute_expected_cells(arrivals)
    for series_id, day in sorted(
        cells, key=lambda key: (int(key[1][2:]) not in undated, int(key[1][2:]))
    ):
        history = history_by_series.setdefault(series_id, [None] * 5)
        rows.append(
            (
                series_id,
                day,
                cells[series_id, day][0],
                history[-1],
                history[-3],
                history[-5],
            )
        )
        history.append(cells[series_id, day][0])
    return sort_rows(rows)


def test_late_arrival_rewrites_only_rows_within_lag_window(spark, sales, output):
    job = NewDayLagsJob(sales, output)
    job.handle(
        make_arrivals(spark, [(day, 0, "a", f"d_{day}", day) for day in range(41, 70)]),
        0,
    )
    job.handle(make_arrivals(spark, [(99, 1, "a", "d_50", 0)]), 1)
    assert collect_sorted_rows(
        spark.read.parquet(job.table.paths()[0]), "variable"
    ) == [(f"d_{day}",) for day in range(50, 56)]


def test_label_cardinality_is_estimated_per_utc_day(spark):
    arrivals = [(i, 0, f"s{i}", "d_1", 1) for i in range(20_000)] + [
        (0, 86_399, "", "d_1", 1)
    ]
    arrivals += [(i, 86_400, f"s{i}", None, 1) for i in range(15_000, 30_000)] + [
        (0, 200_000, None, None, 1)
    ]
    estimates = collect_sorted_rows(
        estimate_label_cardinality(make_arrivals(spark, arrivals)).where(
            "column_name = 'id'"
        )
    )
    assert [row[0] for row in estimates] == [date(2024, 6, day) for day in (1, 2, 3)]
    counts = [count for row in estimates for count in row[2:]]
    assert counts == pytest.approx(
        [20_001, 20_001, 15_000, 30_001, 0, 30_001], rel=0.05
    )


@pytest.fixture
def stream_with_a_restart(spark, output, stopped_at):
    def run_with_restart(job_factory, table_name):
        for batch in BATCHES[:2]:
            write_stream_file(make_arrivals(spark, batch), f"{output}/feed")
        with stopped_at(table_name, after_writes=1):
            job_factory().catch_up(f"{output}/feed", files_per_batch=1)
        write_stream_file(make_arrivals(spark, BATCHES[2]), f"{output}/feed")
        return job_factory().catch_up(f"{output}/feed")

    return run_with_restart


def test_streaming_lags_match_full_recompute(sales, output, stream_with_a_restart):
    result_df = stream_with_a_restart(
        lambda: NewDayLagsJob(sales, output), "lags/revisions"
    )
    assert collect_sorted_rows(result_df) == [
        row
        for row in compute_expected_lags(FEED, undated=())
        if int(row[1][2:]) > N_DAYS
    ]


def test_streaming_completeness_counts_each_series_once_per_day(
    sales, output, stream_with_a_restart
):
    result_df = stream_with_a_restart(
        lambda: FeedCompletenessJob(sales, output), "status"
    )
    store_by_series = {series_id: store_id for series_id, _, store_id, _ in SERIES}
    series_counts = {"x": 2, None: 1}
    units_by_store_day = {}
    for (series_id, day), (value, _) in compute_expected_cells(FEED).items():
        if series_id in store_by_series and int(day[2:]) > N_DAYS:
            units_by_store_day.setdefault((store_by_series[series_id], day), []).extend(
                [] if value is None else [value]
            )
    assert collect_sorted_rows(result_df) == sort_rows(
        (
            store_id,
            day,
            series_counts[store_id],
            len(units),
            sum(units),
            len(units) == series_counts[store_id],
        )
        for (store_id, day), units in units_by_store_day.items()
    )


def test_streaming_enrichment_writes_each_arrival_once_with_one_price(
    spark, calendar, output, stream_with_a_restart
):
    prices_df = make_prices(
        spark,
        [("store", "item", 105, price) for price in (3.0, 2.0, float("nan"), None)],
    )
    result_df = stream_with_a_restart(
        lambda: ArrivalEnrichmentJob(calendar, prices_df, output), "landed"
    )
    expected = [
        (row[0], 2.0 if row[3] in ("d_39", "d_41", "d_42") else 0.0)
        for row in FEED
        if is_placeable(row)
    ]
    assert collect_sorted_rows(result_df, "arrival_id", "sell_price") == expected
    assert ArrivalEnrichmentJob(
        calendar, prices_df, output
    ).quarantine.read().count() == len(FEED) - len(expected)
