"""Tests for error metrics computed from logged predictions."""

import math
import random
from datetime import date
from itertools import combinations

import pytest

from demandflow.operators import evaluation
from demandflow.streaming.models import WeeklyErrorJob
from tests.support import (
    assert_quantile,
    write_stream_file,
    make_df,
    collect_sorted_rows,
)


def make_predictions(spark, rows, channel="validation"):
    records = [
        (run_name, channel, series_id, day and date(2024, 6, day), *rest)
        for run_name, series_id, day, *rest in rows
    ]
    return make_df(spark, WeeklyErrorJob.schema, records)


def test_mae_uses_only_finite_predictions_with_non_null_labels(spark):
    pairs = [
        (0, 1.0),
        (2, 2.0),
        (4, 2.0),
        (None, 1.0),
        (1, None),
        (1, math.nan),
        (1, -math.inf),
    ]
    predictions_df = make_predictions(
        spark,
        [("r", None, None, *pair) for pair in pairs] + [("idle", "s", 1, 1, None)],
    )
    assert collect_sorted_rows(
        evaluation.compute_mean_absolute_error(predictions_df)
    ) == [
        ("idle", "validation", 1, 0, None),
        ("r", "validation", 7, 3, 1.0),
    ]


def test_quality_gate_rejects_error_equal_to_threshold(spark):
    validation_df = make_predictions(
        spark, [("edge", "s", 1, 3, 2.1), ("good", "s", 1, 0, 0.89)]
    )
    train_df = make_predictions(
        spark, [("edge", "s", 1, 0, 0.1), ("unvalidated", "s", 1, 0, 0.1)], "train"
    )
    assert collect_sorted_rows(
        evaluation.gate(validation_df.union(train_df)),
        "run_name",
        "approval",
        "train_disagrees",
    ) == [
        ("edge", "Rejected", True),
        ("good", "Approved", None),
        ("unvalidated", "PendingManualApproval", None),
    ]


def test_worst_series_error_share_is_relative_to_run_total(spark):
    rows = [
        ("r", "b", 1, 2, 0.0),
        ("r", "a", 1, 2, 0.0),
        ("r", "c", 1, 1, 0.0),
        ("exact", "a", 1, 1, 1.0),
    ]
    worst_series_df = evaluation.find_worst_series(make_predictions(spark, rows), k=1)
    assert collect_sorted_rows(worst_series_df, "run_name", "id", "error_share") == [
        ("exact", "a", None),
        ("r", "a", 0.4),
    ]


def test_error_quantiles_are_within_rank_error_tolerance(spark):
    rng = random.Random(5)
    errors = [rng.lognormvariate(0, 1) for _ in range(30_000)]
    (row,) = evaluation.estimate_error_quantiles(
        make_predictions(spark, [("r", "s", 1, 0, e) for e in errors])
    ).collect()
    assert (row.n_rows, row.max_error) == (len(errors), max(errors))
    for estimate, quantile in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
        assert_quantile(estimate, errors, quantile)


@pytest.mark.parametrize("rivals_per_key", [32, 2])
def test_trials_are_compared_on_matching_series_and_dates(
    spark, monkeypatch, rivals_per_key
):
    monkeypatch.setattr(evaluation, "RIVALS_PER_KEY", rivals_per_key)
    choice = random.Random(6).choice
    run_names = "abcdefg"
    rows = [
        (choice(run_names + "z"), "s", choice(range(1, 10)), choice(range(4)), 0.0)
        for _ in range(60)
    ]
    errors = {name: {} for name in run_names + "z"}
    for name, _, day, error, _ in rows:
        errors[name][day] = max(error, errors[name].get(day, 0))
    expected = []
    for a, b in combinations(run_names, 2):
        error_diffs = [
            errors[b][day] - errors[a][day]
            for day in errors[a].keys() & errors[b].keys()
        ]
        if error_diffs:
            expected.append(
                (
                    a,
                    b,
                    len(error_diffs),
                    sum(diff > 0 for diff in error_diffs),
                    sum(diff < 0 for diff in error_diffs),
                )
            )
    runs_df = make_df(
        spark,
        "run_name string, search_id bigint",
        [(name, 1) for name in run_names] + [("z", 2)],
    )
    result = evaluation.compare_trials_pairwise(make_predictions(spark, rows), runs_df)
    assert (
        collect_sorted_rows(result, "run_a", "run_b", "n_shared", "wins_a", "wins_b")
        == expected
    )


def test_weekly_errors_include_late_data_without_double_counting(
    spark, output, stopped_at
):
    write_stream_file(
        make_predictions(spark, [("r", "s", 7, 0, 1.0), ("r", "s", 29, 0, 0.5)]),
        f"{output}/feed",
    )
    with stopped_at("weeks"):
        WeeklyErrorJob(spark, output).catch_up(f"{output}/feed")
    write_stream_file(
        make_predictions(spark, [("r", "s", 1, 0, 0.8), ("r", "s", None, 0, 9.0)]),
        f"{output}/feed",
    )
    assert collect_sorted_rows(
        WeeklyErrorJob(spark, output).catch_up(f"{output}/feed")
    ) == [
        ("r", date(2024, 6, 1), 2, 0.9, True),
        ("r", date(2024, 6, 29), 1, 0.5, False),
    ]
