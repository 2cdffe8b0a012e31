"""Tests for training and scoring input lines. All lines, including malformed ones, are synthetic."""

import random
from pathlib import Path

import pytest
from demandflow.operators.drift import (
    compute_channel_overlap,
    compute_feature_skew,
    estimate_field_deciles,
)
from demandflow.plans.examples import load_examples
from demandflow.sources.channels import ChannelFolders, parse_lines, parse_requests
from demandflow.sources.files import Folder
from demandflow.sources.tables import SnapshotTable
from tests.support import (
    assert_quantile,
    make_channel_lines,
    make_scoring_requests,
    collect_sorted_rows,
)

FEATURES = ",".join(["1"] * 16 + [""])
CSV = "text/csv"


def test_invalid_lines_are_quarantined_with_first_error(spark, output):
    expected_errors = {
        None: "empty",
        "": "empty",
        FEATURES: "field_count",
        f"x,{FEATURES},": "field_count",
        f"NaN,{FEATURES}": "not_numeric",
        f"1,{FEATURES}\n": "not_numeric",
        f",{FEATURES}x": "not_numeric",
        f",{FEATURES}": "no_label",
    }
    examples_df = load_examples(
        make_channel_lines(spark, train=[f"-2.5,{FEATURES}", *expected_errors]), output
    )
    assert collect_sorted_rows(examples_df, "label", "features") == [
        (-2.5, [1.0] * 16 + [None])
    ]
    assert (
        dict(
            collect_sorted_rows(
                SnapshotTable(spark, f"{output}/unusable_lines").read(),
                "line",
                "problem",
            )
        )
        == expected_errors
    )


def test_requests_are_split_into_numbered_lines(spark):
    body = f"{FEATURES}\r\n\nbroken\n{',' * 16}"
    requests = [
        (1, CSV, body),
        (1, CSV, body),
        (2, None, body),
        (3, CSV, "\r\n"),
        (4, CSV, None),
    ]
    assert collect_sorted_rows(
        parse_requests(make_scoring_requests(spark, requests)),
        "request_id",
        "line_no",
        "status",
        "line",
    ) == [
        (1, 1, "accepted", FEATURES),
        (1, 3, "malformed", "broken"),
        (1, 4, "accepted", "," * 16),
        (2, 0, "refused", body),
        (3, 0, "refused", "\r\n"),
        (4, 0, "refused", None),
    ]


def test_rerun_overwrites_same_path_with_one_task_per_file(spark, output):
    for run in ("old", "new"):
        ChannelFolders(spark, output).write(
            make_channel_lines(spark, train=[run, "both"], validation=[run]),
            files_per_channel=1,
        )
    assert collect_sorted_rows(spark.read.text(f"{output}/train-data")) == [
        ("both",),
        ("new",),
    ]
    assert collect_sorted_rows(spark.read.text(f"{output}/val-data")) == [("new",)]
    assert sorted(file.name[:10] for file in Path(output).glob("*-data/part-*")) == [
        "part-00000",
        "part-00001",
    ]


@pytest.mark.parametrize("n_renames", [0, 2, 6])
def test_interrupted_export_leaves_previous_export_or_no_training_data(
    spark, output, monkeypatch, n_renames
):
    channels = ChannelFolders(spark, output)
    original_rename = Folder.rename
    completed_renames = []
    channels.write(make_channel_lines(spark, train=["old"], validation=["old"]))

    def rename_or_interrupt(folder, name, new_name):
        if len(completed_renames) == n_renames:
            raise InterruptedError("stopped by the test")
        completed_renames.append(original_rename(folder, name, new_name))

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "rename", rename_or_interrupt)
        channels.write(make_channel_lines(spark, train=["lost"], validation=["lost"]))
    if n_renames:
        assert (
            not Path(output, "train-data").exists()
            and not Path(output, "_COMPLETE").exists()
        )
    else:
        assert collect_sorted_rows(channels.read_lines(), "line") == [("old",)] * 2
    channels.write(make_channel_lines(spark, train=["new"], validation=["new"]))
    assert collect_sorted_rows(channels.read_lines(), "line") == [("new",)] * 2


def test_overlap_counts_each_validation_row_once(spark):
    lines_df = make_channel_lines(
        spark, train=["1", "1", "2", ""], validation=["1", "1", "1.0", "3", "", None]
    )
    assert collect_sorted_rows(compute_channel_overlap(lines_df)) == [
        ("validation.csv", 4, 2, 1, 0.5)
    ]


def test_feature_skew_compares_serving_values_with_training_range(spark):
    train_df = parse_lines(make_channel_lines(spark, train=[f"0,{FEATURES}", "broken"]))
    serving_df = parse_requests(
        make_scoring_requests(spark, [(1, CSV, f"2{FEATURES}5\n{FEATURES}\nbroken")])
    )
    skew = collect_sorted_rows(compute_feature_skew(train_df, serving_df))
    assert (skew[0], skew[-1]) == (
        (1, 1, 1.0, 1.0, 1.0, 2, 0, 11.0, 1),
        (17, 0, None, None, None, 1, 1, 5.0, 0),
    )


def test_deciles_are_within_rank_error_tolerance(spark):
    rng = random.Random(3)
    labels = [round(rng.expovariate(0.1), 3) for _ in range(20_000)]
    lines_df = make_channel_lines(
        spark, train=["broken", *(f"{label},{FEATURES}" for label in labels)]
    )
    deciles = estimate_field_deciles(parse_lines(lines_df)).collect()
    assert {(row.field, row.n_values) for row in deciles} == {
        (field, len(labels)) for field in range(17)
    }
    for row in deciles:
        assert_quantile(
            row.estimate, labels if row.field == 0 else [1.0], row.decile / 10
        )
