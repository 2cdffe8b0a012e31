"""Tests for hyperparameter search logs, the approval gate and the model registry."""

import math
import random
import statistics

import pytest

from demandflow.operators import groups, searches
from demandflow.operators.registry import (
    replay_champion_challenger,
    resolve_serving_models,
)
from demandflow.streaming.models import PromotionJob
from tests.support import (
    write_stream_file,
    make_df,
    make_timestamp,
    make_scoring_requests,
    collect_sorted_rows,
)

RUNS_SCHEMA = """
    run_name string, search_id bigint, owner string, status string, started_at timestamp, ended_at timestamp,
    eta double, alpha double, min_child_weight double, max_depth int,
    metrics array<struct<metricname: string, value: double>>
"""
PACKAGES_SCHEMA = """
    package_id bigint, run_name string, registered_at timestamp, approval string, model_group string, endpoint string
"""
DECISIONS_SCHEMA = "package_id bigint, approval string"
PENDING = "PendingManualApproval"


def run(
    run_name,
    search_id,
    mae=0.5,
    objectives=(),
    status="Completed",
    start=0,
    seconds=1,
    eta=0.5,
):
    metrics = [None, {"metricname": "validation:mae", "value": mae}]
    metrics += [
        {"metricname": "ObjectiveMetric", "value": value} for value in objectives
    ]
    return (
        run_name,
        search_id,
        "team",
        status,
        make_timestamp(start),
        make_timestamp(start + seconds),
        eta,
        1.0,
        5.0,
        15,
        metrics,
    )


def create_packages_df(spark, rows):
    group_and_endpoint = ("team-model-package", "shop")
    return make_df(
        spark,
        PACKAGES_SCHEMA,
        [
            (
                package_id,
                run_name,
                make_timestamp(seconds),
                approval,
                *group_and_endpoint,
            )
            for package_id, run_name, seconds, approval in rows
        ],
    )


def create_polls_df(spark, rows):
    return make_df(
        spark,
        PromotionJob.schema,
        [
            (poll_id, search_id, make_timestamp(seconds), status)
            for poll_id, search_id, seconds, status in rows
        ],
    )


@pytest.fixture(scope="module")
def runs(spark):
    rows = [
        run("b", 1, objectives=[0.1]),
        run("a", 1, objectives=[0.89, 2.0]),
        run("failed", 1, mae=0.1, objectives=[0.1], status="Failed"),
        run("edge", 2, objectives=[0.9]),
        run("unmeasured", 3, objectives=[math.nan, 0.1]),
        run("diverged", 4, mae=math.nan),
    ]
    return make_df(spark, RUNS_SCHEMA, rows)


def test_best_trial_requires_completed_status_and_breaks_ties_by_name(runs):
    best_trials = collect_sorted_rows(
        searches.get_best_trials(runs),
        "search_id",
        "n_trials",
        "n_eligible",
        "run_name",
        "runner_up_mae",
    )
    assert (best_trials[0], best_trials[-1]) == (
        (1, 3, 2, "a", 0.5),
        (4, 1, 0, None, None),
    )


def test_promotion_stream_processes_each_search_once_across_restart(
    spark, runs, output, stopped_at
):
    write_stream_file(
        create_polls_df(spark, [(1, 1, 0, "Completed"), (2, 2, 0, "InProgress")]),
        f"{output}/feed",
    )
    with stopped_at("promotions"):
        PromotionJob(runs, output).catch_up(f"{output}/feed")
    write_stream_file(
        create_polls_df(spark, [(3, 1, 9, "Completed"), (4, 4, 9, "Completed")]),
        f"{output}/feed",
    )
    assert collect_sorted_rows(
        PromotionJob(runs, output).catch_up(f"{output}/feed")
    ) == [
        (1, "a", 0.89, "Approved", "Creating"),
        (4, None, None, None, "Not deployed"),
    ]
    assert collect_sorted_rows(
        PromotionJob(runs, output).registry.serving(), "endpoint", "run_name"
    ) == [("team-deployed", "a")]


@pytest.mark.parametrize("max_group_rows", [1_000, 5])
def test_champion_challenger_matches_sequential_replay(
    spark, monkeypatch, max_group_rows
):
    monkeypatch.setattr(groups, "MAX_GROUP_ROWS", max_group_rows)
    objectives = [1.0, None, 0.9, 0.8, 0.8, None, 0.85, 0.3, 0.3, 0.2]
    champion = (None, None)
    expected = []
    for package_id, objective in enumerate(objectives):
        promoted = objective is not None and objective < (champion[1] or 0.9)
        expected.append((package_id, *champion, promoted))
        champion = (package_id, objective) if promoted else champion
    packages_df = create_packages_df(
        spark, [(i, f"r{i}", i // 3, "Rejected") for i in range(len(objectives))]
    )
    objectives_df = make_df(
        spark,
        "run_name string, objective double",
        [(f"r{i}", value) for i, value in enumerate(objectives)],
    )
    result_df = replay_champion_challenger(packages_df, objectives_df)
    assert (
        collect_sorted_rows(
            result_df, "package_id", "champion_id", "champion_objective", "promoted"
        )
        == expected
    )


def test_requests_resolve_to_latest_approved_package(spark):
    packages = [
        (1, "a", 2, "Approved"),
        (2, None, 2, "Approved"),
        (3, "c", 3, PENDING),
        (4, "d", 5.5, "Approved"),
    ]
    requests_df = make_scoring_requests(
        spark, [(second, None, None) for second in (1, 2, 5, 5, 7)]
    )
    assert collect_sorted_rows(
        resolve_serving_models(requests_df, create_packages_df(spark, packages)).drop(
            "endpoint"
        )
    ) == [
        (1, None, None, None),
        (2, 2, None, 0),
        (5, 2, None, 3),
        (7, 4, "d", 1),
    ]


def test_hyperparameter_effects_use_exact_medians_and_inclusive_lower_bounds(spark):
    rng = random.Random(7)
    quarter_by_eta = {0.0: 1, 0.25: 2, 0.74: 3, 1.0: 4}
    maes_by_eta = {
        eta: [rng.randrange(6) / 4 for _ in range(3 + quarter)]
        for eta, quarter in quarter_by_eta.items()
    }
    rows = [
        run(f"{eta}-{i}", 1, mae, eta=eta)
        for eta in maes_by_eta
        for i, mae in enumerate(maes_by_eta[eta])
    ]
    rows += [run(f"odd-{eta}", 1, eta=eta) for eta in (None, math.nan, 1.01)]
    effects_df = searches.compute_hyperparameter_effects(
        make_df(spark, RUNS_SCHEMA, rows)
    ).where("parameter = 'eta'")
    expected = [
        (quarter, statistics.median(maes_by_eta[eta]))
        for eta, quarter in quarter_by_eta.items()
    ]
    assert collect_sorted_rows(effects_df, "quarter", "median_mae") == expected


def test_flags_name_collision_for_searches_launched_in_same_second(spark):
    rows = [
        run("a", 1, start=0.9),
        run("b", 1, start=60),
        run("c", 2, start=0.1),
        run("d", 3, start=1),
    ]
    assert collect_sorted_rows(
        searches.build_launch_records(make_df(spark, RUNS_SCHEMA, rows)),
        "run_name",
        "search_name",
        "name_clash",
    )[1:] == [
        ("b", "team-hptuning-20240601000000", True),
        ("c", "team-hptuning-20240601000000", True),
        ("d", "team-hptuning-20240601000001", False),
    ]


def test_search_limits_are_inclusive(spark):
    rows = [run(f"r{i}", 1, seconds=86_400, eta=1.0) for i in range(6)]
    rows += [run("slow", 2, seconds=86_400.5, eta=math.nan)]
    assert collect_sorted_rows(
        searches.find_limit_violations(make_df(spark, RUNS_SCHEMA, rows))
    ) == [
        ("r5", "budget", 1, 6.0),
        ("slow", "eta", 2, None),
        ("slow", "runtime", 2, 86_400.5),
    ]


def test_next_action_uses_latest_non_null_poll_status(spark, runs):
    polls = [
        (1, 1, 5, "InProgress"),
        *[(2, 1, 5, "Completed")] * 2,
        (3, 1, 9, None),
        (4, 5, 0, "Failed"),
    ]
    actions = collect_sorted_rows(
        searches.determine_next_actions(create_polls_df(spark, polls), runs),
        "search_id",
        "n_polls",
        "action",
        "n_trials",
    )
    assert (actions[0], actions[1], actions[-1]) == (
        (1, 3, "deploy", 3),
        (2, 0, "wait", 1),
        (5, 1, "halt", 0),
    )
