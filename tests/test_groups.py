"""Tests for ordered per-group operations, with and without a skewed group too large for one task."""

import random

import pytest
from pyspark.sql.functions import col, count, desc

from demandflow.operators import groups
from demandflow.session import default_options
from tests.support import get_executed_plan, make_df, sort_rows, collect_sorted_rows

_random = random.Random(1)
SCHEMA = "name string, turn int, amount bigint"
ROWS = [
    (
        _random.choice(["hot"] * 8 + [None, None, "a", "b"]),
        turn,
        _random.choice([None, *range(-50, 50)]),
    )
    for turn in _random.sample(range(600), 600)
]


@pytest.fixture(params=[1_000, 20], ids=["small groups", "hot group"])
def table(spark, request, monkeypatch):
    monkeypatch.setattr(groups, "MAX_GROUP_ROWS", request.param)
    with default_options(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield make_df(spark, SCHEMA, ROWS)


@pytest.mark.parametrize("total", [sum, min, max])
def test_aggregates_over_preceding_rows(table, total):
    expected = []
    for name, turn, amount in ROWS:
        preceding_amounts = [
            row[2]
            for row in ROWS
            if row[0] == name and row[1] < turn and row[2] is not None
        ]
        expected.append(
            (
                name,
                turn,
                amount,
                total(preceding_amounts) if preceding_amounts else None,
            )
        )
    result = groups.with_preceding_aggregate(
        table, "before", total.__name__, col("amount"), ["name"], ["turn"]
    )
    assert collect_sorted_rows(result) == sort_rows(expected)


def test_row_number_supports_descending_order(table):
    expected = [
        (name, turn, sum(row[0] == name and row[1] > turn for row in ROWS))
        for name, turn, _ in ROWS
    ]
    result = groups.with_row_number(
        table, "position", ["name"], [desc("turn")], start=0
    )
    assert collect_sorted_rows(result, "name", "turn", "position") == sort_rows(
        expected
    )
    assert ("_slice" in get_executed_plan(result)) == (groups.MAX_GROUP_ROWS == 20)


def test_top_k_applies_limit_before_shuffle(spark):
    result = groups.top(make_df(spark, SCHEMA, ROWS), ["name"], ["turn"], 2)
    hot_key_turns = sorted(turn for name, turn, _ in ROWS if name == "hot")
    assert collect_sorted_rows(result.where("name = 'hot'"), "place", "turn") == [
        (1, hot_key_turns[0]),
        (2, hot_key_turns[1]),
    ]
    assert ", 2, Partial" in get_executed_plan(result)


def test_keeps_latest_row_even_with_null_values(spark):
    df = make_df(spark, SCHEMA, [("a", 1, 5), ("a", 2, None), (None, 1, 7)])
    result = groups.latest(df, ["name"], ["turn"], count("*").alias("n"))
    assert collect_sorted_rows(result) == [(None, 1, 7, 1), ("a", 2, None, 2)]
