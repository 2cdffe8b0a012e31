"""Tests for push event routing. All webhook bodies, including the malformed ones, are synthetic."""

import json

from demandflow.functions.text import BYTE_ORDER_MARK
from demandflow.operators.pushes import Routing, explode_modified_paths, parse_events
from demandflow.plans.pushes import dispatch_events, route_events
from demandflow.sources.tables import AppendOnlyTable
from demandflow.streaming.pushes import PushRoutingJob
from tests.support import (
    write_stream_file,
    make_df,
    make_timestamp,
    collect_sorted_rows,
)

PATHS = [
    "lambdaA/x",
    "Lambda/z",
    "docs/lambda.md",
    "lambda.py",
    'lambda "é\\/x',
    "/lambda",
    "lambdaA/x",
]
COMMITS = [
    {"modified": PATHS[:3], "added": ["lambdaB/x"]},
    {"modified": []},
    {"modified": PATHS[3:]},
]
PUSH_PAYLOAD = json.dumps({"commits": COMMITS})
EXPECTED_FOLDERS = ["lambdaA", "docs", 'lambda "é\\', "", "lambdaA"]

WEBHOOK_BODIES = [
    None,
    "",
    " ",
    "null",
    "7",
    '"text"',
    "[]",
    "{}",
    "{},{}",
    '{}],[{"commits":[]}',
    "payload=%7B%7D",
    "{'commits':[]}",
    BYTE_ORDER_MARK + '{"commits":[]}',
    '\n {"commits" : [ ] }\t',
    '{"commits":[]} trailing',
    '{"commits":[],}',
    '{"commits":[],"n":NaN}',
    '{"commits":[],"n":01}',
    '{"commits":[],"t":"\t"}',
    '{"commits":[],"_corrupt_record":"x"}',
    '{"Commits":[]}',
    '{"commit\\u0073":[]}',
    '{"commits":null}',
    '{"commits":"[]"}',
    '{"commits":{"modified":[]}}',
    '{"commits":[null]}',
    '{"commits":[7,{"commits":[]}]}',
    '{"commits":["{\\"modified\\":[]}"]}',
    '{"commits":[{}]}',
    '{"commits":[{"modified":"[]"}]}',
    '{"commits":[{"modified":["a",7]}]}',
    '{"commits":[{"modified":["a",null]}]}',
    '{"commits":[{"modified":[["a"]]}]}',
    '{"commits":[{"modified":["a"],"id":1,"id":2}]}',
    '{"commits":7,"commits":[{"modified":7,"modified":["a"]}]}',
    '{"commits":[],"commits":7}',
    *(PUSH_PAYLOAD[:length] for length in range(1, len(PUSH_PAYLOAD) + 1)),
]


def create_events_df(spark, events):
    return make_df(
        spark,
        PushRoutingJob.schema,
        [(event_id, make_timestamp(event_id), body) for event_id, body in events],
    )


def classify_push_body(body):
    try:
        payload = json.loads("{}" if body is None else body, parse_constant=int)
    except ValueError:
        return "bad_json", None
    if not isinstance(payload, dict):
        return "not_object", None
    if not isinstance(payload.get("commits"), list):
        return "no_commits", None
    paths_per_commit = [
        commit.get("modified") if isinstance(commit, dict) else None
        for commit in payload["commits"]
    ]
    if all(
        isinstance(paths, list) and all(isinstance(path, str) for path in paths)
        for paths in paths_per_commit
    ):
        return None, paths_per_commit
    return "bad_commit", None


def test_parse_events_matches_strict_json_parser(spark):
    parsed_rows = parse_events(
        create_events_df(spark, enumerate(WEBHOOK_BODIES))
    ).collect()
    actual = {
        WEBHOOK_BODIES[row.event_id]: (row.problem, row.commits) for row in parsed_rows
    }
    assert actual == {body: classify_push_body(body) for body in WEBHOOK_BODIES}


def test_explode_modified_paths_preserves_positions(spark):
    paths_df = explode_modified_paths(
        parse_events(create_events_df(spark, [(1, PUSH_PAYLOAD), (1, PUSH_PAYLOAD)]))
    )
    assert collect_sorted_rows(paths_df, "commit_no", "path_no", "matches", "folder")[
        1:4
    ] == [
        (1, 2, False, "Lambda"),
        (1, 3, True, "docs"),
        (3, 1, True, None),
    ]


def test_dispatch_is_idempotent_on_rerun(spark, output, stopped_at):
    with stopped_at("replies"):
        dispatch_events(create_events_df(spark, [(1, PUSH_PAYLOAD), (2, "{")]), output)
    replies_df = dispatch_events(
        create_events_df(spark, [(1, PUSH_PAYLOAD), (2, "{"), (3, '{"commits":[]}')]),
        output,
    )
    valid_row, invalid_row, empty_push_row = sorted(replies_df.collect())
    assert valid_row.targets == [f"retail-{folder}" for folder in EXPECTED_FOLDERS]
    assert (
        json.loads(valid_row.reply)
        == valid_row.message
        == "Modified project in repo:" + "; ".join(EXPECTED_FOLDERS)
    )
    assert invalid_row == (2, False, None, None, None, None)
    assert empty_push_row == (
        3,
        True,
        [],
        200,
        "Modified project in repo:",
        '"Modified project in repo:"',
    )
    assert AppendOnlyTable(spark, f"{output}/dispatches").read().count() == len(
        EXPECTED_FOLDERS
    )
    assert collect_sorted_rows(
        AppendOnlyTable(spark, f"{output}/quarantine").read(), "event_id", "body"
    ) == [(2, "{")]


def test_route_events_deduplicates_targets_and_applies_routing_config(spark, output):
    routes_df = route_events(
        create_events_df(spark, [(1, PUSH_PAYLOAD)]),
        output,
        Routing(token="x", prefix="build:"),
    )
    assert collect_sorted_rows(routes_df, "target_no", "target", "n_paths") == [
        (1, "build:lambdaA", 2),
        (2, f"build:{EXPECTED_FOLDERS[2]}", 1),
    ]


def test_stream_routes_each_event_once_across_restart(spark, output, stopped_at):
    write_stream_file(
        create_events_df(spark, [(900_000, PUSH_PAYLOAD), (2, "{")]), f"{output}/feed"
    )
    with stopped_at("routes"):
        PushRoutingJob(spark, output).catch_up(f"{output}/feed")
    write_stream_file(
        create_events_df(
            spark,
            [
                (900_000, PUSH_PAYLOAD),
                (2, "{"),
                (1, '{"commits":0,' + PUSH_PAYLOAD[1:]),
            ],
        ),
        f"{output}/feed",
    )
    job = PushRoutingJob(spark, output)
    routes_df = job.catch_up(f"{output}/feed")
    assert collect_sorted_rows(routes_df.groupBy("event_id").count()) == [
        (1, len(EXPECTED_FOLDERS)),
        (900_000, len(EXPECTED_FOLDERS)),
    ]
    assert collect_sorted_rows(job.quarantine.read(), "event_id", "problem") == [
        (2, "bad_json")
    ]
