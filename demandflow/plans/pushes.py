"""Idempotent batch jobs for the change watcher. Events processed by an earlier run are skipped."""

from pyspark.sql import DataFrame

from demandflow.operators.pushes import (
    DEFAULT_ROUTING,
    Routing,
    get_distinct_targets,
    filter_invalid_events,
    parse_events,
    resolve_path_targets,
    build_replies,
)
from demandflow.sources.tables import AppendOnlyTable


def _append_to_log(df: DataFrame, path: str) -> DataFrame:
    log = AppendOnlyTable(df.sparkSession, path)
    log.append_new(df, ["event_id"])
    return log.read()


def parse_and_quarantine_events(events: DataFrame, output: str) -> DataFrame:
    """Parse the events, append the invalid ones to ``<output>/quarantine``, and return all parsed events."""
    parsed = parse_events(events)
    _append_to_log(filter_invalid_events(parsed), f"{output}/quarantine")
    return parsed


def dispatch_events(
    events: DataFrame, output: str, routing: Routing = DEFAULT_ROUTING
) -> DataFrame:
    """Append one row per routed path to ``<output>/dispatches``, then append to and return ``<output>/replies``."""
    parsed = parse_and_quarantine_events(events, output)
    _append_to_log(resolve_path_targets(parsed, routing), f"{output}/dispatches")
    return _append_to_log(build_replies(parsed, routing), f"{output}/replies")


def route_events(
    events: DataFrame, output: str, routing: Routing = DEFAULT_ROUTING
) -> DataFrame:
    """Append each event's distinct targets to ``<output>/routes`` and return that table."""
    return _append_to_log(
        get_distinct_targets(parse_events(events), routing), f"{output}/routes"
    )
