"""Queries over code repository push events."""

from pyspark.sql import DataFrame, SparkSession

from demandflow.operators.pushes import (
    compute_event_sizes,
    explode_modified_paths,
    parse_events,
)
from demandflow.plans.pushes import (
    dispatch_events,
    route_events,
    parse_and_quarantine_events,
)
from demandflow.session import new_workspace_path
from demandflow.sources.inputs import read_table
from demandflow.streaming.pushes import PushRoutingJob


def _read_push_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "push_events")


def push_parse_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's commit and path counts, or the reason it was quarantined."""
    return compute_event_sizes(
        parse_and_quarantine_events(
            _read_push_events(spark, data_dir), new_workspace_path(spark, "pushes")
        )
    )


def push_modified_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid events into one row per modified path, with its position in the event."""
    return explode_modified_paths(
        parse_events(_read_push_events(spark, data_dir))
    ).drop("received_at")


def push_route_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routing table of distinct build targets per event."""
    return route_events(
        _read_push_events(spark, data_dir), new_workspace_path(spark, "routes")
    )


def push_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dispatch each event and return its stored response and dispatched targets."""
    return dispatch_events(
        _read_push_events(spark, data_dir), new_workspace_path(spark, "dispatch")
    )


def stream_push_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all push events and return the build target for each routed path."""
    return PushRoutingJob(spark, new_workspace_path(spark, "push-routing")).backfill(
        _read_push_events(spark, data_dir)
    )
