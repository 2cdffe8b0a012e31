"""Streaming job that routes push events to build targets."""

from pyspark.sql import DataFrame, SparkSession

from demandflow.functions.payloads import PARSER_OPTIONS
from demandflow.operators.pushes import (
    DEFAULT_ROUTING,
    Routing,
    filter_invalid_events,
    parse_events,
    resolve_path_targets,
)
from demandflow.sources.tables import AppendOnlyTable
from demandflow.streaming.runner import StreamJob

_ROUTES_SCHEMA = (
    "event_id bigint, commit_no int, path_no int, received_at timestamp, target string"
)


class PushRoutingJob(StreamJob):
    """Routes each push event to its build targets exactly once, regardless of late arrival or redelivery."""

    schema = "event_id bigint, received_at timestamp, body string"
    options = PARSER_OPTIONS

    def __init__(
        self, spark: SparkSession, output: str, routing: Routing = DEFAULT_ROUTING
    ) -> None:
        super().__init__(spark, output)
        self._routing = routing
        self.table = AppendOnlyTable(spark, f"{output}/routes", _ROUTES_SCHEMA)
        self.quarantine = AppendOnlyTable(
            spark, f"{output}/quarantine", f"{self.schema}, problem string"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return parse_events(stream_df)

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        self.quarantine.append(filter_invalid_events(batch_df), batch_id)
        self.table.append(resolve_path_targets(batch_df, self._routing), batch_id)
