"""Route repository push events to the projects that need to be rebuilt.

All operators also support streaming input. They only return DataFrames and never trigger a build.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    expr,
    flatten,
    isnull,
    lit,
    row_number,
    substring_index,
    to_json,
    transform,
    when,
)

from demandflow.functions.payloads import (
    PARSER_OPTIONS,
    extract_modified_paths,
    parse_document,
    get_payload_error,
)
from demandflow.placement import spread
from demandflow.session import checkpoint, default_options

# Status code of the reply to a push, and the prefix and separator for its list of modified folders.
REPLY_STATUS = 200
REPLY_PREFIX = "Modified project in repo:"
REPLY_SEPARATOR = "; "


@dataclass(frozen=True)
class Routing:
    """Routes modified paths that contain ``token`` and are inside a folder to ``<prefix><top folder>``."""

    token: str = "lambda"
    prefix: str = "retail-"

    def is_routed(self, path: Column) -> Column:
        """Return whether a path maps to a build target."""
        return path.contains(self.token) & path.contains("/")

    def target(self, path: Column) -> Column:
        """Return the build target for a routed path."""
        return concat(lit(self.prefix), top_folder(path))


DEFAULT_ROUTING = Routing()


def top_folder(path: Column) -> Column:
    """Return a path's top-level folder, or null for a file in the repository root."""
    return when(path.contains("/"), substring_index(path, "/", 1))


def parse_events(events: DataFrame) -> DataFrame:
    """Parse and deduplicate events. Valid events get ``commits``, the modified paths of each commit.

    Invalid events get a ``problem`` and keep their ``body``. Parsing comes first so that deduplication shuffles
    paths instead of full payloads. Batch input is parsed eagerly; a stream must run with ``PARSER_OPTIONS``.
    """
    if events.isStreaming:
        return _parse_payloads(events)
    with default_options(events.sparkSession, PARSER_OPTIONS):
        return checkpoint(_parse_payloads(spread(events)))


def _parse_payloads(events: DataFrame) -> DataFrame:
    document = col("document")
    is_valid = isnull("problem")
    return (
        events.withColumn("document", parse_document(coalesce("body", lit("{}"))))
        .withColumn("problem", get_payload_error(document))
        .select(
            "event_id",
            "received_at",
            "problem",
            when(is_valid, extract_modified_paths(document)).alias("commits"),
            when(~is_valid, col("body")).alias("body"),
        )
        .dropDuplicates(["event_id"])
    )


def filter_invalid_events(parsed_events: DataFrame) -> DataFrame:
    """Return the events with invalid payloads, including their ``problem`` and ``body``."""
    return parsed_events.where("problem IS NOT NULL").drop("commits")


def compute_event_sizes(parsed_events: DataFrame) -> DataFrame:
    """Return each event's commit and modified path counts, or its ``problem`` if it is invalid."""
    return parsed_events.selectExpr(
        "event_id",
        "problem",
        "array_size(commits) AS n_commits",
        "array_size(flatten(commits)) AS n_paths",
    )


def explode_modified_paths(
    parsed_events: DataFrame, routing: Routing = DEFAULT_ROUTING
) -> DataFrame:
    """Explode valid events into one row per modified path, with 1-based positions. Duplicates are kept."""
    return (
        parsed_events.selectExpr(
            "event_id", "received_at", "posexplode(commits) AS (commit_index, paths)"
        )
        .selectExpr("* EXCEPT (paths)", "posexplode(paths) AS (path_index, path)")
        .select(
            "event_id",
            "received_at",
            expr("commit_index + 1 AS commit_no"),
            expr("path_index + 1 AS path_no"),
            "path",
            col("path").contains(routing.token).alias("matches"),
            top_folder(col("path")).alias("folder"),
        )
    )


def resolve_path_targets(
    parsed_events: DataFrame, routing: Routing = DEFAULT_ROUTING
) -> DataFrame:
    """Return one row per routed path, with its ``target``."""
    path = col("path")
    routed_paths = explode_modified_paths(parsed_events, routing).where(
        routing.is_routed(path)
    )
    return routed_paths.select(
        "event_id",
        "commit_no",
        "path_no",
        "received_at",
        routing.target(path).alias("target"),
    )


def build_replies(
    parsed_events: DataFrame, routing: Routing = DEFAULT_ROUTING
) -> DataFrame:
    """Build each event's reply and its ordered ``targets``, one per routed path."""
    folders = array_join(transform("routed", top_folder), REPLY_SEPARATOR)
    return (
        parsed_events.withColumn(
            "routed", F.filter(flatten("commits"), routing.is_routed)
        )
        .select(
            "event_id",
            isnull("problem").alias("valid"),
            transform("routed", routing.target).alias("targets"),
            when(isnull("problem"), REPLY_STATUS).alias("status_code"),
            concat(lit(REPLY_PREFIX), folders).alias("message"),
        )
        .withColumn("reply", to_json(col("message").cast("variant")))
    )


def get_distinct_targets(
    parsed_events: DataFrame, routing: Routing = DEFAULT_ROUTING
) -> DataFrame:
    """Return each event's distinct targets with their path counts, numbered by first occurrence."""
    event_window = Window.partitionBy("event_id").orderBy("first_path")
    return (
        resolve_path_targets(parsed_events, routing)
        .groupBy("event_id", "target")
        .agg(
            expr("min(struct(commit_no, path_no)) AS first_path"),
            expr("int(count(*)) AS n_paths"),
        )
        .select(
            "event_id",
            "target",
            row_number().over(event_window).alias("target_no"),
            "n_paths",
        )
    )
