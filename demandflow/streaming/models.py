"""Streaming jobs for the model lifecycle: promotion, scoring and error monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from demandflow.functions.metrics import APPROVAL_THRESHOLD
from demandflow.operators.evaluation import weekly_error
from demandflow.operators.registry import (
    get_completed_searches,
    deployment_status,
    resolve_serving_models,
)
from demandflow.plans.promotion import Registry
from demandflow.plans.scoring import Endpoint, StoredModels
from demandflow.schema import FEATURES
from demandflow.session import checkpoint
from demandflow.sources.channels import ACCEPTED, parse_requests
from demandflow.sources.models import ModelStore
from demandflow.sources.tables import AppendOnlyTable, VersionedOutput
from demandflow.sources.upserts import UpsertTable
from demandflow.streaming.runner import StreamJob

_PROMOTIONS_SCHEMA = "search_id bigint, run_name string, objective double, approval string, status string"
_LINE_COLUMNS = "request_id bigint, line_no int, endpoint string"
_WEEKLY_ERROR_SCHEMA = (
    "run_name string, week_start date, n_rows bigint, mae double, breach boolean"
)


class PromotionJob(StreamJob):
    """Evaluates each search's best run for promotion once, as soon as a poll reports the search as completed.

    The run is registered at the ``registry`` path, by default ``<output>/registry``, from where it can be served.
    """

    schema = "poll_id bigint, search_id bigint, polled_at timestamp, status string"

    def __init__(
        self,
        runs_df: DataFrame,
        output: str,
        threshold: float = APPROVAL_THRESHOLD,
        registry: str | None = None,
    ) -> None:
        super().__init__(runs_df.sparkSession, output)
        self._runs = runs_df
        self.registry = Registry(
            self.spark, registry or f"{output}/registry", threshold
        )
        self.table = AppendOnlyTable(
            self.spark, f"{output}/promotions", _PROMOTIONS_SCHEMA
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return get_completed_searches(stream_df)

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        promotions_df = self.registry.promote(
            self._runs.join(batch_df, "search_id", "left_semi")
        )
        self.table.append(
            batch_df.join(promotions_df, "search_id", "left").withColumn(
                "status", deployment_status()
            ),
            batch_id,
        )


class ScoringJob(StreamJob):
    """Scores each request once. Lines get no prediction in batches processed while the model is not approved."""

    schema = "request_id bigint, received_at timestamp, endpoint string, content_type string, body string"

    def __init__(
        self,
        spark: SparkSession,
        endpoint: Endpoint,
        output: str,
        n_features: int = len(FEATURES),
    ) -> None:
        super().__init__(spark, output)
        self._endpoint = endpoint
        self._n_features = n_features
        self.table = AppendOnlyTable(
            spark,
            f"{output}/predictions",
            f"{_LINE_COLUMNS}, validation_mae double, prediction double",
        )
        self.quarantine = AppendOnlyTable(
            spark,
            f"{output}/quarantine",
            f"{_LINE_COLUMNS}, status string, line string",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return parse_requests(stream_df, self._n_features)

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        is_accepted = col("status") == ACCEPTED
        self.quarantine.append(batch_df.where(~is_accepted), batch_id)
        predictions_df = self._endpoint.score(batch_df.where(is_accepted))
        self.table.append(
            predictions_df.withColumn(
                "validation_mae", lit(self._endpoint.validation_mae)
            ),
            batch_id,
        )


class EndpointServingJob(StreamJob):
    """Scores each request once, using its endpoint's latest approved model package as of the request time.

    The registry is reloaded for each batch, so a promotion or rejection takes effect in the next one. ``table``
    records every line with its package. Predictions are also written to ``<output>/predictions`` as CSV: request ID,
    line number, package ID and prediction. Unscored lines are quarantined in ``set_aside`` with their text and a reason.
    """

    schema = ScoringJob.schema

    def __init__(
        self,
        registry: Registry,
        model_store: ModelStore,
        output: str,
        n_features: int = len(FEATURES),
    ) -> None:
        super().__init__(model_store.spark, output)
        self._registry = registry
        self._models = StoredModels(model_store)
        self._n_features = n_features
        response_schema = (
            "status string, package_id bigint, run_name string, prediction double"
        )
        self.table = AppendOnlyTable(
            self.spark, f"{output}/answers", f"{_LINE_COLUMNS}, {response_schema}"
        )
        self.set_aside = AppendOnlyTable(
            self.spark,
            f"{output}/set_aside",
            f"{_LINE_COLUMNS}, reason string, line string",
        )
        self.predictions = VersionedOutput(self.spark, f"{output}/predictions")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return parse_requests(stream_df, self._n_features)

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        packages_df = resolve_serving_models(
            batch_df, self._registry.entries.read()
        ).select("request_id", "package_id", "run_name")
        results_df = self._models.score(
            checkpoint(batch_df.join(packages_df, "request_id"))
        )
        reason = when(col("status") == ACCEPTED, "no_model").otherwise(col("status"))
        self.set_aside.append(
            results_df.where("prediction IS NULL").withColumn("reason", reason),
            batch_id,
        )
        predictions_df = results_df.where("prediction IS NOT NULL").select(
            "request_id", "line_no", "package_id", "prediction"
        )
        self.predictions.add(predictions_df.write.csv, batch_id)
        self.table.append(results_df, batch_id)


class WeeklyErrorJob(StreamJob):
    """Maintains each run's weekly validation error. A late-arriving row updates its week's aggregate."""

    schema = "run_name string, channel string, id string, date date, value bigint, prediction double"
    output_mode = "update"

    def __init__(
        self, spark: SparkSession, output: str, threshold: float = APPROVAL_THRESHOLD
    ) -> None:
        super().__init__(spark, output)
        self._threshold = threshold
        self.table = UpsertTable(
            spark, f"{output}/weeks", _WEEKLY_ERROR_SCHEMA, ["run_name", "week_start"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return weekly_error(stream_df, self._threshold)

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df)
