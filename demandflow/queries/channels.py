"""Queries over the CSV lines in the training input channels and in scoring requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from demandflow.operators import drift
from demandflow.placement import spread
from demandflow.plans.examples import scan_channels
from demandflow.plans.features import collapse_channels
from demandflow.schema import TRAIN
from demandflow.session import new_workspace_path
from demandflow.sources.channels import parse_lines, parse_requests
from demandflow.sources.inputs import read_table


def _read_channel_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "channel_lines")


def training_channel_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each channel line into a label and 17 features, or report why it was rejected."""
    return scan_channels(
        _read_channel_lines(spark, data_dir), new_workspace_path(spark, "scan")
    )


def single_file_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each channel's lines to a single file and summarize each output folder."""
    return collapse_channels(
        _read_channel_lines(spark, data_dir), new_workspace_path(spark, "single-file")
    )


def channel_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap between each validation file and the training channel."""
    return drift.compute_channel_overlap(_read_channel_lines(spark, data_dir))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the deciles of the label and each feature in both channels."""
    return drift.estimate_field_deciles(
        parse_lines(spread(_read_channel_lines(spark, data_dir)))
    )


def serving_feature_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training-serving skew per feature by comparing scoring requests with the training channel."""
    training_lines = parse_lines(
        spread(_read_channel_lines(spark, data_dir).where(col("channel") == TRAIN))
    )
    serving_lines = parse_requests(read_table(spark, data_dir, "score_requests"))
    return drift.compute_feature_skew(training_lines, serving_lines)
