"""Headerless CSV format shared by feature engineering, training and scoring. Fields are identified by position."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    concat_ws,
    expr,
    get,
    isnull,
    lit,
    pmod,
    size,
    split,
    when,
    xxhash64,
)

from demandflow.functions.text import (
    BYTE_ORDER_MARK,
    is_numeric_line,
    parse_numeric_line,
    format_plain_decimal,
    split_lines,
)
from demandflow.schema import FEATURES, TRAIN, VALIDATION
from demandflow.session import concurrent_output_writers
from demandflow.sources.files import Folder

# The directory of each training channel, and the only content type that scoring accepts.
CHANNEL_FOLDERS = {TRAIN: "train-data", VALIDATION: "val-data"}
CONTENT_TYPE = "text/csv"

ACCEPTED = "accepted"

_MARKER, _FEATURE_LIST = "_COMPLETE", "_FEATURES"
_MAX_FEATURE_LIST_BYTES = 1 << 20


def _field_type(column: str) -> str:
    """Return a column's Spark SQL type: bigint for unit counts, double for category codes and the price."""
    return "bigint" if column == "value" or column.startswith("lag_") else "double"


def to_csv_line(*columns: str) -> Column:
    """Serialize the given label and feature columns as a CSV line. Nulls become empty fields."""

    def format_field(column: str) -> Column:
        is_double = _field_type(column) == "double"
        return (
            format_plain_decimal(col(column))
            if is_double
            else col(column).cast("string")
        )

    return concat_ws(
        ",", *(coalesce(format_field(column), lit("")) for column in columns)
    )


def parse_lines(lines_df: DataFrame, n_features: int = len(FEATURES)) -> DataFrame:
    """Parse each ``line`` into ``label`` and ``features``, or record its validation error in ``problem``."""
    line, n_fields = col("line"), 1 + n_features
    error_reason = (
        when(is_numeric_line(line, n_fields), when(line.startswith(","), "no_label"))
        .when(line.isNull() | (line == ""), "empty")
        .when(size(split(line, ",")) != n_fields, "field_count")
        .otherwise("not_numeric")
    )
    return (
        lines_df.withColumn("problem", error_reason)
        .withColumn("numbers", when(isnull("problem"), parse_numeric_line(line)))
        .withColumns(
            {"label": get("numbers", 0), "features": F.slice("numbers", 2, n_features)}
        )
        .drop("numbers")
    )


def parse_requests(
    requests_df: DataFrame, n_features: int = len(FEATURES)
) -> DataFrame:
    """Deduplicate scoring requests by ID and return one row per non-empty line, with ``status`` and ``features``.

    Each line is ``accepted`` or ``malformed``. A non-CSV or empty request produces a single ``refused``
    row with ``line_no`` 0 and the request body in ``line``.
    """
    lines = split_lines(col("body"))
    is_valid_request = (col("content_type") == CONTENT_TYPE) & (array_max(lines) != "")
    exploded_df = (
        requests_df.dropDuplicates(["request_id"])
        .select(
            "request_id",
            "received_at",
            "endpoint",
            when(is_valid_request, None).otherwise(col("body")).alias("refused_body"),
            when(is_valid_request, lines).alias("lines"),
        )
        .selectExpr("* EXCEPT (lines)", "posexplode_outer(lines) AS (position, line)")
    )
    line = col("line")
    status = when(line.isNull(), "refused").when(
        is_numeric_line(line, n_features), ACCEPTED
    )
    return (
        exploded_df.where("line IS DISTINCT FROM ''")
        .withColumn("status", status.otherwise("malformed"))
        .select(
            "request_id",
            expr("coalesce(position + 1, 0) AS line_no"),
            "received_at",
            "endpoint",
            "status",
            coalesce(line, "refused_body").alias("line"),
            when(col("status") == ACCEPTED, parse_numeric_line(line)).alias("features"),
        )
    )


class ChannelFolders:
    """Manages ``<output>/train-data`` and ``<output>/val-data``, the stable paths that external trainers read.

    An export is staged in ``<output>/_exports/<id>``. Once fully written, it is swapped with the previous export,
    which is archived there under ``superseded``. The ``<output>/_COMPLETE`` marker is absent during the swap, and
    ``train-data`` is the first directory moved out and the last moved in, so two exports are never mixed.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, output)

    def paths(self) -> dict[str, str]:
        """Return each channel's directory, raising if no export is committed."""
        if not self._folder.has(_MARKER):
            raise FileNotFoundError(f"{self._folder.path} holds no complete export")
        return {
            channel: f"{self._folder.path}/{folder}"
            for channel, folder in CHANNEL_FOLDERS.items()
        }

    def features(self) -> list[str]:
        """Return the feature names in the order they follow the label in each line."""
        self.paths()
        return (
            self._folder.read_start(_FEATURE_LIST, _MAX_FEATURE_LIST_BYTES)
            .decode()
            .split(",")
        )

    def write(
        self,
        lines_df: DataFrame,
        files_per_channel: int | None = None,
        features: Sequence[str] = FEATURES,
    ) -> None:
        """Replace the export, writing each row's ``line`` to the directory of its ``channel``.

        By default each task writes its own files, with no shuffle. Set ``files_per_channel`` for trainers
        that need a fixed file count; the data is then repartitioned to one task per file.
        """
        if files_per_channel is not None:
            lines_df = _repartition_by_output_file(lines_df, files_per_channel)
        staging_dir = self._stage(lines_df)
        if files_per_channel is not None and self._starts_with_mark(staging_dir):
            # At the start of a file, a line's leading U+FEFF would be misread as a byte order mark.
            staging_dir = self._stage(
                lines_df.sortWithinPartitions(
                    "channel", col("line").startswith(BYTE_ORDER_MARK)
                )
            )
        self._folder.write_file(
            f"{staging_dir}/{_FEATURE_LIST}", ",".join(features).encode()
        )

        staged_names = {
            folder: f"channel={channel}" for channel, folder in CHANNEL_FOLDERS.items()
        } | {_FEATURE_LIST: _FEATURE_LIST}
        for name in filter(self._folder.has, [_MARKER, *staged_names]):
            self._folder.make_folder(f"{staging_dir}/superseded")
            self._folder.rename(name, f"{staging_dir}/superseded/{name}")
        for name, staged_name in reversed(staged_names.items()):
            self._folder.rename(f"{staging_dir}/{staged_name}", name)
        self._folder.make_marker(_MARKER)

    def _stage(self, lines_df: DataFrame) -> str:
        staging_dir = f"_exports/{uuid.uuid4().hex}"
        with concurrent_output_writers(self._spark, len(CHANNEL_FOLDERS)):
            writer = lines_df.select("channel", "line").write.partitionBy("channel")
            writer.text(
                f"{self._folder.path}/{staging_dir}", compression="none", lineSep="\n"
            )
        for channel in CHANNEL_FOLDERS:
            self._folder.make_folder(f"{staging_dir}/channel={channel}")
        return staging_dir

    def _starts_with_mark(self, staging_dir: str) -> bool:
        bom = BYTE_ORDER_MARK.encode()
        return any(
            self._folder.read_start(file, len(bom)) == bom
            for file in self._folder.find(f"{staging_dir}/*/part-*")
        )

    def _read(self, read_fn: Callable[[str], DataFrame]) -> DataFrame:
        train_df, validation_df = (
            read_fn(path).select(
                lit(channel).alias("channel"),
                lit(CHANNEL_FOLDERS[channel]).alias("folder"),
                "*",
            )
            for channel, path in self.paths().items()
        )
        return train_df.union(validation_df)

    def read_lines(self) -> DataFrame:
        """Read every raw ``line`` with its channel, folder, file name and file size.

        ``line_id`` is a content hash, so it does not depend on file layout or partitioning.
        """
        lines_df = self._read(
            lambda path: self._spark.read.text(path).selectExpr(
                "_metadata.file_name", "_metadata.file_size", "value AS line"
            )
        )
        return lines_df.withColumn("line_id", xxhash64("line"))

    def read_rows(self) -> DataFrame:
        """Read the label and features of every line as typed columns, with its ``channel`` and ``folder``."""
        schema = ", ".join(
            f"{column} {_field_type(column)}" for column in ("value", *self.features())
        )
        return self._read(
            lambda path: self._spark.read.csv(path, schema, mode="FAILFAST")
        )


def _repartition_by_output_file(
    lines_df: DataFrame, files_per_channel: int
) -> DataFrame:
    if files_per_channel < 1:
        raise ValueError(f"A channel needs at least one file, not {files_per_channel}")
    # Hash the whole row so that duplicate lines are distributed across files by their keys.
    channel_offset = when(col("channel") == TRAIN, 0).otherwise(files_per_channel)
    partition_id = (
        channel_offset + pmod(xxhash64(*lines_df.columns), lit(files_per_channel))
    ).cast("int")
    assigned_df = lines_df.where(col("channel").isin(*CHANNEL_FOLDERS)).select(
        "channel", "line", partition_id.alias("file_no")
    )
    return assigned_df.repartitionById(
        len(CHANNEL_FOLDERS) * files_per_channel, "file_no"
    )
