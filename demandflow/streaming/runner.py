"""Base class for jobs that read file streams with explicit schemas and process them in micro-batches."""

import math
from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from demandflow.session import cores, default_options, new_workspace_path
from demandflow.sources.files import ScratchFolder
from demandflow.sources.tables import AppendOnlyTable
from demandflow.sources.upserts import UpsertTable

# Late data is always accepted, so state is never evicted. Use RocksDB to keep it on disk instead of the heap.
_STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Updates ``table`` from a stream with a declared ``schema``, checkpointing to ``<output>/checkpoint``."""

    schema: str
    table: AppendOnlyTable | UpsertTable
    output_mode = "append"
    options: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark = spark
        self.output = output

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's stateful streaming transformations, if any."""
        return stream_df

    @abstractmethod
    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one prepared micro-batch. After a restart, the last batch may be replayed with the same ID."""

    def read(self, input_dir: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream Parquet files as they land in ``input_dir``."""
        reader = self.spark.readStream.schema(self.schema)
        return (
            reader.option("maxFilesPerTrigger", files_per_batch)
            if files_per_batch
            else reader
        ).parquet(input_dir)

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a ``trigger_interval`` such as ``"1 minute"``, or with ``availableNow`` by default."""
        options = {**_STATE_OPTIONS, **self.options}
        if self.spark.sparkContext.master.startswith("local"):
            options["spark.sql.shuffle.partitions"] = str(cores(self.spark))
        with default_options(self.spark, options):
            writer = (
                self.prepare(stream_df)
                .writeStream.foreachBatch(self._handle_staged)
                .outputMode(self.output_mode)
            )
            writer = (
                writer.trigger(processingTime=trigger_interval)
                if trigger_interval
                else writer.trigger(availableNow=True)
            )
            return writer.option(
                "checkpointLocation", f"{self.output}/checkpoint"
            ).start()

    def catch_up(self, input_dir: str, files_per_batch: int | None = None) -> DataFrame:
        """Process all unprocessed files in ``input_dir`` and return the output table."""
        self.start(self.read(input_dir, files_per_batch)).awaitTermination()
        return self.table.read()

    def backfill(self, source_df: DataFrame, n_batches: int = 3) -> DataFrame:
        """Backfill a new table by streaming all rows of ``source_df`` in about ``n_batches`` micro-batches."""
        staging_dir = new_workspace_path(self.spark, "backfill")
        source_df.write.option(
            "maxRecordsPerFile", math.ceil(source_df.count() / n_batches)
        ).parquet(staging_dir)
        n_files = self.spark.read.format("binaryFile").load(staging_dir).count()
        return self.catch_up(staging_dir, math.ceil(n_files / n_batches))

    def _handle_staged(self, batch_df: DataFrame, batch_id: int) -> None:
        """Materialize the batch once, committing its state, then read it back in the job's session for ``handle``.

        Adaptive query execution is disabled in a stateful stream's session, so joins run there could not split
        skewed partitions.
        """
        staging_dir = ScratchFolder(self.spark, "batch")
        try:
            batch_df.write.parquet(staging_dir.path)
            self.handle(
                self.spark.read.schema(batch_df.schema).parquet(staging_dir.path),
                batch_id,
            )
        finally:
            staging_dir.remove()
