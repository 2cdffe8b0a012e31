"""Versioned Parquet tables with atomic commits.

Every write goes to a new version directory, ``v00000001``, ``v00000002`` and so on, and becomes visible only
once its ``_COMPLETE`` marker exists. Nothing is overwritten or deleted, so writes never affect concurrent
readers and a table can be rewritten from its own rows. Concurrent writers to one table are not supported.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from demandflow.sources.files import Folder

_COMMIT_MARKER = "_COMPLETE"
_VERSION_GLOB = "v" + "[0-9]" * 8


class VersionedOutput:
    """Manages the version directories of one output, in any file format."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)

    def complete(self, suffix: str = "*") -> Iterator[str]:
        """Yield the paths of the committed versions, newest first."""
        markers = self.folder.find(f"{_VERSION_GLOB}{suffix}/{_COMMIT_MARKER}")
        return (f"{self.folder.path}/{marker.split('/')[0]}" for marker in markers)

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return any(self.complete())

    def latest(self) -> str:
        """Return the path of the latest committed version."""
        for path in self.complete():
            return path
        raise FileNotFoundError(f"{self.folder.path} holds no complete output")

    @contextmanager
    def publish(self, suffix: str = "") -> Iterator[str]:
        """Yield the path of the next version, and commit it if the block succeeds."""
        last_version = next(self.folder.find(f"{_VERSION_GLOB}*"), "v0")
        next_version = f"v{int(last_version[1:9]) + 1:08d}{suffix}"
        yield f"{self.folder.path}/{next_version}"
        self.folder.make_marker(f"{next_version}/{_COMMIT_MARKER}")

    def add(self, write_fn: Callable[[str], None], batch: int | None = None) -> None:
        """Call ``write_fn`` with a new version's path and commit it. Idempotent when a ``batch`` ID is given."""
        suffix = "" if batch is None else f"-batch-{batch}"
        if not suffix or not any(self.complete(suffix)):
            with self.publish(suffix) as path:
                write_fn(path)


class _VersionedParquetTable(VersionedOutput):
    """Base class for versioned Parquet tables. With a declared schema, a table with no commits reads as empty."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str | StructType | None = None
    ) -> None:
        super().__init__(spark, path)
        self._declared = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        self._schema = self._declared

    def _conform(self, df: DataFrame) -> DataFrame:
        if self._declared:
            return df.select(*self._declared.names).to(self._declared.toNullable())
        self._schema = df.schema
        return df

    def _read(self, paths: Sequence[str]) -> DataFrame:
        if paths:
            return (
                self.spark.read.schema(self._schema)
                if self._schema
                else self.spark.read
            ).parquet(*paths)
        if not self._schema:
            raise FileNotFoundError(f"{self.folder.path} holds no complete output")
        return self.spark.createDataFrame([], self._schema).limit(0)


class SnapshotTable(_VersionedParquetTable):
    """A table where each write is a full snapshot that replaces the previous one."""

    def read(self) -> DataFrame:
        """Read the latest committed snapshot."""
        return self._read(list(islice(self.complete(), 1)))

    def write(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write a new snapshot and read it back."""
        with self.publish() as path:
            self._conform(df).write.partitionBy(*partition_by).parquet(path)
        return self.read()


class AppendOnlyTable(_VersionedParquetTable):
    """A table where each write appends rows."""

    def read(self) -> DataFrame:
        """Read the rows of all committed writes."""
        return self._read(list(self.complete()))

    def n_writes(self) -> int:
        """Return the number of committed writes."""
        return sum(1 for _ in self.complete())

    def append(self, df: DataFrame, batch: int | None = None) -> None:
        """Append rows. Idempotent when a ``batch`` ID is given: an already committed batch is skipped."""
        self.add(self._conform(df).write.parquet, batch)

    def append_new(self, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Append the rows whose key is not already in the table. ``key_columns`` must not contain nulls."""
        if self.exists():
            df = df.join(self.read(), list(key_columns), "left_anti").select(
                *df.columns
            )
        self.append(df)


class PartitionedTable(_VersionedParquetTable):
    """A table with dynamic partition overwrite: a write replaces only the partitions present in its data.

    ``partition_expr`` derives a row's partition from its columns. Its values must be non-null and safe
    as directory names, with a cardinality low enough to list.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        partition_expr: Column,
    ) -> None:
        super().__init__(spark, path, schema)
        self._partition = partition_expr

    def paths(self) -> dict[str, str]:
        """Map each partition to its directory in the latest committed version that contains it."""
        committed_paths = set(self.complete())
        partition_paths: dict[str, str] = {}
        for partition_dir in self.folder.find(f"{_VERSION_GLOB}/part=*"):
            version, partition = partition_dir.split("/part=")
            if f"{self.folder.path}/{version}" in committed_paths:
                partition_paths.setdefault(
                    partition, f"{self.folder.path}/{partition_dir}"
                )
        return partition_paths

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the given partitions, or all partitions by default."""
        partition_paths = self.paths()
        selected_partitions = (
            partition_paths.keys()
            if partitions is None
            else partition_paths.keys() & set(partitions)
        )
        return self._read(
            [partition_paths[partition] for partition in sorted(selected_partitions)]
        )

    def replace_partitions(self, df: DataFrame) -> None:
        """Atomically replace the partitions present in ``df``."""
        with self.publish() as path:
            self._conform(df).withColumn("part", self._partition).write.partitionBy(
                "part"
            ).parquet(path)
