"""A merge-on-read table that supports upserts without rewriting the whole table for each batch."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from demandflow.operators.groups import latest
from demandflow.sources.tables import VersionedOutput

# Tiered compaction: every 8th write compacts the previous 7, every 64th the previous 63, and so on.
COMPACTION_INTERVAL = 8


class UpsertTable:
    """A table with one row per ``key``, using null-safe equality. The row with the highest ``order`` value is
    retained, with ties broken by the latest write.

    Each write has its own directory, and rows are deduplicated on read. Compaction rewrites a row about once
    per eightfold increase in the write count, and leaves at most seven directories to read per tier. These
    are derived from the write count, so the table's root directory is never listed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        order: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._path = path
        self._key = key
        self._order = [*order, "write_no"]
        self._schema = StructType.fromDDL(f"{schema}, write_no bigint")

    def _write(self, write_no: int) -> VersionedOutput:
        return VersionedOutput(self._spark, f"{self._path}/write-{write_no}")

    def _n_writes(self) -> int:
        """Count committed writes by exponential then binary search, which relies on contiguous write numbers."""
        low, high = 0, 1
        while self._write(high).exists():
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self._write(mid).exists() else (low, mid)
        return low

    def _paths(self, write_no: int, after: int = 0) -> list[str]:
        """Return the directories covering the writes from ``after`` (exclusive) to ``write_no`` (inclusive)."""
        paths = []
        while write_no > after:
            paths.append(self._write(write_no).latest())
            write_no -= _count_compacted_writes(write_no)
        return paths

    def paths(self) -> list[str]:
        """Return the directories needed to read the table. All others have been compacted into these."""
        return self._paths(self._n_writes())

    def _rows(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return self._spark.createDataFrame([], self._schema).limit(0)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _standing(self, df: DataFrame) -> DataFrame:
        return latest(df, self._key, self._order).select(*df.columns)

    def keys(self) -> DataFrame:
        """Return all keys without a shuffle. The result may contain duplicates."""
        return self._rows(self.paths()).select(*self._key)

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Read the current row for each key. ``key_filter`` optionally filters rows by key before deduplication."""
        paths = self.paths()
        df = key_filter(self._rows(paths)) if key_filter else self._rows(paths)
        return (self._standing(df) if len(paths) > 1 else df).select(
            *self._schema.names[:-1]
        )

    def upsert(self, df: DataFrame) -> None:
        """Atomically upsert the rows of ``df``."""
        write_no = self._n_writes() + 1
        updates_df = (
            df.withColumn("write_no", lit(write_no))
            .select(*self._schema.names)
            .to(self._schema)
        )
        to_compact_df = self._rows(
            self._paths(
                write_no - 1, after=write_no - _count_compacted_writes(write_no)
            )
        )
        self._write(write_no).add(
            self._standing(updates_df.union(to_compact_df)).write.parquet
        )


def _count_compacted_writes(write_no: int) -> int:
    """Return the number of writes compacted into a write's directory, including that write."""
    return (
        1
        if write_no % COMPACTION_INTERVAL
        else COMPACTION_INTERVAL
        * _count_compacted_writes(write_no // COMPACTION_INTERVAL)
    )
