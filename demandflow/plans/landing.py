"""Landing job that incrementally syncs the raw tables with a folder of CSV files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, isnull, lit, when

from demandflow.operators.groups import latest
from demandflow.placement import materialize_and_broadcast_if_small
from demandflow.session import checkpoint
from demandflow.sources.catalog import table_name
from demandflow.sources.folders import FILE_VERSION
from demandflow.sources.layouts import (
    as_columns,
    with_typed_values,
    with_value_positions,
)
from demandflow.sources.raw import EXCLUSIONS, CsvSource, fits_header, is_csv_file
from demandflow.sources.tables import VersionedOutput

_SCHEMAS = {
    "files": "path string, run_no int, version_id bigint, n_bytes bigint, header array<string>",
    "lines": "table_name string, path string, run_no int, line_no int, fields array<string>, line string",
    "quarantine": "table_name string, path string, run_no int, line_no int, line string",
}


class LandingZone:
    """Append-only store under ``output`` for the lines of all current raw files.

    Each run atomically publishes the lines of new or modified files, the quarantined lines that do not match
    their header, and a manifest of ingested and deleted files. Reads use the latest run that ingested each
    file, so stored data never has to be rewritten.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self._spark = spark
        self._runs = VersionedOutput(spark, f"{output}/landed")

    def sync(
        self, source: CsvSource, exclusions: Sequence[str] = EXCLUSIONS
    ) -> DataFrame:
        """Sync without opening unchanged files. Return each ingested or deleted ``path`` with a ``deleted`` flag."""
        run_no = lit(sum(1 for _ in self._runs.complete()) + 1)
        listing = checkpoint(source.listing(is_csv_file(exclusions=exclusions)))
        landed_files = self.files()
        changed_source = source.only(
            listing.join(landed_files, FILE_VERSION, "left_anti")
        )
        files = changed_source.files(lit(True)).withColumns(
            {"run_no": run_no, "table_name": table_name()}
        )
        deleted_files = landed_files.join(listing, "path", "left_anti").select(
            "path", run_no.alias("run_no")
        )
        manifest = files.select("path", "run_no", "header").join(listing, "path")
        lines = changed_source.lines(files).select(
            *("table_name", "path", "run_no", "line_no"),
            when(fits_header(), col("fields")).alias("fields"),
            when(~fits_header(), col("line")).alias("line"),
        )
        with self._runs.publish() as path:
            lines.write.parquet(f"{path}/lines")
            self._read("lines", [path]).dropna(subset=["line"]).drop(
                "fields"
            ).write.parquet(f"{path}/quarantine")
            manifest.unionByName(deleted_files, allowMissingColumns=True).write.parquet(
                f"{path}/files"
            )
        return self._read("files", [path]).select(
            "path", isnull("version_id").alias("deleted")
        )

    def files(self) -> DataFrame:
        """Return each current file with its version, its header and the run that ingested it."""
        return latest(self._read("files"), ["path"], ["run_no"]).dropna(
            subset=["version_id"]
        )

    def deletions(self) -> DataFrame:
        """Return each ``path`` deleted after ingestion, with the run that detected the deletion."""
        return self._read("files").where("version_id IS NULL").select("path", "run_no")

    def lines(self) -> DataFrame:
        """Return the valid lines, each with its ``fields`` and its file's ``header``."""
        return self._of(self.files(), "lines").dropna(subset=["fields"])

    def quarantine(self) -> DataFrame:
        """Return the lines whose field count does not match their header, with the raw text in ``line``."""
        return self._of(self.files().select("path", "run_no"), "quarantine")

    def table(self, name: str) -> DataFrame:
        """Return a table with one string column per name in the union of its files' headers."""
        files = checkpoint(
            self.files()
            .withColumn("table_name", table_name())
            .where(col("table_name") == name)
        )
        column_rows = files.select(explode("header")).dropna().distinct().collect()
        if not column_rows:
            raise LookupError(f"No table {name!r} has landed")
        schema = dict.fromkeys(sorted(row[0] for row in column_rows), "string")
        lines = self._of(
            with_value_positions(files, {name: schema}).drop("table_name"), "lines"
        )
        return as_columns(
            with_typed_values(
                lines.where((col("table_name") == name) & isnull("line"))
            ),
            schema,
        )

    def cells(self) -> DataFrame:
        """Return every line with a ``quarantined`` flag and, if valid, its sorted ``cells`` as ``name=field``."""
        lineage_cols = ("table_name", "path", "line_no", "run_no")
        cells = "sort_array(array_compact(zip_with(header, fields, (name, field) -> name || '=' || nullif(field, ''))))"
        valid_lines = self.lines().selectExpr(
            *lineage_cols, "false AS quarantined", f"{cells} AS cells"
        )
        return valid_lines.union(
            self.quarantine().selectExpr(*lineage_cols, "true", "NULL")
        )

    def _of(self, files: DataFrame, dataset: str) -> DataFrame:
        return self._read(dataset).join(
            materialize_and_broadcast_if_small(files), ["path", "run_no"]
        )

    def _read(self, dataset: str, run_paths: Sequence[str] | None = None) -> DataFrame:
        paths = [
            f"{run_path}/{dataset}" for run_path in run_paths or self._runs.complete()
        ]
        return self._spark.read.schema(_SCHEMAS[dataset]).parquet(*paths)
