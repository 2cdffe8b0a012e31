"""Model persistence. Trees and category dictionaries are partitioned by run name."""

import json
import re
from collections.abc import Iterable, Mapping
from dataclasses import asdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, map_from_arrays

from demandflow.boosting.model import Model
from demandflow.boosting.settings import Settings
from demandflow.boosting.trees import TREE_COLUMNS, Tree
from demandflow.functions.text import array_literal
from demandflow.sources.tables import AppendOnlyTable, PartitionedTable, SnapshotTable

# Mirrors the historical search log, so the same operators can select and evaluate the best run.
RUNS_SCHEMA = """
    run_name string, search_id bigint, search_name string, trial int, owner string, status string,
    started_at timestamp, ended_at timestamp, eta double, alpha double, min_child_weight double, max_depth int,
    model_path string, n_train bigint, n_validation bigint, baseline_mae double,
    metrics array<struct<metricname: string, value: double>>, reason string
"""
_TREES_SCHEMA = f"folder string, round_no int, facts string, {TREE_COLUMNS}"
_CODES_SCHEMA = (
    "folder string, column_name string, label string, n_rows bigint, code bigint"
)


class UnknownRunError(LookupError):
    """Raised when no model is stored under a run name."""


class ModelStore:
    """Stores models, category dictionaries, the ``runs`` table and the search's ``launch`` record under one root."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self.runs = AppendOnlyTable(spark, f"{root}/runs", RUNS_SCHEMA)
        self.launch = SnapshotTable(
            spark, f"{root}/launch", "owner string, search_id bigint"
        )
        self._trees = PartitionedTable(
            spark, f"{root}/models", _TREES_SCHEMA, col("folder")
        )
        self._dictionaries = PartitionedTable(
            spark, f"{root}/model_dictionaries", _CODES_SCHEMA, col("folder")
        )

    def save(
        self, models: Mapping[str, Model], dictionaries_df: DataFrame | None = None
    ) -> None:
        """Save models by run name. If ``dictionaries_df`` has no ``run_name`` column, it is saved for every model."""
        if dictionaries_df is not None:
            partitions = array_literal(map(_escape_run_name, models), "string")
            if "run_name" in dictionaries_df.columns:
                partition_expr = map_from_arrays(
                    array_literal(models, "string"), partitions
                )[col("run_name")]
            else:
                partition_expr = explode(partitions)
            self._dictionaries.replace_partitions(
                dictionaries_df.withColumn("folder", partition_expr)
            )
        tree_tables = []
        for name, model in models.items():
            metadata_json = json.dumps(
                {
                    **vars(model),
                    "settings": asdict(model.settings),
                    "trees": len(model.trees),
                }
            )
            model_columns = {
                "folder": [_escape_run_name(name)],
                "facts": [metadata_json],
            }
            for round_no, tree in enumerate(model.trees, start=1):
                tree_tables.append(
                    pa.table({**model_columns, "round_no": [round_no], **tree.to_row()})
                )
        self._trees.replace_partitions(
            self.spark.createDataFrame(pa.concat_tables(tree_tables))
        )

    def load(self, run_name: str) -> Model:
        """Load a run's model."""
        tree_table = (
            self._trees.read([_escape_run_name(run_name)]).toArrow().sort_by("round_no")
        )
        if not len(tree_table):
            raise UnknownRunError(f"{self.root} holds no model named {run_name!r}")
        metadata = json.loads(tree_table["facts"][0].as_py())
        return Model(
            **{
                **metadata,
                "settings": Settings(**metadata["settings"]),
                "trees": Tree.from_table(tree_table),
            }
        )

    def dictionaries(self, run_name: str) -> DataFrame:
        """Read the category dictionaries required to encode a run's features."""
        return self._dictionaries.read([_escape_run_name(run_name)]).drop("folder")

    def paths(self, run_names: Iterable[str]) -> dict[str, str]:
        """Return the directory containing each run's trees, omitting runs with no stored model."""
        partition_paths = self._trees.paths()
        return {
            name: partition_paths[_escape_run_name(name)]
            for name in run_names
            if _escape_run_name(name) in partition_paths
        }


def _escape_run_name(run_name: str) -> str:
    """Hex-escape the characters of a run name that are unsafe in paths. Distinct names never collide."""
    return (
        re.sub("[^A-Za-z0-9_-]", lambda match: f"~{ord(match[0]):x}~", run_name) or "~"
    )
