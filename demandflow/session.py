"""Spark session setup and the shared workspace directory for intermediate results."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    app_name: str = "demandflow",
    master: str | None = None,
    options: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession with the project defaults. The library also works with any existing session."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULTS, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_workspace_dir(spark: SparkSession) -> str:
    """The folder that all executors share: ``spark.checkpoint.dir``.

    Only a local session may leave it unset. It then gets a temporary folder that lasts as long as
    the process.
    """
    sc = spark.sparkContext
    workspace_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not workspace_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        workspace_dir = tempfile.mkdtemp(prefix="demandflow-")
        atexit.register(shutil.rmtree, workspace_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(workspace_dir)
    return workspace_dir.rstrip("/")


def new_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the workspace directory."""
    return f"{get_workspace_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the workspace so that it survives executor loss."""
    get_workspace_dir(df.sparkSession)
    return df.checkpoint()


def cores(spark: SparkSession) -> int:
    """Return the default parallelism, taken as the number of tasks that can run concurrently."""
    return spark.sparkContext.defaultParallelism


@contextmanager
def default_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any ``options`` that are not already set on the session."""
    unset_keys = [key for key in options if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, options[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def concurrent_output_writers(
    spark: SparkSession, n_partitions: int
) -> AbstractContextManager[None]:
    """Temporarily allow one open file writer per output partition so that partitioned writes can skip the sort."""
    return default_options(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(n_partitions + 1)}
    )
