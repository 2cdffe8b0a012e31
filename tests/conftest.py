"""Shared pytest fixtures for the Spark session, sample data and fault injection."""

import os
import re
from contextlib import contextmanager
from pathlib import Path

import pytest

from demandflow.session import build_session
from demandflow.sources.files import Folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("workspace")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a non-UTC zone to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("demandflow-tests", "local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Return the path of the ``TEST_DATA_SET`` sample dataset under ``TEST_DATA_DIR``, defaulting to the smallest."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(
        Path(os.environ["TEST_DATA_DIR"]) / os.environ.get("TEST_DATA_SET", "sf0.001")
    )


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def stopped_at(monkeypatch):
    """Return a context manager that injects and expects a failure between writing and committing a table's files."""

    @contextmanager
    def inject_commit_failure(table: str, after_writes: int = 0):
        original_make_marker = Folder.make_marker
        committed_markers = []

        def failing_make_marker(folder, name):
            if re.search(rf"/{table}(/write-\d+)?$", folder.path):
                if len(committed_markers) == after_writes:
                    raise InterruptedError("stopped by the test")
                committed_markers.append(name)
            original_make_marker(folder, name)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Folder, "make_marker", failing_make_marker)
            yield

    return inject_commit_failure
