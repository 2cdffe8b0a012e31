"""End-to-end job tests on a small sales history in which each series has a different mean demand."""

import csv
from collections import namedtuple
from hashlib import md5

import numpy as np
import pytest

from demandflow import cli
from demandflow.boosting.settings import Settings
from demandflow.sources.inputs import Sources
from demandflow.sources.tables import SnapshotTable, VersionedOutput
from tests.support import (
    make_calendar,
    make_prices,
    collect_sorted_rows,
    make_wide_sales,
)

N_DAYS = 60
SETTINGS = Settings(eta=0.9, n_rounds=2)

_random = np.random.default_rng(10)
SERIES = [
    (
        f"s{i}",
        f"00{i}",
        store_id,
        [
            None if day == 58 else 2 * i + int(_random.random() < 0.2)
            for day in range(1, 61)
        ],
    )
    for i, store_id in enumerate(["x", "x", "x", "É/1", "É/1", None])
]
Cell = namedtuple("Cell", "id store day value trains")
CELLS = [
    Cell(
        series_id,
        store_id,
        day,
        value,
        int(md5(f"13|{series_id}|d_{day}".encode()).hexdigest()[:8], 16) < 3435973836,
    )
    for series_id, _, store_id, units in SERIES
    for day, value in enumerate(units, 1)
    if value is not None
]


@pytest.fixture(scope="module")
def sources(spark):
    calendar_df = make_calendar(
        spark, (day for day in range(1, 70) if day not in (9, 62))
    )
    return Sources(
        make_wide_sales(spark, SERIES),
        calendar_df,
        make_prices(spark, [("x", "000", 108, price) for price in (3.0, 2.0)]),
    )


@pytest.fixture
def raw_folder(sources, tmp_path):
    (tmp_path / "raw" / "logs").mkdir(parents=True)
    (tmp_path / "raw" / "logs" / "run.csv").write_text("level\nINFO\n")
    for table_name, df in zip(("sales", "calendar", "prices"), sources):
        with open(
            tmp_path / "raw" / f"{table_name}.csv", "w", encoding="utf-8", newline=""
        ) as file:
            csv.writer(file).writerows(
                [[column.upper() for column in df.columns], *df.collect()]
            )
    return str(tmp_path / "raw")


def test_cli_ingests_and_profiles_raw_folder(spark, raw_folder, output):
    cli.main(["sync", raw_folder, output])
    cli.main(["crawl", raw_folder, output, "--publish", "--database", "delivered"])
    cli.main(["profile", output, output, "--database", "delivered"])
    profile_df = (
        SnapshotTable(spark, f"{output}/profile")
        .read()
        .where("table_name = 'sales_csv' AND column_name = 'd_58'")
    )
    assert (
        collect_sorted_rows(profile_df, "n_rows", "n_null") == [(6, 6)]
        and VersionedOutput(spark, f"{output}/landed").exists()
    )
