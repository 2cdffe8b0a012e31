"""Check error bounds and holdout accuracy on the sample tables for queries with no SQL equivalent."""

from dataclasses import replace

import numpy as np
import pytest

from demandflow.boosting.settings import Settings
from demandflow.queries import channels, errors, features, feed
from demandflow.queries.channels_sql import PARSED_LINES
from demandflow.queries.errors_sql import WITH_ERRORS
from tests.support import query_duckdb, assert_quantile

SMALL_MODEL_SETTINGS = Settings(eta=0.4, n_rounds=3)


@pytest.fixture(scope="module")
def run(spark, data_dir):
    return (
        lambda query, *settings: query(spark, data_dir, *settings).toArrow().to_pandas()
    )


@pytest.fixture(scope="module")
def lines(data_dir):
    return dict(
        list(
            query_duckdb(
                data_dir, f"SELECT * FROM ({PARSED_LINES}) WHERE problem IS NULL"
            ).groupby("channel")
        )
    )


@pytest.fixture(scope="module")
def baseline(lines):
    return (lines["validation"].label - lines["train"].label.mean()).abs().mean()


def test_random_split_preserves_train_ratio_per_series_and_day(run, data_dir):
    result_pdf = run(features.random_split)
    assert len(result_pdf) == 1941 * len(
        query_duckdb(data_dir, "SELECT id FROM sales_wide")
    )
    assert not result_pdf.duplicated(["id", "variable"]).any()
    for group_key in (result_pdf.id, result_pdf.variable, np.zeros(len(result_pdf))):
        counts = (result_pdf.channel == "train").groupby(group_key).agg(["sum", "size"])
        assert (
            (counts["sum"] - 0.8 * counts["size"]).abs() <= 3 * np.sqrt(counts["size"])
        ).all()


def test_approx_label_cardinality_is_within_five_percent(run, data_dir):
    arrivals_pdf = query_duckdb(
        data_dir,
        "SELECT *, make_timestamp(epoch_us(received_at))::DATE AS day FROM sales_arrivals",
    )
    result_pdf = run(feed.approx_label_cardinality)
    assert len(result_pdf) == 6 * arrivals_pdf.day.nunique()
    for day, column, *estimates in result_pdf.itertuples(index=False):
        exact_counts = [
            arrivals_pdf[column][day_mask].nunique()
            for day_mask in (arrivals_pdf.day == day, arrivals_pdf.day <= day)
        ]
        assert estimates == pytest.approx(exact_counts, rel=0.05)


def test_approx_error_quantiles_are_within_rank_error_bound(run, data_dir):
    errors_pdf = query_duckdb(
        data_dir, f"{WITH_ERRORS} SELECT * FROM errors WHERE error IS NOT NULL"
    )
    grouped_errors = errors_pdf.groupby(["run_name", "channel"]).error
    result_pdf = run(errors.approx_error_quantiles)
    assert len(result_pdf) == grouped_errors.ngroups
    for row in result_pdf.itertuples():
        for estimate, probability in (
            (row.p50, 0.5),
            (row.p90, 0.9),
            (row.p99, 0.99),
            (row.max_error, 1),
        ):
            assert_quantile(
                estimate,
                grouped_errors.get_group((row.run_name, row.channel)),
                probability,
            )


def test_approx_feature_deciles_are_within_rank_error_bound(run, lines):
    fields_by_channel = {
        channel: np.column_stack([pdf.label, np.stack(pdf.features)]).T
        for channel, pdf in lines.items()
    }
    result_pdf = run(channels.approx_feature_quantiles)
    assert len(result_pdf) == 2 * 18 * 9
    for row in result_pdf.itertuples():
        values = fields_by_channel[row.channel][row.field]
        assert row.n_values == np.isfinite(values).sum()
        assert_quantile(row.estimate, values[np.isfinite(values)], row.decile / 10)
