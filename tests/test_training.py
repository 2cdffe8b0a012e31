"""Tests for model training, diagnostics, persistence and serving, with labels derived from lag-1 unit sales."""

import re

import numpy as np
import pytest

from demandflow.boosting.settings import Settings
from demandflow.boosting.trainer import NoExamplesError
from demandflow.operators import diagnostics
from demandflow.plans import training
from demandflow.plans.examples import load_examples
from demandflow.plans.training import (
    SearchPlan,
    read_run_metrics,
    search,
    train,
    train_single_model,
)
from demandflow.sources.channels import ChannelFolders
from demandflow.sources.models import ModelStore, UnknownRunError
from tests.support import make_channel_lines, collect_sorted_rows

RUN_NAME = "odd name: é/*"
SETTINGS = Settings(eta=0.5, alpha=1.0, n_rounds=5)

_random = np.random.default_rng(9)
FEATURE_MATRIX = _random.integers(0, 8, (1000, 17)).astype(float)
LABELS = FEATURE_MATRIX[:, 14] + (_random.random(1000) < 0.2)
FEATURE_MATRIX[:, 0], FEATURE_MATRIX[::9, 16] = 3.0, np.nan
FEATURE_LINES = [
    ",".join("" if np.isnan(x) else str(x) for x in row) for row in FEATURE_MATRIX
]
LABELED_LINES = [f"{label},{line}" for label, line in zip(LABELS, FEATURE_LINES)]
REQUESTS = [
    (1, "text/csv", f"{FEATURE_LINES[0]}\r\n\n{FEATURE_LINES[1]}\n1,2"),
    (2, "text/plain", FEATURE_LINES[0]),
]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    return ModelStore(spark, str(tmp_path_factory.mktemp("models")))


@pytest.fixture(scope="module")
def examples(spark, store):
    return load_examples(
        make_channel_lines(
            spark,
            train=[*LABELED_LINES[:800], "", "1,2"],
            validation=[*LABELED_LINES[800:], None],
        ),
        store.root,
    )


@pytest.fixture(scope="module")
def model(examples, store):
    return train_single_model(examples, store, RUN_NAME, SETTINGS)


def test_stored_metrics_match_predictions_and_beat_mean_baseline(model, store):
    (metrics,) = read_run_metrics(store).collect()
    abs_errors = np.abs(LABELS - model.predict(FEATURE_MATRIX))
    baseline_mae = np.abs(LABELS[800:] - LABELS[:800].mean()).mean()
    assert (metrics.n_train, metrics.n_validation, metrics.alpha) == (800, 200, 1.0)
    assert (metrics.train_mae, metrics.validation_mae) == pytest.approx(
        (abs_errors[:800].mean(), abs_errors[800:].mean())
    )
    assert (
        metrics.baseline_mae == pytest.approx(baseline_mae)
        and metrics.validation_mae < baseline_mae / 4
    )


def test_model_store_loads_model_by_run_name(spark, model, store):
    loaded_model = ModelStore(spark, store.root).load(RUN_NAME)
    assert loaded_model.settings == SETTINGS and np.array_equal(
        loaded_model.predict(FEATURE_MATRIX), model.predict(FEATURE_MATRIX)
    )
    with pytest.raises(UnknownRunError, match="no model named 'other'"):
        store.load("other")


def test_learning_curve_matches_mae_per_boosting_round(model, examples):
    curve = sorted(diagnostics.compute_learning_curve(model, examples).collect())
    abs_errors = np.abs(
        LABELS
        - model.start
        - np.cumsum(
            [tree.value[tree.leaves(FEATURE_MATRIX)] for tree in model.trees], axis=0
        )
    )
    assert [row.train_mae for row in curve] == pytest.approx(
        abs_errors[:, :800].mean(axis=1)
    )
    assert [row.validation_mae for row in curve] == pytest.approx(
        abs_errors[:, 800:].mean(axis=1)
    )
    assert [row.round_no for row in curve if row.is_best] == [
        abs_errors[:, 800:].mean(axis=1).argmin() + 1
    ]


def test_leaf_values_use_l1_regularized_mean_of_all_residuals(model, examples):
    leaves_pdf = diagnostics.build_leaf_report(model, examples).toPandas()
    regularized_sums = np.sign(leaves_pdf.residual_sum) * np.maximum(
        leaves_pdf.residual_sum.abs() - SETTINGS.alpha, 0
    )
    np.testing.assert_allclose(
        leaves_pdf.leaf_value,
        SETTINGS.eta * regularized_sums / leaves_pdf.n_rows,
        atol=1e-12,
    )
    round_totals = leaves_pdf.groupby("round_no").sum()
    assert (
        set(round_totals.n_rows) == {800}
        and round_totals.residual_squares.is_monotonic_decreasing
    )


def test_feature_importance_ranks_predictive_feature_first(model, examples):
    importances = sorted(
        diagnostics.compute_feature_importance(model, examples).collect()
    )
    assert sum(row.importance for row in importances) == pytest.approx(1)
    assert (
        importances[0][:3] == (1, 1, 0.0)
        and importances[14].place == 1
        and importances[14].importance > 0.9
    )


def test_resumed_search_preserves_name_and_completed_trials(
    spark, examples, output, stopped_at
):
    plan = SearchPlan(n_trials=4, n_spread=3, n_parallel=2, base=Settings(n_rounds=2))
    store = ModelStore(spark, output)
    with stopped_at("runs", after_writes=2):
        search(examples, store, plan, owner="team")
    completed_trials = collect_sorted_rows(
        store.runs.read(), "trial", "run_name", "ended_at", "model_path"
    )
    trials = search(examples, store, plan, owner="team")
    assert (
        len(completed_trials) == 2
        and collect_sorted_rows(trials, "trial", "run_name", "ended_at", "model_path")[
            :2
        ]
        == completed_trials
    )
    trials = trials.orderBy("validation_mae").collect()
    (search_name,) = {trial.search_name for trial in trials}
    assert re.fullmatch(r"team-hptuning-\d{14}", search_name)
    assert [trial.is_best for trial in trials] == [True, False, False, False]
    assert [store.load(trial.run_name).settings.eta for trial in trials] == [
        trial.eta for trial in trials
    ]


def test_search_raises_without_validation_channel(spark, examples, output):
    with pytest.raises(NoExamplesError, match="validation channel"):
        search(examples.where("channel = 'train'"), ModelStore(spark, output))


def test_prediction_sum_matches_label_sum_with_default_learning_rate(
    spark, examples, output
):
    model = train_single_model(
        examples, ModelStore(spark, output), "run", Settings(n_rounds=3)
    )
    assert model.predict(FEATURE_MATRIX[:800]).sum() == pytest.approx(
        LABELS[:800].sum(), rel=0.01
    )


def test_resumed_default_search_does_not_refit_stored_trials(
    spark, examples, output, stopped_at, monkeypatch
):
    plan = SearchPlan(base=Settings(n_rounds=1))
    store = ModelStore(spark, output)
    with stopped_at("runs"):
        search(examples, store, plan)
    monkeypatch.setattr(training, "fit_within", None)
    trials = search(examples, store, plan, owner="someone else").collect()
    assert [trial.status for trial in trials] == ["Completed"] * 5
    assert {(trial.owner, trial.search_id) for trial in trials} == {
        tuple(store.launch.read().first())
    }


def test_model_is_independent_of_export_file_count(spark, output):
    predictions = []
    for n_files in (1, 3):
        export = ChannelFolders(spark, f"{output}/{n_files}")
        export.write(
            make_channel_lines(
                spark, train=LABELED_LINES[:800], validation=LABELED_LINES[800:]
            ),
            n_files,
        )
        store = ModelStore(spark, f"{output}/{n_files}")
        model = train_single_model(
            load_examples(export.read_lines(), store.root),
            store,
            "run",
            Settings(n_rounds=2),
        )
        predictions.append(model.predict(FEATURE_MATRIX))
    np.testing.assert_allclose(*predictions, atol=1e-12)
