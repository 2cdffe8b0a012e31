"""Tests for the boosting trainer, using a brute-force Python implementation as the reference."""

import tracemalloc
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest

from demandflow.boosting import blocks, passes, scoring, trainer, trees
from demandflow.boosting.bins import compute_value_counts
from demandflow.boosting.settings import Settings
from demandflow.boosting.trainer import NoExamplesError, fit, fit_within
from tests.support import make_df

_random = np.random.default_rng(8)
MATRIX = _random.integers(0, 6, (400, 5)).astype(float)
MATRIX[_random.random(400) < 0.2, 1] = np.nan
MATRIX[:, 3], MATRIX[:, 4] = 7.0, np.nan
LABELS = (
    MATRIX[:, 0] * (MATRIX[:, 2] > 2)
    + 4 * np.isnan(MATRIX[:, 1])
    + _random.normal(0, 0.3, 400)
)


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (key, LABELS[key], [None if np.isnan(x) else x for x in row])
        for key, row in enumerate(MATRIX)
    ]
    return make_df(spark, "key bigint, label double, features array<double>", rows)


def fit_reference_tree(matrix, residuals, settings, depth=0):
    def soft_threshold_sum(values):
        return np.sign(values.sum()) * max(abs(values.sum()) - settings.alpha, 0)

    def score(values):
        return soft_threshold_sum(values) ** 2 / len(values)

    best_gain, best_mask = 1e-6, None
    for column in matrix.T if depth < settings.max_depth else []:
        for threshold in [-np.inf, *np.unique(column[~np.isnan(column)])]:
            right_mask = column > threshold
            if min(right_mask.sum(), (~right_mask).sum()) >= settings.min_child_weight:
                gain = (
                    score(residuals[~right_mask])
                    + score(residuals[right_mask])
                    - score(residuals)
                )
                if gain > best_gain:
                    best_gain, best_mask = gain, right_mask
    predictions = np.full(
        len(matrix), settings.eta * soft_threshold_sum(residuals) / len(matrix)
    )
    for mask in [] if best_mask is None else [best_mask, ~best_mask]:
        predictions[mask] = fit_reference_tree(
            matrix[mask], residuals[mask], settings, depth + 1
        )
    return predictions


@pytest.mark.parametrize(
    "task_rows", [10_000, 60, 0], ids=["tasks", "mixed", "histograms"]
)
def test_models_match_brute_force_boosting(examples, task_rows):
    settings = {
        "plain": Settings(
            eta=0.5, min_child_weight=1, max_depth=3, n_rounds=2, subsample=1
        ),
        "penalised": Settings(
            eta=1,
            alpha=2,
            min_child_weight=7.5,
            max_depth=4,
            n_rounds=3,
            subsample=1,
            start=0,
        ),
    }
    for name, model in fit(examples, settings, task_rows).items():
        expected = np.full(
            len(LABELS), float(np.float32(LABELS.mean())) if name == "plain" else 0.0
        )
        for _ in range(settings[name].n_rounds):
            expected += fit_reference_tree(MATRIX, LABELS - expected, settings[name])
        np.testing.assert_allclose(model.predict(MATRIX), expected, atol=1e-9)
        assert (model.n_train, model.train_mae) == (
            400,
            pytest.approx(np.abs(LABELS - expected).mean()),
        )


def test_subsampled_model_is_invariant_to_partitioning_code_path_and_cache_loss(
    spark, examples, monkeypatch
):
    settings = {"run": Settings(eta=0.5, min_child_weight=2, max_depth=12, n_rounds=4)}
    expected = fit(examples, settings)["run"].predict(MATRIX)
    original_subtract = passes.TrainingRows.subtract

    def clear_cache_and_subtract(rows, finished):
        spark.catalog.clearCache()
        original_subtract(rows, finished)

    monkeypatch.setattr(passes.TrainingRows, "subtract", clear_cache_and_subtract)
    monkeypatch.setattr(passes, "MAX_COLLECTED_CELLS", 60)
    monkeypatch.setattr(passes, "MAX_REPLAYED_ROWS", 0)
    monkeypatch.setattr(passes, "MAX_CACHED_UPDATES", 2)
    monkeypatch.setattr(blocks, "MAX_SLOTS", 1)
    monkeypatch.setattr(trees, "MAX_SLOTS", 3)
    np.testing.assert_allclose(
        fit(examples.repartition(3), settings, 90)["run"].predict(MATRIX),
        expected,
        atol=1e-12,
    )
    assert not list(
        Path(spark.conf.get("spark.checkpoint.dir")).glob("training-rows-*")
    )


def test_each_run_trains_only_on_its_own_rows(examples):
    per_run_df = examples.drop("label").selectExpr(
        "*", "if(key = 0, 'one', 'many') run_name", "if(key = 0, 5, -1) label"
    )
    models = fit(
        per_run_df, dict.fromkeys(["one", "many"], Settings(eta=1, n_rounds=2))
    )
    actual = {
        name: (model.n_train, set(model.predict(MATRIX)))
        for name, model in models.items()
    }
    assert actual == {"one": (1, {5.0}), "many": (399, {-1.0})}
    with pytest.raises(NoExamplesError, match="absent"):
        fit(per_run_df, {"absent": Settings()})


def test_rows_are_subsampled_independently_per_tree():
    keys = np.arange(100_000, dtype=np.uint32)
    first_mask, second_mask = (
        blocks.sampled(keys, Settings(), round_no) for round_no in (0, 1)
    )
    assert (first_mask.mean(), (first_mask & second_mask).mean()) == pytest.approx(
        (0.7, 0.49), abs=0.01
    )


@pytest.mark.parametrize("n_bins", [16, Settings.n_bins])
def test_bin_count_is_within_bounds_for_uniform_and_sparse_features(spark, n_bins):
    features_df = spark.range(50_000).selectExpr(
        "0 AS dataset", "array(id * 1D, greatest(id - 49000, 0)) AS features"
    )
    uniform_edges, sparse_edges = (
        counts.edges(n_bins) for counts in compute_value_counts(features_df)[0]
    )
    assert (
        n_bins / 2 < len(sparse_edges) < n_bins
        and n_bins / 2 < len(uniform_edges) < n_bins
    )


def test_default_bins_distinguish_255_category_codes(spark):
    codes_df = spark.range(256).selectExpr(
        "id AS key", "id AS label", "array(nullif(id * 1D, 0)) AS features"
    )
    exact_fit_params = {"eta": 1, "min_child_weight": 1, "n_rounds": 1, "subsample": 1}
    assert fit(codes_df, {"run": Settings(**exact_fit_params)})["run"].train_mae < 1e-9
    assert (
        fit(codes_df, {"run": Settings(**exact_fit_params, n_bins=64)})["run"].train_mae
        > 0.5
    )


def test_trials_share_bins_and_large_nodes_avoid_row_shuffle(examples, monkeypatch):
    original_count = passes.TrainingRows._count
    original_grow = passes.TrainingRows.grow_branches
    node_counts = []
    frontier = []
    cached_bytes = []

    def spy_on_count(rows, partial_trees, nodes, round_no):
        node_counts.append(len(nodes[0]))
        cached_bytes.append(
            rows._cached[0].selectExpr("sum(octet_length(bins))").first()[0]
        )
        return original_count(rows, partial_trees, nodes, round_no)

    monkeypatch.setattr(passes.TrainingRows, "_count", spy_on_count)
    monkeypatch.setattr(
        passes.TrainingRows,
        "grow_branches",
        lambda *args: frontier.extend(args[2]) or original_grow(*args),
    )
    fit(
        examples,
        {
            str(n): Settings(eta=n / 5, max_depth=3, min_child_weight=1, n_rounds=1)
            for n in range(1, 6)
        },
        0,
    )
    assert set(cached_bytes) == {MATRIX.size} and node_counts == [1, 1, 2]
    assert len(frontier) == 5 * 8 and not any(node.is_bud for node in frontier)


def test_tree_is_split_until_one_node_per_core(spark, examples, monkeypatch):
    original_grow = passes.TrainingRows.grow_branches
    frontier = []
    monkeypatch.setattr(trainer, "ROWS_WORTH_A_CORE", 0)
    monkeypatch.setattr(passes, "cores", lambda _: 8)
    monkeypatch.setattr(passes.TrainingRows, "histogram_rows", lambda *_: 0)
    monkeypatch.setattr(
        passes.TrainingRows,
        "grow_branches",
        lambda *args: frontier.extend(args[2]) or original_grow(*args),
    )
    fit(examples, {"run": Settings(min_child_weight=1, n_rounds=1)})
    assert sum(node.is_bud for node in frontier) == 8


def test_run_times_out_without_stopping_other_runs(examples, monkeypatch):
    original_subtract = passes.TrainingRows.subtract
    runs_per_round = []
    monkeypatch.setattr(
        passes.TrainingRows,
        "subtract",
        lambda *args: runs_per_round.append(len(args[1])) or original_subtract(*args),
    )
    monkeypatch.setattr(
        trainer, "time", SimpleNamespace(monotonic=lambda: len(runs_per_round))
    )
    timed_out, completed = fit_within(
        examples, dict.fromkeys(["brief", "whole"], Settings(n_rounds=4)), {"brief": 2}
    )
    assert (
        timed_out == {"brief": None}
        and len(completed["whole"].trees) == 4
        and runs_per_round == [2, 2, 1, 1]
    )


def test_grouped_scoring_of_oversized_models_preserves_predictions(
    spark, examples, monkeypatch
):
    models = fit(
        examples, {"a": Settings(n_rounds=3), "b": Settings(eta=0.5, n_rounds=2)}
    )
    input_df = examples.selectExpr(
        "*", "array('a', 'b', 'unknown', NULL)[int(key % 4)] AS run_name"
    )
    single_group_scorer = scoring.Scorer(spark, models)
    monkeypatch.setattr(
        scoring, "MAX_GROUP_BYTES", 2.5 * models["a"].trees[0].compact().nbytes
    )
    multi_group_scorer = scoring.Scorer(spark, models)
    assert len(single_group_scorer.groups) == 1 < len(multi_group_scorer.groups)
    expected_by_model = [
        models["a"].predict(MATRIX),
        models["b"].predict(MATRIX),
        [None] * 400,
        [None] * 400,
    ]
    for scorer in (single_group_scorer, multi_group_scorer):
        assert [
            row.prediction for row in scorer.score(input_df).orderBy("key").collect()
        ] == [expected_by_model[key % 4][key] for key in range(400)]
    trace_rows = (
        scoring.Scorer(spark, {"a": models["a"]})
        .trace(examples, "a")
        .orderBy("key")
        .collect()
    )
    assert [row.steps[2].before + row.steps[2].step for row in trace_rows] == list(
        expected_by_model[0]
    )


@pytest.mark.parametrize(
    ("name", "value"),
    [
        ("eta", 0),
        ("alpha", -1),
        ("max_depth", 21),
        ("subsample", 0),
        ("min_child_weight", 0),
    ],
)
def test_rejects_invalid_settings(name, value):
    with pytest.raises(ValueError, match=f"{name} must"):
        Settings(**{name: value})


@pytest.fixture
def collected(examples, monkeypatch):
    """Capture every Arrow table collected to the driver during a test."""
    to_arrow, tables = type(examples).toArrow, []
    monkeypatch.setattr(
        type(examples), "toArrow", lambda df: tables.append(to_arrow(df)) or tables[-1]
    )
    return tables


@pytest.mark.parametrize("rows_worth_storing", [0, 10**9], ids=["stored", "recounted"])
def test_fit_bounds_collected_histogram_size(
    spark, collected, monkeypatch, rows_worth_storing
):
    features_expr = (
        "transform(sequence(1, 8), f -> pmod(hash(id, f), 200) * 1D) AS features"
    )
    train_df = (
        spark.range(8000)
        .selectExpr("id AS key", features_expr)
        .selectExpr("*", "features[0] * features[1] AS label")
    )
    settings = {"run": Settings(max_depth=3, n_rounds=3)}
    expected = fit(train_df, settings)["run"]
    collected.clear()
    monkeypatch.setattr(passes, "cores", lambda _: 2)
    monkeypatch.setattr(passes, "MAX_COLLECTED_CELLS", 7000)
    monkeypatch.setattr(passes, "ROWS_WORTH_STORING", rows_worth_storing)
    assert fit(train_df, settings, 0)["run"].train_mae == pytest.approx(
        expected.train_mae, rel=1e-12
    )
    assert (
        sum(table.nbytes for table in collected if "model" in table.column_names)
        < 30 * passes.MAX_COLLECTED_CELLS
    )
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("histograms-*"))


def test_deep_subtrees_are_collected_in_compact_form(examples, collected):
    (tree,) = fit(
        examples, {"run": Settings(min_child_weight=1, max_depth=20, n_rounds=1)}
    )["run"].trees
    assert tree.size > 200 and collected[-1].nbytes < 12 * tree.size


def test_grow_subtree_peak_memory_is_close_to_input_size():
    rng = np.random.default_rng(1)
    bins = rng.integers(0, 4, (400_000, 17), np.uint8)
    rows = blocks.BinnedRows(bins, rng.normal(bins[:, 0]), rng.random(len(bins)) < 0.7)
    tracemalloc.start()
    try:
        subtree = trees.grow_subtree(*rows, np.full(17, 4), Settings(max_depth=4), 0)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert subtree.size == 31 and peak_bytes < 1.2 * sum(array.nbytes for array in rows)


def test_large_block_round_trips_through_small_batches():
    rng = np.random.default_rng(2)
    keys = np.arange(100_000, dtype=np.uint32)
    block = blocks.Block(
        keys,
        rng.integers(0, 256, (len(keys), 17), np.uint8),
        rng.random((len(keys), 2)),
    )
    batches = list(block.to_batches(3))
    ((dataset, restored_block),) = blocks.read_blocks(batches)
    assert max(batch.nbytes for batch in batches) < 1 << 20
    assert dataset == 3 and all(map(np.array_equal, restored_block, block))


def test_large_input_is_assigned_to_nodes_without_per_row_traversal(monkeypatch):
    rng = np.random.default_rng(3)
    bins = rng.integers(0, 256, (100_003, 4), np.uint8)
    rows = blocks.BinnedRows(
        bins, rng.normal(bins.sum(axis=1)), np.ones(len(bins), bool)
    )
    tree = trees.grow_subtree(*rows, np.full(4, 256), Settings(max_depth=8), 0)
    leaf_ids = tree.leaves(bins)
    monkeypatch.setattr(trees.Tree, "leaves", None)
    for nodes in (np.arange(tree.size), np.unique(leaf_ids)[::3]):
        row_indices, nonempty_nodes, node_indices = rows._replace(
            bins=np.asfortranarray(bins)
        ).within(tree, nodes)
        assert np.array_equal(row_indices, np.flatnonzero(np.isin(leaf_ids, nodes)))
        assert np.array_equal(
            nonempty_nodes, np.unique(leaf_ids[row_indices])
        ) and np.array_equal(nonempty_nodes[node_indices], leaf_ids[row_indices])
