"""Check that optimizations for preparing and scanning large training sets reduce cost without changing results."""

import numpy as np
import pytest

from demandflow.boosting import blocks, trees
from demandflow.boosting.settings import Settings
from demandflow.operators.history import SalesHistory
from tests.support import make_calendar, collect_sorted_rows, make_wide_sales


def test_cutoff_filter_is_pushed_down_below_join(spark):
    history = SalesHistory.of(
        make_wide_sales(spark, [("a", "i", "x", [7, 8, 9])]),
        make_calendar(spark, [1, 2, 3]),
    )
    filtered_df = (
        history.checkpointed()
        .divided("cutoff", ["1", "2"])
        .rows()
        .where("substring(variable, 3) <= cutoff")
    )
    plan_lines = (
        filtered_df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    )
    assert not [line for line in plan_lines if "Join" in line and "substring" in line]
    assert collect_sorted_rows(filtered_df, "cutoff", "value") == [
        ("1", 7),
        ("2", 7),
        ("2", 8),
    ]


@pytest.mark.parametrize("order", ["C", "F"])
def test_deep_tree_lookup_matches_traversal_for_each_memory_layout(monkeypatch, order):
    rng = np.random.default_rng(4)
    binned = rng.integers(0, 256, (40_003, 4), np.uint8)
    rows = blocks.BinnedRows(
        binned, rng.normal(binned.sum(axis=1)), np.ones(len(binned), bool)
    )
    tree = trees.grow_subtree(*rows, np.full(4, 256), Settings(max_depth=14), 0)
    expected = tree.leaves(binned)
    monkeypatch.setattr(trees.Tree, "leaves", None)
    assert tree.size > 2000
    assert np.array_equal(
        tree.look_up(np.asarray(binned, order=order), np.arange(tree.size)), expected
    )


@pytest.mark.parametrize("n_slots", [1, 2, 40])
def test_bundling_low_cardinality_features_preserves_histograms(n_slots):
    rng = np.random.default_rng(5)
    bins_per_feature = np.array([256, 3, 2, 13, 3, 59, 4])
    binned = rng.integers(0, bins_per_feature, (60_001, len(bins_per_feature))).astype(
        np.uint8
    )
    residuals = rng.integers(-999, 999, len(binned)) / 64
    slot_ids = rng.integers(0, n_slots, len(binned))
    expected = np.zeros((n_slots, bins_per_feature.sum()), complex)
    np.add.at(
        expected,
        (slot_ids[:, None], trees.compute_bin_offsets(bins_per_feature) + binned),
        residuals[:, None] + 1j,
    )
    assert trees.bundle_features(bins_per_feature, 256) == [[0], [6, 5], [2, 4, 1, 3]]
    assert np.array_equal(
        trees.histograms(binned, residuals, slot_ids, n_slots, bins_per_feature),
        expected,
    )


def test_repetitive_bins_are_compressed_losslessly():
    keys = np.arange(50_000, dtype=np.uint32)
    block = blocks.Block(
        keys,
        (keys[:, None] // np.arange(100, 1800, 100)).astype(np.uint8),
        keys[:, None] / 7,
    )
    batches = list(block.to_batches(0))
    ((_, decoded_block),) = blocks.read_blocks(batches)
    assert sum(batch["bins"].nbytes for batch in batches) < block.bins.nbytes / 4
    assert all(map(np.array_equal, decoded_block, block))
