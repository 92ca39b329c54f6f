"""Tests that the NumPy optimizations in tree growing reduce work without changing any split."""

from types import SimpleNamespace

import numpy as np
import pytest

from rainledger.models import splits
from rainledger.models.splits import NODE, TreeParams, grow_branch

N_ROWS = 40_000


def grow_test_tree(max_depth, n_bins=32):
    # Synthetic test data.
    rng = np.random.default_rng(3)
    bins = rng.integers(0, n_bins, (7, N_ROWS), np.uint8)
    target = (bins.sum(axis=0) + rng.random(N_ROWS)) * (bins[0] > 1)
    return grow_branch(
        np.zeros(1, NODE),
        bins,
        target,
        TreeParams(7, 4, n_bins, max_depth, 20, 1, 42),
        (0,),
    )


def test_large_node_accumulates_each_row_once_per_feature_pair(monkeypatch):
    update_counts = []

    def add_at(sums, indices, targets):
        update_counts.append(len(indices))
        np.add.at(sums, indices, targets)

    def add(*args, **kwargs):
        return np.add(*args, **kwargs)

    add.at = add_at
    monkeypatch.setattr(splits, "np", SimpleNamespace(**vars(np) | {"add": add}))
    assert len(grow_test_tree(max_depth=1)) == 3
    assert sum(update_counts) == 2 * N_ROWS


@pytest.mark.parametrize("large_node_rows", [1, N_ROWS])
def test_tree_is_independent_of_node_batching(monkeypatch, large_node_rows):
    expected = grow_test_tree(max_depth=12)
    monkeypatch.setattr(splits, "_LARGE_NODE_ROWS", large_node_rows)
    actual = grow_test_tree(max_depth=12)
    structure_fields = ["left", "feature", "cut", "depth"]
    assert actual[structure_fields].tolist() == expected[structure_fields].tolist()
    assert actual["sum"] == pytest.approx(expected["sum"], rel=1e-9)


def test_feature_pair_histograms_cover_highest_bins():
    rng = np.random.default_rng(5)
    columns = rng.integers(0, 256, (3, 300_000), np.uint8)
    target = rng.random(300_000)
    histogram = np.zeros((3, 256), complex)
    splits.accumulate_histogram(histogram, columns, target + 1j)
    assert histogram == pytest.approx(
        np.array(
            [np.bincount(bins, target) + 1j * np.bincount(bins) for bins in columns]
        )
    )
