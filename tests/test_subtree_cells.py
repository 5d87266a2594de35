"""Tests for histogram memory usage when one task builds many subtrees."""

import tracemalloc

import numpy as np

from creditloom.models import forest_nodes
from creditloom.models.binning import MAX_BINS
from creditloom.models.forest_nodes import (
    GrowthConfig,
    SplitLimits,
    sample_feature_subsets,
    build_subtrees,
    create_root_nodes,
)


def test_binary_features_use_far_less_memory_than_max_bins_histogram(monkeypatch):
    monkeypatch.setattr(forest_nodes, "LARGE_NODE_ROWS", 0)
    n_trees, n_features = 2000, 4
    config = GrowthConfig(
        n_trees,
        sample_feature_subsets(n_features, [n_features], 0),
        np.ones(n_trees),
        SplitLimits(30, 2),
    )
    root_indices, labels = np.divmod(np.arange(2 * n_trees), 2)
    bins = np.repeat(labels[:, None], n_features, axis=1).astype(np.uint8)

    tracemalloc.start()
    try:
        nodes = build_subtrees(
            create_root_nodes(np.arange(n_trees)),
            root_indices,
            bins,
            (2 + labels).astype(np.uint8),
            config,
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert nodes["probability"].tolist() == [0.5] * n_trees + [0, 1] * n_trees
    full_histogram_bytes = n_trees * n_features * MAX_BINS * 8
    assert peak_bytes < full_histogram_bytes / 4
