"""Tests for how large-forest training and scoring are partitioned, using small forests with lowered limits."""

from unittest.mock import Mock

import numpy as np
import pytest

from creditloom.models import forest_growth, forest_nodes, forest_voting
from creditloom.models.forest import ForestModels, ForestSettings
from creditloom.models.forest_nodes import (
    GrowthConfig,
    SplitLimits,
    TreeTraverser,
    sample_feature_subsets,
    build_subtrees,
    create_root_nodes,
)
from creditloom.models.training_sets import TrainingSets
from creditloom.session import get_task_slots


@pytest.fixture(scope="module")
def rows(spark):
    columns = (
        "id",
        "int(pmod(hash(id), 40) < id % 37) AS label",
        "id % 37 AS x",
        "id % 11 AS y",
    )
    return spark.range(0, 600, numPartitions=2).selectExpr(*columns)


def test_histogram_and_sort_based_splits_build_identical_subtrees(monkeypatch):
    rng = np.random.default_rng(0)
    bins = rng.integers(0, [2, 2, 9, 256], (3000, 4)).astype(np.uint8)
    tags = rng.integers(2, 8, 3000, np.uint8)
    config = GrowthConfig(
        2, sample_feature_subsets(4, [2], 0), np.array([1, 0.4]), SplitLimits(30, 2)
    )
    root_ids = np.arange(3000) % 2
    monkeypatch.setattr(forest_nodes, "PAIRS_AT_ONCE", 400)
    leaves_per_run = []
    for large_node_rows in (0, 40, 10_000):
        monkeypatch.setattr(forest_nodes, "LARGE_NODE_ROWS", large_node_rows)
        nodes = build_subtrees(
            create_root_nodes(np.arange(2)), root_ids, bins, tags, config
        )
        (leaf_ids,) = TreeTraverser(nodes, [config.limits]).stops(
            root_ids, bins, np.arange(3000)
        )
        np.testing.assert_array_equal(
            nodes["rows"][leaf_ids], np.bincount(leaf_ids)[leaf_ids]
        )
        leaves_per_run.append(nodes[leaf_ids].tolist())
    assert leaves_per_run[0] == leaves_per_run[1] == leaves_per_run[2]


def test_tree_batches_share_top_tree_training_passes(spark, rows, monkeypatch):
    split_spy = Mock(wraps=forest_growth._split_frontier)
    monkeypatch.setattr(forest_growth, "_split_frontier", split_spy)
    budget = forest_growth.GrowthLimits(rows_per_slot=600 // get_task_slots(spark))
    fitted = ForestModels.fit(
        TrainingSets.of(rows, "id", ["x", "y"]),
        [ForestSettings(n_trees=3)],
        budget=budget,
    )
    assert (len(fitted.waves), split_spy.call_count) == (
        3,
        forest_growth.MIN_TOP_TREE_DEPTH,
    )


def test_shuffle_scoring_checkpoints_rows_once_for_all_tree_batches(
    spark, rows, monkeypatch
):
    sets = TrainingSets.of(rows, "id", ["x", "y"], "set_no = id % 2", 2)
    candidates = [ForestSettings(n_trees=3), ForestSettings(max_depth=1, n_trees=2)]
    fitted = ForestModels.fit(
        sets,
        candidates,
        budget=forest_growth.GrowthLimits(rows_per_slot=800 // get_task_slots(spark)),
    )
    checkpoint_spy = Mock(wraps=forest_voting.checkpoint)
    monkeypatch.setattr(forest_voting, "checkpoint", checkpoint_spy)
    assert sorted(fitted.score(rows, max_broadcast_bytes=0).collect()) == sorted(
        fitted.score(rows).collect()
    )
    row_checkpoints = [
        call
        for call in checkpoint_spy.call_args_list
        if {"id", "block"} & set(call.args[0].columns)
    ]
    assert len(fitted.waves) > len(row_checkpoints) == 1
