"""Tests for scoring forests that are too large to broadcast, using small forests with lowered limits."""

import pytest

from creditloom.models import forest, forest_lanes
from creditloom.models.families import build_param_grid
from creditloom.models.forest import ForestModels, ForestSettings
from creditloom.models.forest_growth import GrowthLimits
from creditloom.models.forest_nodes import NODE_DTYPE
from creditloom.models.training_sets import TrainingSets
from creditloom.session import get_task_slots


def test_trees_that_fit_in_a_task_match_broadcast_scores_without_shuffle_voting(
    spark, monkeypatch
):
    columns = (
        "id",
        "int(pmod(hash(id), 40) < id % 37) AS label",
        "id % 37 AS x",
        "id % 11 AS y",
    )
    train_df = spark.range(0, 600, numPartitions=2).selectExpr(*columns)
    candidates = build_param_grid(
        ForestSettings, max_depth=[1, 4, None], min_split_rows=[2, 30], n_trees=[2, 5]
    )
    budget = GrowthLimits(rows_per_plot=50, rows_per_slot=2000 // get_task_slots(spark))
    fitted = ForestModels.fit(
        TrainingSets.of(train_df, "id", ["x", "y"], "set_no = id % 2", 2),
        candidates,
        budget=budget,
    )
    scoring_df = train_df.union(
        train_df.selectExpr("null", "label", "nullif(x, 3)", "y")
    )
    expected = sorted(fitted.score(scoring_df).collect(), key=str)

    monkeypatch.delattr(forest, "vote_by_shuffle")
    monkeypatch.setattr(forest_lanes, "LANE_BYTES", 13_000)
    half_subtree_bytes = (
        sum(wave.n_subtree_nodes for wave in fitted.waves) * NODE_DTYPE.itemsize // 2
    )
    assert (
        sorted(
            fitted.score(scoring_df, max_broadcast_bytes=half_subtree_bytes).collect(),
            key=str,
        )
        == expected
    )
    assert (
        fitted.score(
            train_df.filter("id < 0"), max_broadcast_bytes=half_subtree_bytes
        ).count()
        == 0
    )
