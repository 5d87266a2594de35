"""Tests for physical plan properties that matter on a large cluster but not on small data."""

from types import SimpleNamespace

import pytest

from creditloom.operators import ranking
from creditloom.plans import cleaning, exploration, features, run_reports
from creditloom.sources.storage import checkpoint, new_temp_path, get_shared_dir
from tests.support import get_physical_plan


def test_filters_and_column_pruning_are_pushed_down(spark, small_dir):
    plan = get_physical_plan(
        exploration.approval_rate_by_credit_history(spark, small_dir)
    )
    assert "ReadSchema: struct<credit_history:double,loan_status:string>" in plan
    assert "In(true_label, [0,1])" in get_physical_plan(
        run_reports.threshold_metrics(spark, small_dir)
    )


@pytest.mark.parametrize(
    "query",
    [
        cleaning.impute_median,
        features.standard_scale,
    ],
)
def test_fitted_transforms_avoid_shuffles_and_python_udfs(spark, small_dir, query):
    plan = get_physical_plan(query(spark, small_dir))
    assert not any(operator in plan for operator in ("Exchange", "Python", "InArrow"))


@pytest.mark.parametrize(
    "query",
    [run_reports.roc_points, run_reports.roc_area, run_reports.metrics_by_segment],
)
def test_ranking_queries_avoid_single_partition_and_cross_join(spark, small_dir, query):
    plan = get_physical_plan(query(spark, small_dir))
    assert not any(
        operator in plan
        for operator in ("SinglePartition", "CartesianProduct", "NestedLoop")
    )


def test_range_buckets_stay_small_given_only_row_count_upper_bound(spark, monkeypatch):
    monkeypatch.setattr(ranking, "ROWS_PER_BUCKET", 500)
    scores = spark.range(20_000).selectExpr("pow(id / 20000, 9) AS score")
    bucketed_df = ranking.with_range_bucket(
        scores,
        "score",
        ranking.estimate_range_boundaries(scores, "score", max_rows=64_000),
    )
    assert (
        max(row["count"] for row in bucketed_df.groupBy("bucket").count().collect())
        < 1000
    )


def test_checkpoints_and_temp_paths_use_configured_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
    assert new_temp_path(spark, "job").startswith(checkpoint_dir)


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
