"""Tests that check logistic regression, random forest and boosting against their definitions on synthetic data."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler

from creditloom.models import forest_growth, training_sets
from creditloom.models.binning import to_bins
from creditloom.models.boosting import BoostedModels, BoostingSettings
from creditloom.models.families import (
    BOOSTING,
    FAMILIES,
    FOREST,
    LOGISTIC,
    build_param_grid,
)
from creditloom.models.forest import ForestModels, ForestSettings
from creditloom.models.forest_growth import GrowthLimits
from creditloom.models.forest_nodes import (
    GrowthConfig,
    SplitLimits,
    bootstrap_counts,
    sample_feature_subsets,
)
from creditloom.models.logistic import LogisticModels, LogisticSettings
from creditloom.models.training_sets import TrainingSets
from creditloom.operators.arrow_tasks import sum_over_partitions
from creditloom.operators.sampling import balanced_weights, boosting_weights
from creditloom.session import get_partition_count, get_task_slots
from creditloom.sources.storage import checkpoint
from tests.support import pairwise_auc, to_pandas

FEATURES = [
    "strong",
    "weak",
    "noise",
    "flag",
    "other_flag",
    "steps",
    "constant",
    "huge",
    "copy",
]
SMALL_SETTINGS = [
    (LOGISTIC, LogisticSettings(0.1)),
    (FOREST, ForestSettings(n_trees=6)),
    (
        BOOSTING,
        BoostingSettings(feature_share=0.8, max_depth=3, n_trees=5, row_share=0.8),
    ),
]


def make_rows(n_rows, seed):
    """Generate rows with a learnable label, a constant feature and a duplicated feature; a third share identical features."""
    rng = np.random.default_rng(seed)
    rows = pd.DataFrame(rng.normal(size=(n_rows, 3)), columns=FEATURES[:3])
    rows = rows.assign(
        flag=rng.integers(0, 2, n_rows), other_flag=rng.integers(0, 2, n_rows)
    )
    rows = rows.assign(
        steps=rng.integers(0, 7, n_rows),
        constant=0.1,
        huge=1e12 + 1e9 * rng.random(n_rows),
    )
    rows.iloc[::3] = rows.iloc[0]
    log_odds = (
        2 * rows["strong"]
        + 0.5 * rows["weak"]
        + 2 * (rows["flag"] ^ rows["other_flag"])
    )
    label = (rng.logistic(size=n_rows) < log_odds).astype(np.int32)
    return rows.assign(copy=rows["weak"], id=np.arange(n_rows), label=label)


def to_spark_df(spark, rows):
    return spark.createDataFrame(pa.Table.from_pandas(rows, preserve_index=False))


def collect_scores(models, rows, **options):
    return np.stack(
        to_pandas(models.score(rows, **options)).sort_values("id")["scores"]
    )


@pytest.fixture(scope="module")
def rows(spark):
    return to_spark_df(spark, make_rows(1500, seed=0))


@pytest.fixture(scope="module")
def sets(rows):
    return TrainingSets.of(rows, "id", FEATURES)


def test_multi_stage_sum_over_many_partitions(spark):
    def summarise(batches):
        ids = np.concatenate([batch["id"].to_numpy() for batch in batches])
        return {
            parity: np.array([(ids % 2 == parity).sum(), ids[ids % 2 == parity].sum()])
            for parity in (0, 1)
        }

    sums = sum_over_partitions(spark.range(0, 1000, numPartitions=70), 70, summarise)
    assert {parity: total.tolist() for parity, total in sums.items()} == {
        0: [500, 249_500],
        1: [500, 250_000],
    }


def test_rows_are_stored_once_and_each_training_set_spans_multiple_partitions(rows):
    many_sets = TrainingSets.of(rows, "id", FEATURES, "true", 12)
    partition_counts_df = (
        many_sets.rows.selectExpr("set_no", "spark_partition_id()")
        .distinct()
        .groupBy("set_no")
        .count()
    )
    assert [row["count"] > 1 for row in partition_counts_df.collect()] == [True] * 12
    assert many_sets.table.count() == rows.count()


def test_bins_are_exact_for_low_cardinality_and_equal_frequency_otherwise(spark):
    skewed_values = np.random.default_rng(0).lognormal(0, 3, 40_000)
    low_cardinality_values = np.append(np.zeros(39_996), [-1e300, 1e-9, 2e-9, 7])
    pdf = pd.DataFrame(
        {
            "spread": skewed_values,
            "offset": 1e12 + skewed_values.argsort(),
            "few": low_cardinality_values,
            "label": np.int32(0),
        }
    )
    sets = TrainingSets.of(
        to_spark_df(spark, pdf.assign(id=pdf.index)), "id", ["spread", "offset", "few"]
    )
    for max_bins in (5, 64):
        *quantile_edges, exact_edges = sets.bin_edges(max_bins)[0]
        assert exact_edges.tolist() == pytest.approx([-5e299, 5e-10, 1.5e-9, 3.5])
        for bins in to_bins(pdf[["spread", "offset"]].to_numpy().T, quantile_edges):
            assert np.bincount(bins).tolist() == pytest.approx(
                [len(pdf) / max_bins] * max_bins, rel=0.13
            )


def test_boosting_splits_on_rare_flags(spark):
    flag_exprs = [f"int(id % 20000 = {i}) AS flag_{i}" for i in range(8)]
    df = spark.range(1_000_000).selectExpr(
        "id", "int(id % 20000 < 8) AS label", *flag_exprs
    )
    sets = TrainingSets.of(df, "id", df.columns[2:])
    assert [edges.tolist() for edges in sets.bin_edges(32)[0]] == [[0.5]] * 8
    (tree,) = (
        BoostedModels.fit(sets, [BoostingSettings(max_depth=11, n_trees=1)])
        .sequences[0]
        .cuts
    )
    assert set(tree.tolist()) == set(range(9))


@pytest.mark.parametrize(
    "family, settings", SMALL_SETTINGS, ids=["logistic", "forest", "boosting"]
)
def test_well_partitioned_rows_give_the_same_models_without_a_shuffle(
    rows, monkeypatch, family, settings
):
    checkpointed_df = checkpoint(
        rows.drop("copy").repartition(get_task_slots(rows.sparkSession) + 1)
    )
    membership = "set_no = id % 2"
    shuffled_sets = TrainingSets.of(checkpointed_df, "id", FEATURES[:8], membership, 2)
    monkeypatch.setattr(training_sets, "ROWS_PER_FULL_PARTITION", 1)
    unshuffled_sets = TrainingSets.of(
        checkpointed_df, "id", FEATURES[:8], membership, 2
    )
    assert (shuffled_sets.partitions, unshuffled_sets.partitions) == (
        2,
        get_partition_count(checkpointed_df),
    )
    shuffled_scores, unshuffled_scores = (
        collect_scores(family.models.fit(sets, [settings]), checkpointed_df)
        for sets in (shuffled_sets, unshuffled_sets)
    )
    np.testing.assert_allclose(shuffled_scores, unshuffled_scores, atol=1e-5)


@pytest.mark.parametrize("c", [0.01, 10.0])
def test_logistic_fit_matches_mllib(spark, sets, c):
    fitted = LogisticModels.fit(sets, [LogisticSettings(c)])
    pdf = to_pandas(sets.rows)
    stddevs = pdf[FEATURES].std(ddof=0).mask(pdf[FEATURES].nunique() == 1, 1.0)
    np.testing.assert_allclose(fitted.centers[0], pdf[FEATURES].mean())
    np.testing.assert_allclose(fitted.scales[0], stddevs)

    pdf[FEATURES] = (pdf[FEATURES] - fitted.centers[0]) / stddevs
    pdf["weight"] = np.array(balanced_weights(*sets.class_sizes[0]))[pdf["label"]]
    assembled_df = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        to_spark_df(spark, pdf).coalesce(1)
    )
    mllib_estimator = LogisticRegression(
        regParam=1 / (c * len(pdf)),
        standardization=False,
        weightCol="weight",
        tol=1e-12,
    )
    expected = mllib_estimator.fit(assembled_df)
    np.testing.assert_allclose(
        fitted.coefficients[0], [*expected.coefficients, expected.intercept], atol=1e-4
    )


def test_logistic_fit_converges_on_separable_data(spark):
    pdf = make_rows(300, seed=1)
    pdf["label"] = (pdf["noise"] > 1.5).astype(np.int32)
    df = to_spark_df(spark, pdf)
    fitted = LogisticModels.fit(
        TrainingSets.of(df, "id", FEATURES), [LogisticSettings(1e6)]
    )
    assert ((collect_scores(fitted, df)[:, 0] > 0.5) == pdf["label"]).all()


def test_forest_splits_are_optimal_among_candidate_features(sets):
    fitted = ForestModels.fit(
        sets, [ForestSettings(n_trees=2)], budget=GrowthLimits(rows_per_plot=100)
    )
    nodes = fitted.waves[0].load(with_subtrees=True).nodes
    pdf = to_pandas(sets.rows)
    bins = to_bins(pdf[FEATURES].to_numpy(float).T, fitted.edges[0])
    label = pdf["label"].to_numpy()
    candidate_features = GrowthConfig(
        2,
        sample_feature_subsets(len(FEATURES), [3], sets.seed),
        np.ones(2),
        SplitLimits(30, 2),
    ).offered_features(nodes)

    def check_subtree(node_id, row_ids, weight):
        def impurity(subset):
            return (
                weight[subset]
                @ label[subset]
                * (weight[subset] @ (1 - label[subset]))
                / weight[subset].sum()
            )

        def split_cost(feature, last_left_bin):
            goes_left = bins[feature, row_ids] <= last_left_bin
            return impurity(row_ids[goes_left]) + impurity(row_ids[~goes_left])

        node = nodes[node_id]
        assert node["rows"] == len(row_ids)
        assert node["probability"] == pytest.approx(
            np.average(label[row_ids], weights=weight[row_ids]), abs=1e-6
        )
        costs = [
            split_cost(feature, threshold)
            for feature in candidate_features[:, node_id]
            for threshold in np.unique(bins[feature, row_ids])[:-1]
        ]
        assert (node["left"] > 0) == (bool(costs) and impurity(row_ids) > 0)
        if node["left"]:
            assert split_cost(node["feature"], node["bin"]) == pytest.approx(min(costs))
            assert node["gain"] == pytest.approx(
                impurity(row_ids) - min(costs), abs=1e-4
            )
            goes_right = bins[node["feature"], row_ids] > node["bin"]
            check_subtree(node["left"], row_ids[~goes_right], weight)
            check_subtree(node["left"] + 1, row_ids[goes_right], weight)

    for tree, counts in enumerate(
        bootstrap_counts(pdf["draw"].to_numpy().view(np.uint64), np.arange(2))
    ):
        assert (counts.mean(), (counts == 0).mean()) == pytest.approx(
            (1, 1 / np.e), abs=0.06
        )
        check_subtree(
            tree,
            np.flatnonzero(counts),
            counts * np.where(label, (1 - label).sum() / label.sum(), 1),
        )


def test_forest_scores_are_independent_of_growth_and_broadcast_limits(sets, rows):
    candidates = build_param_grid(
        ForestSettings, max_depth=[1, 4, None], min_split_rows=[2, 90], n_trees=[3, 7]
    )
    budgets = (
        GrowthLimits(),
        GrowthLimits(rows_per_plot=120),
        GrowthLimits(rows_per_plot=120, max_crown_bytes=100),
    )
    default_fit, deep_top_tree_fit, tiny_top_tree_fit = (
        ForestModels.fit(sets, candidates, budget=budget) for budget in budgets
    )
    default_size, deep_size, tiny_size = (
        len(fit.waves[0].load(False).nodes)
        for fit in (default_fit, deep_top_tree_fit, tiny_top_tree_fit)
    )
    assert deep_size > 2 * default_size and (
        len(tiny_top_tree_fit.waves),
        tiny_size,
    ) == (7, 3)
    expected = collect_scores(default_fit, rows)
    np.testing.assert_array_equal(collect_scores(tiny_top_tree_fit, rows), expected)
    np.testing.assert_array_equal(collect_scores(deep_top_tree_fit, rows), expected)
    np.testing.assert_array_equal(
        collect_scores(deep_top_tree_fit, rows.coalesce(1), max_broadcast_bytes=0),
        expected,
    )
    np.testing.assert_array_equal(
        collect_scores(default_fit, rows, max_broadcast_bytes=0), expected
    )


def test_shallow_forests_train_without_shuffling_rows(sets, rows, monkeypatch):
    candidates = [ForestSettings(max_depth=8, n_trees=5)]
    shuffled_fit = ForestModels.fit(
        sets, candidates, budget=GrowthLimits(max_aggregated_depth=0)
    )
    monkeypatch.delattr(forest_growth, "_grow_plots")
    np.testing.assert_array_equal(
        collect_scores(ForestModels.fit(sets, candidates), rows),
        collect_scores(shuffled_fit, rows),
    )


def test_forest_importances_rank_strongest_feature_first(sets):
    importances = dict(
        ForestModels.fit(sets, [ForestSettings(n_trees=20)]).importances().collect()
    )
    assert sum(importances.values()) == pytest.approx(1)
    assert max(importances, key=importances.get) == "strong"
    assert importances["constant"] == 0


@pytest.mark.parametrize(
    "depth, options", [(4, {}), (2, {"overlap": True})], ids=["default", "overlapping"]
)
def test_boosted_trees_fit_gradients_of_previous_trees(sets, rows, depth, options):
    fitted = (
        BOOSTING.using(**options)
        .fit(sets, BoostingSettings(max_depth=depth, n_trees=24))
        .fitted
    )
    pdf = to_pandas(rows).sort_values("id")
    label = pdf["label"].to_numpy()
    weight = np.array(boosting_weights(*sets.class_sizes[0]))[label]
    split_masks = [
        pdf[name] > edge
        for name, edges in zip(FEATURES, fitted.edges[0])
        for edge in edges
    ]
    goes_right = np.array([np.zeros(len(pdf), bool), *split_masks])

    margin = np.zeros(len(pdf))
    for splits, leaves in zip(fitted.sequences[0].cuts, fitted.sequences[0].leaves):
        probability = 1 / (1 + np.exp(-margin))
        row_nodes = np.zeros(len(pdf), int)
        gradient = weight * (probability - label)
        hessian = weight * probability * (1 - probability)
        for node_id, split in enumerate(splits):
            child_masks = np.array(
                [
                    goes_right & (row_nodes == node_id),
                    ~goes_right & (row_nodes == node_id),
                ]
            )
            gains = ((child_masks @ gradient) ** 2 / (child_masks @ hessian + 1)).sum(
                axis=0
            )
            if node_id > 0 or not options:
                is_allowed = (child_masks @ hessian >= 1).all(axis=0) | (
                    np.arange(len(gains)) == 0
                )
                assert gains[split] == pytest.approx(gains[is_allowed].max(), abs=1e-7)
            row_nodes = np.where(
                row_nodes == node_id, 2 * node_id + 1 + goes_right[split], row_nodes
            )
        leaf_ids = row_nodes - len(splits)
        newton_steps = -np.bincount(leaf_ids, gradient, len(leaves)) / (
            np.bincount(leaf_ids, hessian, len(leaves)) + 1
        )
        np.testing.assert_allclose(leaves, 0.3 * newton_steps, atol=1e-10)
        margin += leaves[leaf_ids]
    np.testing.assert_allclose(
        collect_scores(fitted, rows)[:, 0], 1 / (1 + np.exp(-margin)), atol=1e-12
    )


def test_boosting_without_subsampling_is_independent_of_seed(spark, sets, rows):
    holdout_df = to_spark_df(spark, make_rows(1000, seed=5))
    reseeded_sets = TrainingSets.of(rows, "id", FEATURES, seed=7)
    original_fit, reseeded_fit = (
        BoostedModels.fit(train_sets, [BoostingSettings(n_trees=8)])
        for train_sets in (sets, reseeded_sets)
    )
    np.testing.assert_allclose(
        collect_scores(original_fit, holdout_df),
        collect_scores(reseeded_fit, holdout_df),
        rtol=1e-10,
    )


def test_overlapping_trees_preserves_holdout_auc(spark, sets):
    holdout_pdf = make_rows(3000, seed=5).drop_duplicates(FEATURES)
    fits = [
        BoostedModels.fit(sets, [BoostingSettings(max_depth=3, n_trees=25)], overlap)
        for overlap in (False, True)
    ]
    scores = [
        collect_scores(fit, to_spark_df(spark, holdout_pdf))[:, 0] for fit in fits
    ]
    sequential_auc, overlapped_auc = (
        pairwise_auc(holdout_pdf["label"], model_scores) for model_scores in scores
    )
    assert overlapped_auc > max(0.8, sequential_auc - 0.01)


@pytest.mark.parametrize(
    "family, candidates",
    [
        (LOGISTIC, [LogisticSettings(1.0), LogisticSettings(0.01)]),
        (
            FOREST,
            [ForestSettings(None, "log2", 2, 9), ForestSettings(5, "sqrt", 10, 4)],
        ),
        (
            BOOSTING,
            [
                BoostingSettings(*params)
                for params in [
                    (1.0, 0.3, 2, 3),
                    (1.0, 0.3, 3, 6),
                    (0.8, 0.1, 3, 4, 0.8),
                ]
            ],
        ),
    ],
    ids=["logistic", "forest", "boosting"],
)
def test_models_fitted_in_shared_passes_match_separate_fits(rows, family, candidates):
    features = FEATURES[:8]
    scoring_df = rows.drop("copy")
    full_and_odd_id_sets = TrainingSets.of(rows, "id", features, "set_no <= id % 2", 2)
    joint_fit = family.models.fit(full_and_odd_id_sets, candidates)
    separate_fit = family.models.fit(
        TrainingSets.of(rows.where("id % 2 = 1").repartition(3), "id", features),
        candidates[-1:],
    )
    np.testing.assert_allclose(
        collect_scores(joint_fit, scoring_df)[:, -1],
        collect_scores(separate_fit, scoring_df)[:, 0],
        atol=1e-6,
    )


def test_fit_requires_both_classes(rows):
    single_class_sets = TrainingSets.of(rows.where("label = 1"), "id", FEATURES)
    for family in FAMILIES:
        with pytest.raises(ValueError, match="both classes"):
            family.fit(single_class_sets)


def test_param_grids_vary_last_parameter_fastest():
    assert [len(family.grid) for family in FAMILIES] == [4, 72, 108]
    assert FOREST.grid[1] == ForestSettings(4, "sqrt", 2, 200)
    assert BOOSTING.grid[2] == BoostingSettings(0.8, 0.01, 3, 200, 0.8)
