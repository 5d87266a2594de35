"""Tests for model fitting, tuning and evaluation on the sample tables, measured by held-out accuracy."""

import json

import numpy as np
import pytest
from creditloom.models.families import BOOSTING
from creditloom.operators.sampling import with_shuffled_folds
from creditloom.plans import features, fitting
from creditloom.plans.features_sql import FEATURE_TABLES
from tests.support import (
    fit_reference_logistic,
    pairwise_auc,
    run_sql,
    to_pandas,
)

REDUCED_BOOSTING = BOOSTING.narrowed(
    feature_share=[0.8],
    learning_rate=[0.01, 0.1],
    max_depth=[3, 7],
    n_trees=[100],
    row_share=[0.8],
).using(overlap=True)


@pytest.fixture(scope="module")
def feature_rows(medium_dir):
    return (
        run_sql(FEATURE_TABLES, medium_dir)
        .to_pandas()
        .set_index("loan_id")
        .sort_index()
    )


@pytest.fixture(scope="module")
def labelled(feature_rows):
    return feature_rows[feature_rows["dataset"] == "train"]


@pytest.fixture(scope="module")
def exact_scores(feature_rows, labelled):
    return fit_reference_logistic(labelled)(feature_rows)


@pytest.fixture(scope="module")
def logistic_auc(labelled, exact_scores):
    return pairwise_auc(labelled["label"], exact_scores[labelled.index])


def test_logistic_coefficients_and_scores_match_reference_model(
    spark, medium_dir, feature_rows, exact_scores
):
    terms_pdf = to_pandas(fitting.fit_logistic_regression(spark, medium_dir)).set_index(
        "term"
    )
    scaled_pdf = (
        feature_rows.assign(intercept=1)[terms_pdf.index] - terms_pdf["center"]
    ) / terms_pdf["scale"]
    np.testing.assert_allclose(
        1 / (1 + np.exp(-scaled_pdf @ terms_pdf["coefficient"])),
        exact_scores,
        atol=1e-7,
    )

    scored_pdf = to_pandas(
        fitting.score_with_logistic_regression(spark, medium_dir)
    ).sort_values("loan_id")
    np.testing.assert_allclose(scored_pdf["score"], exact_scores, atol=1e-7)
    assert (scored_pdf["prediction"] == (scored_pdf["score"] > 0.5)).all()


def test_credit_history_ranks_high_in_feature_importance(spark, medium_dir):
    importance_pdf = to_pandas(
        features.feature_importance(spark, medium_dir)
    ).sort_values("importance_rank")
    assert importance_pdf["importance"].sum() == pytest.approx(1)
    assert importance_pdf["importance"].is_monotonic_decreasing
    assert "credit_history" in importance_pdf["feature"][:3].tolist()
    assert importance_pdf["is_top_ten"].tolist() == [True] * 10 + [False] * 9
    assert importance_pdf["is_top_quartile"].tolist() == [True] * 5 + [False] * 14
