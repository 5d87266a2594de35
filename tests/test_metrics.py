"""Tests for metrics and curves on hand-checked inputs, and for the error bounds of approximate AUCs."""

import pytest

from creditloom.operators import curves, metrics
from creditloom.plans import run_reports, run_reports_sql
from creditloom.sources.tables import create_local_table
from tests.support import assert_same_rows, run_sql, to_pandas


def create_scores_df(spark, pairs):
    return create_local_table(
        spark, [(1, *pair) for pair in pairs], "model int, label int, score double"
    )


def test_metrics_with_tied_scores(spark):
    scores_df = create_scores_df(
        spark,
        [
            (1, 0.9),
            (0, 0.9),
            (1, 0.8),
            (1, 0.6),
            (0, 0.5),
            (1, 0.4),
            (0, 0.4),
            (0, 0.1),
        ],
    )
    metrics_df = curves.compute_metrics(
        curves.compute_threshold_counts(scores_df, ["model"]), ["model"]
    )
    row = curves.round_metrics(metrics_df).first()
    assert (row.roc_auc, row.pr_auc, row.tp, row.fp, row.fn, row.tn) == (
        0.6875,
        0.6568,
        3,
        1,
        1,
        3,
    )
    without_pr_auc_df = curves.compute_metrics_without_pr_auc(scores_df, ["model"])
    assert_same_rows(without_pr_auc_df, metrics_df.select(*without_pr_auc_df.columns))


@pytest.mark.parametrize(
    "counts, expected",
    [
        ((74, 9, 11, 29), (0.8374, 0.8916, 0.8706, 0.8810)),
        ((76, 12, 9, 26), (0.8293, 0.8636, 0.8941, 0.8786)),
        ((70, 9, 15, 29), (0.8049, 0.8861, 0.8235, 0.8537)),
        ((0, 0, 7, 25), (0.7813, 0, 0, 0)),
    ],
)
def test_decision_metrics(spark, counts, expected):
    confusion_df = create_local_table(
        spark, [counts], "tp long, fp long, fn long, tn long"
    )
    assert (
        curves.round_metrics(metrics.with_decision_metrics(confusion_df)).first()[4:]
        == expected
    )


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_approximate_aucs_are_within_error_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    roc_pdf, pr_pdf = (
        run_sql(sql, data_dir).to_pandas()
        for sql in (run_reports_sql.ROC_AREAS, run_reports_sql.PR_AREAS)
    )
    exact_pdf = roc_pdf.merge(pr_pdf).sort_values("run_id")
    approx_pdf = to_pandas(run_reports.approx_curve_areas(spark, data_dir)).sort_values(
        "run_id"
    )
    for name, tolerance in {
        "run_id": 0,
        "n_positive": 0,
        "n_negative": 0,
        "roc_auc": 0.005,
        "pr_auc": 0.01,
    }.items():
        assert approx_pdf[name].tolist() == pytest.approx(
            exact_pdf[name].tolist(), abs=tolerance, nan_ok=True
        )
