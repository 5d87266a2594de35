"""Tests for tie-breaking and rounding in reports, using small runs with hand-computed expected values."""

import pytest

from creditloom.plans import exploration, run_reports
from tests.awkward_data import make_applications, write_tables

LOGISTIC = "logistic_regression"
FOREST = "random_forest"
BOOSTING = "boosted_trees"


def make_scores_with_auc(n_below: int, n_negative: int) -> list[tuple[int, float]]:
    """Return (label, score) pairs where one positive outscores ``n_below`` negatives, so ROC-AUC is ``n_below / n_negative``."""
    return [(1, 0.6), *[(0, 0.1)] * n_below, *[(0, 0.9)] * (n_negative - n_below)]


def write_run_tables(base_dir, runs: list[tuple[dict, list]]) -> str:
    """Write run tables from (metadata, label/score pairs) tuples, with run IDs from 0, and return the data directory."""
    run_records = [
        {"run_id": run_id, "study_id": 1, "strategy": "class_weight"} | run
        for run_id, (run, _) in enumerate(runs)
    ]
    score_records = [
        {"run_id": run_id, "loan_id": "A", "true_label": label, "score": score}
        for run_id, (_, rows) in enumerate(runs)
        for label, score in rows
    ]
    return write_tables(base_dir, model_runs=run_records, model_scores=score_records)


def collect_sorted_rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_best_model_ranks_by_rounded_auc_then_family_and_run_id(spark, tmp_path):
    # 31/32 is 0.96875 and rounds up to 0.9688, which is also 1211/1250.
    run_specs = [
        (BOOSTING, 1211, 1250),
        (FOREST, 31, 32),
        (FOREST, 1211, 1250),
        (LOGISTIC, 30, 32),
    ]
    runs = [
        ({"model_name": name, "run_kind": "holdout"}, make_scores_with_auc(*auc))
        for name, *auc in run_specs
    ]
    assert collect_sorted_rows(
        run_reports.best_model(spark, write_run_tables(tmp_path, runs))
    ) == [(1, 1, FOREST, 0.9688, 0.6667)]


def test_best_strategy_ties_on_rounded_sums_but_uses_unrounded_auc_for_difference(
    spark, tmp_path
):
    run_specs = [
        (FOREST, "class_weight", 1),
        (FOREST, "smote", 2),
        (BOOSTING, "smote", 3),
    ]
    run_specs += [(BOOSTING, "class_weight", 2), (BOOSTING, "smote", 1)]
    runs = [
        (
            {"model_name": name, "run_kind": "imbalance", "strategy": strategy},
            make_scores_with_auc(n_below, 3),
        )
        for name, strategy, n_below in run_specs
    ]
    assert collect_sorted_rows(
        run_reports.best_strategy(spark, write_run_tables(tmp_path, runs))
    ) == [
        (1, BOOSTING, 0.6667, 0.3333, -0.3333, "class_weight"),
        (1, FOREST, 0.3333, 0.6667, 0.3333, "class_weight"),
    ]


def test_tuning_reports_handle_tied_and_incomplete_candidates_and_use_rounded_auc_for_lift(
    spark, tmp_path
):
    auc_numerators_by_candidate = {
        None: [1] * 5,
        1: [3] * 4,
        2: [1, 2, 2, 2, 3],
        3: [2] * 5,
    }
    runs = [
        (
            {
                "model_name": FOREST,
                "run_kind": "tuning" if candidate else "baseline",
                "candidate": candidate,
            },
            make_scores_with_auc(n_below, 3),
        )
        for candidate, fold_numerators in auc_numerators_by_candidate.items()
        for n_below in fold_numerators
    ]
    data_dir = write_run_tables(tmp_path, runs)
    two_thirds = pytest.approx(2 / 3)
    assert [
        row[2:]
        for row in collect_sorted_rows(
            run_reports.rank_tuning_candidates(spark, data_dir)
        )
    ] == [
        (1, 4, None, None, False),
        (2, 5, two_thirds, pytest.approx((2 / 45) ** 0.5), True),
        (3, 5, two_thirds, pytest.approx(0), False),
    ]
    assert collect_sorted_rows(run_reports.cv_summary(spark, data_dir)) == [
        (1, FOREST, 0.3333, 0.0, 0.6667, 0.3334)
    ]


def test_roc_drops_intermediate_points_and_score_at_threshold_predicts_rejection(
    spark, tmp_path
):
    rows = [
        (1, 0.9),
        (1, 0.8),
        (1, 0.7),
        (1, 0.6),
        (0, 0.6),
        (1, 0.5),
        (0, 0.5),
        (0, 0.3),
        (0, 0.2),
        (0, 0.2),
    ]
    data_dir = write_run_tables(
        tmp_path, [({"model_name": FOREST, "run_kind": "holdout"}, rows)]
    )
    expected_points = [
        (0, 0, None),
        (1, 0, 0.9),
        (3, 0, 0.7),
        (5, 2, 0.5),
        (5, 3, 0.3),
        (5, 5, 0.2),
    ]
    assert [
        row[1:4] for row in collect_sorted_rows(run_reports.roc_points(spark, data_dir))
    ] == expected_points

    rows = [(1, 0.9), (1, 0.5), (1, 0.4), (0, 0.5)]
    data_dir = write_run_tables(
        tmp_path, [({"model_name": FOREST, "run_kind": "holdout"}, rows)]
    )
    assert {
        row[1]: row[2:]
        for row in collect_sorted_rows(run_reports.per_class_report(spark, data_dir))
    } == {
        "approved": pytest.approx((1, 1 / 3, 1 / 2, 3, 1 / 2)),
        "rejected": pytest.approx((1 / 3, 1, 1 / 2, 1, 1 / 2)),
        "macro_avg": pytest.approx((2 / 3, 2 / 3, 1 / 2, 4, 1 / 2)),
        "weighted_avg": pytest.approx((5 / 6, 1 / 2, 1 / 2, 4, 1 / 2)),
    }


def test_invalid_statuses_count_only_in_totals(spark, tmp_path):
    train_rows = make_applications(
        loan_status=["Y", "Y", "Y", "N", "N", "y", None],
        credit_history=[1, 1, 0, 0, 2, 1, 1],
    )
    data_dir = write_tables(tmp_path, loan_train=train_rows)
    crosstab_df = exploration.crosstab_rates(spark, data_dir).filter(
        "column_name = 'credit_history'"
    )
    assert [row[1:] for row in collect_sorted_rows(crosstab_df)] == [
        ("0", 2, 1, 1, 50, 50),
        ("1", 3, 2, 0, 200 / 3, 0),
    ]
    assert collect_sorted_rows(exploration.imbalance_plan(spark, data_dir)) == [
        ("N", 2, 7 / 4, 3.5, 2, 2, 0),
        ("Y", 3, 7 / 6, pytest.approx(3.5), 2, 2, 0),
    ]
