"""Tests for evaluating a saved model on later loan decisions, checked against an in-memory event replay."""

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from creditloom.plans import features_sql, later_decisions
from creditloom.sources.storage import MissingInputError
from creditloom.sources.tables import read_table
from tests.support import fit_reference_logistic, pairwise_auc, read_report, run_sql

ORDERED_EVENTS_SQL = """
    SELECT DISTINCT event_id, loan_id, loan_status, make_timestamp(epoch_us(event_time)) AS time FROM loan_feed
    WHERE loan_id IS NOT NULL AND event_time IS NOT NULL ORDER BY time, event_id"""


def test_each_decision_is_joined_to_latest_preceding_score(spark, data_dir, tmp_path):
    events_pdf = (
        run_sql(features_sql.NEW_APPLICATION_FEATURES, data_dir)
        .to_pandas()
        .set_index("event_id")
    )
    train_pdf = run_sql(
        f"{features_sql.FEATURE_TABLES} WHERE dataset = 'train'", data_dir
    ).to_pandas()
    scores = fit_reference_logistic(train_pdf)(events_pdf).round(12).to_dict()
    last_scored_event = {}
    decisions = {}
    for event_id, loan_id, status, event_time in zip(
        *run_sql(ORDERED_EVENTS_SQL, data_dir).to_pydict().values()
    ):
        if status is None and event_id in scores:
            last_scored_event[loan_id] = event_id
        elif status in ("Y", "N"):
            week_start = event_time.date() - timedelta(event_time.weekday())
            decisions[loan_id] = (
                event_id,
                last_scored_event.get(loan_id),
                status == "Y",
                week_start,
            )

    report = later_decisions.evaluate_on_later_decisions(
        spark, data_dir, str(tmp_path)
    ).collect()
    columns = ["loan_id", "deciding_event_id", "scored_event_id", "label"]
    decisions_df = spark.read.parquet(f"{tmp_path}/decisions").select(columns)
    assert sorted(map(tuple, decisions_df.collect())) == sorted(
        (key, *decision[:3]) for key, decision in decisions.items()
    )

    pairs_by_week = defaultdict(list)
    for _, scored_event_id, label, week in decisions.values():
        pairs_by_week[week].append((label, scores.get(scored_event_id, np.nan)))
    assert (
        len(report)
        == len(pairs_by_week)
        == len(read_report(tmp_path / "weekly_quality"))
    )
    for row in report:
        pairs = np.array(pairs_by_week[row.decision_week])
        labels, week_scores = pairs[~np.isnan(pairs[:, 1])].T
        assert (row.n_decided, row.n_scored, row.n_positive) == (
            len(pairs),
            len(labels),
            labels.sum(),
        )
        assert row.accuracy == (
            pytest.approx(np.mean((week_scores > 0.5) == labels), abs=5.1e-5)
            if len(labels)
            else None
        )
        roc_auc = (
            pytest.approx(pairwise_auc(labels, week_scores), abs=5.1e-5)
            if len(set(labels)) == 2
            else None
        )
        assert row.roc_auc == roc_auc


def test_raises_when_saved_model_is_missing(spark, small_dir, tmp_path):
    with pytest.raises(MissingInputError):
        later_decisions.write_weekly_quality(
            read_table(spark, small_dir, "loan_feed"), *[str(tmp_path)] * 3
        )
