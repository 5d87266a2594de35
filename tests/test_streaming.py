"""Tests that streaming results match batch results regardless of micro-batch boundaries and restarts."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from creditloom.loans import EVENT_SCHEMA
from creditloom.plans import features, features_sql, run_reports_sql
from creditloom.sources.tables import TABLE_SCHEMAS, read_table, stream_parquet
from creditloom.streaming import (
    editions,
    intake,
    intake_sql,
    live_scoring,
    monitoring,
    monitoring_sql,
    upsert,
)
from creditloom.streaming.feed import stream_feed, pre_deduplicate_events
from creditloom.streaming.sinks import read_output
from tests.support import assert_same_rows, fit_reference_logistic, run_sql, to_pandas


def remove_last_commit(output_dir):
    """Simulate a crash after a micro-batch was written but before Spark committed it to the checkpoint."""
    commits_dir = output_dir / "progress/commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def run_with_restart(spark, data_dir, table_name, tmp_path, start_query):
    """Stream a table to a query as four files, simulate a crash after the second, and return the output directory."""
    source_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    input_dir.mkdir()
    for file_index in range(4):
        pq.write_table(
            source_table.take(np.arange(file_index, len(source_table), 4)),
            input_dir / f"{file_index}.parquet",
        )
        if file_index % 2:
            start_query(
                stream_parquet(spark, str(input_dir), TABLE_SCHEMAS[table_name], 1),
                str(output_dir),
            ).awaitTermination()
        if file_index == 1:
            remove_last_commit(output_dir)
    return str(output_dir)


@pytest.mark.parametrize(
    "start, source, table, statement",
    [
        (
            monitoring.start_missing_profile,
            "loan_feed",
            "missing_profile",
            monitoring_sql.DAILY_MISSING_PROFILE,
        ),
        (
            monitoring.start_daily_approval_rates,
            "loan_feed",
            "approval_rates",
            monitoring_sql.DAILY_APPROVAL_RATES,
        ),
        (
            monitoring.start_threshold_metrics,
            "model_scores",
            "threshold_metrics",
            run_reports_sql.THRESHOLD_METRICS,
        ),
    ],
    ids=["gaps", "approvals", "metrics"],
)
def test_streaming_reports_recover_after_restart(
    spark, awkward_dir, tmp_path, start, source, table, statement
):
    output_dir = run_with_restart(spark, awkward_dir, source, tmp_path, start)
    assert_same_rows(
        read_output(spark, output_dir, table), run_sql(statement, awkward_dir)
    )


def test_validation_recovers_after_restart(spark, awkward_dir, tmp_path):
    output_dir = run_with_restart(
        spark, awkward_dir, "loan_feed", tmp_path, intake.start_validation
    )
    for table, condition in (
        ("accepted", "verdict = 'ok'"),
        ("quarantine", "verdict != 'ok'"),
    ):
        expected = run_sql(
            f"FROM ({intake_sql.EVENT_VALIDATION_RESULTS}) WHERE {condition}",
            awkward_dir,
        )
        assert_same_rows(
            read_output(spark, output_dir, table).select(expected.column_names),
            expected,
        )


@pytest.mark.parametrize(
    "change_share",
    [0.0, 1.5, 100.0],
    ids=["always folded", "sometimes folded", "never folded"],
)
def test_upserts_recover_after_restart(
    spark, awkward_dir, tmp_path, monkeypatch, change_share
):
    monkeypatch.setattr(upsert, "MAX_CHANGE_SHARE", change_share)
    initial_df = read_table(spark, awkward_dir, "loan_test")

    def start_query(events_df, output_path):
        return upsert.start_upserts(events_df, initial_df, output_path)

    output_dir = run_with_restart(
        spark, awkward_dir, "loan_feed", tmp_path, start_query
    )
    initial_by_id = {
        row.loan_id: (None, row.gender, "unchanged") for row in initial_df.collect()
    }
    ordered_events_sql = "FROM loan_feed WHERE loan_id IS NOT NULL ORDER BY event_time NULLS FIRST, event_id"
    latest_by_id = {
        row["loan_id"]: (
            row["event_id"],
            row["gender"],
            "updated" if row["loan_id"] in initial_by_id else "inserted",
        )
        for row in run_sql(ordered_events_sql, awkward_dir).to_pylist()
    }
    stored_rows = (
        upsert.ApplicationTable(spark, output_dir).read().drop("event_time").collect()
    )
    assert len(stored_rows) == len(initial_by_id | latest_by_id)
    assert {
        row.loan_id: (row.event_id, row.gender, row.change_kind) for row in stored_rows
    } == initial_by_id | latest_by_id


def test_compaction_bounds_file_count_and_preserves_snapshots_from_earlier_runs(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(upsert, "MAX_CHANGE_BATCHES", 3)
    feed_df, initial_df = (
        read_table(spark, awkward_dir, name) for name in ("loan_feed", "loan_test")
    )
    upsert.ApplicationTable(spark, f"{tmp_path}/many").create(initial_df)
    multi_batch_table, single_batch_table = (
        upsert.ApplicationTable(spark, f"{tmp_path}/{name}") for name in ("many", "one")
    )
    for batch_id in range(20):
        multi_batch_table.merge(
            feed_df.where(f"pmod(event_id, 20) = {batch_id}"), batch_id
        )
        assert len(list(tmp_path.glob("many/*/*"))) <= 9
    assert multi_batch_table.snapshots.finished()[0] == -1
    single_batch_table.create(initial_df)
    single_batch_table.merge(feed_df, 0)
    assert_same_rows(multi_batch_table.read(), single_batch_table.read())


def test_report_retains_two_versions_and_stays_readable_after_interrupted_write(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def run_query():
        scores_stream = stream_parquet(
            spark, f"{tmp_path}/inbox", TABLE_SCHEMAS["model_scores"], 1
        )
        monitoring.start_threshold_metrics(
            scores_stream, str(tmp_path)
        ).awaitTermination()

    def write_partial_and_fail(df, path):
        df.limit(1).write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        ).parquet(path)
        raise InterruptedError

    scores_df = read_table(spark, awkward_dir, "model_scores")
    scores_df.repartition(4).write.parquet(f"{tmp_path}/inbox")
    run_query()
    assert len(list(tmp_path.glob("threshold_metrics/*"))) == 2
    scores_df.write.mode("append").parquet(f"{tmp_path}/inbox")
    monkeypatch.setattr(editions, "write_table", write_partial_and_fail)
    with pytest.raises(StreamingQueryException):
        run_query()
    expected = run_sql(run_reports_sql.THRESHOLD_METRICS, awkward_dir)
    assert_same_rows(read_output(spark, str(tmp_path), "threshold_metrics"), expected)


def test_pre_deduplication_does_not_change_results(spark, awkward_dir, tmp_path):
    deduplicated_stream = pre_deduplicate_events(stream_feed(spark, awkward_dir))
    monitoring.start_daily_approval_rates(
        deduplicated_stream, str(tmp_path)
    ).awaitTermination()
    rates_df = read_output(spark, str(tmp_path), "approval_rates")
    assert_same_rows(
        rates_df, run_sql(monitoring_sql.DAILY_APPROVAL_RATES, awkward_dir)
    )


def test_streaming_scores_match_reference_logistic_model(spark, data_dir):
    scored_pdf = to_pandas(
        live_scoring.stream_score_applications(spark, data_dir)
    ).sort_values("event_id")
    events_pdf = (
        run_sql(features_sql.NEW_APPLICATION_FEATURES, data_dir)
        .to_pandas()
        .sort_values("event_id")
    )
    train_pdf = run_sql(
        f"{features_sql.FEATURE_TABLES} WHERE dataset = 'train'", data_dir
    ).to_pandas()
    expected = fit_reference_logistic(train_pdf)(events_pdf).to_numpy()
    assert scored_pdf["event_id"].tolist() == events_pdf["event_id"].tolist()
    np.testing.assert_allclose(scored_pdf["prob_y"], expected, atol=5.1e-5)
    assert ((scored_pdf["predicted_status"] == "Y") == (expected > 0.5)).all()


def test_query_with_trigger_interval_stays_active(spark, awkward_dir, tmp_path):
    (tmp_path / "inbox").mkdir()
    events_stream = stream_parquet(spark, f"{tmp_path}/inbox", EVENT_SCHEMA)
    query = monitoring.start_daily_approval_rates(
        events_stream, f"{tmp_path}/output", interval="200 milliseconds"
    )
    try:
        query.processAllAvailable()
        (tmp_path / "inbox/late.parquet").hardlink_to(
            f"{awkward_dir}/loan_feed.parquet"
        )
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    rates_df = read_output(spark, f"{tmp_path}/output", "approval_rates")
    assert_same_rows(
        rates_df, run_sql(monitoring_sql.DAILY_APPROVAL_RATES, awkward_dir)
    )


def test_streams_table_stored_as_directory(spark, awkward_dir, tmp_path):
    read_table(spark, awkward_dir, "loan_feed").repartition(3).write.parquet(
        f"{tmp_path}/loan_feed.parquet"
    )
    validation_df = intake.stream_validate_applications(spark, str(tmp_path))
    assert_same_rows(
        validation_df, run_sql(intake_sql.EVENT_VALIDATION_RESULTS, awkward_dir)
    )
