"""Streaming aggregations for monitoring application events and logged model scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from creditloom.functions.dates import utc_date
from creditloom.functions.lending import IS_APPROVED
from creditloom.functions.numbers import is_finite, percent
from creditloom.functions.sql import named_columns, with_sql_columns
from creditloom.loans import PREDICTORS, STATUS
from creditloom.operators.columns import aggregate_per_column
from creditloom.operators.metrics import (
    confusion_counts,
    filter_valid_scores,
    with_decision_metrics,
)
from creditloom.operators.validation import missing_conditions
from creditloom.sources.storage import new_temp_path
from creditloom.sources.tables import stream_table
from creditloom.streaming.feed import deduplicate_events, stream_feed
from creditloom.streaming.sinks import publish_snapshots, read_output


def start_missing_profile(
    events: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``missing_profile``: the percentage of missing values per predictor and arrival day."""
    profile_columns = named_columns(
        arrival_day=utc_date("received_at"), **missing_conditions(events, PREDICTORS)
    )
    counts_df = aggregate_per_column(
        deduplicate_events(events.select("event_id", *profile_columns)),
        PREDICTORS,
        lambda is_missing: {
            "n_events": "count(1)",
            "n_missing": f"count_if({is_missing})",
        },
        ["arrival_day"],
    )
    profile_df = with_sql_columns(
        counts_df, {"missing_pct": percent("n_missing", "n_events")}
    )
    return publish_snapshots(profile_df, "missing_profile", output_dir, interval)


def start_daily_approval_rates(
    events: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``approval_rates`` per credit history and decision day. Late events update the day they occurred."""
    labelled_df = events.filter(
        f"{STATUS} IS NOT NULL AND event_time IS NOT NULL AND {is_finite('credit_history')}"
    )
    decisions_df = deduplicate_events(
        labelled_df.select(
            "event_id",
            "credit_history",
            *named_columns(event_day=utc_date("event_time"), is_approved=IS_APPROVED),
        )
    )
    counts_df = decisions_df.groupBy("event_day", "credit_history").agg(
        *named_columns(n_decisions="count(1)", n_approved="count_if(is_approved)")
    )
    rates_df = with_sql_columns(
        counts_df, {"approval_pct": percent("n_approved", "n_decisions")}
    )
    return publish_snapshots(rates_df, "approval_rates", output_dir, interval)


def start_threshold_metrics(
    score_log: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``threshold_metrics`` for each model run. The state is the four confusion matrix counts per run."""
    metrics_df = with_decision_metrics(
        confusion_counts(filter_valid_scores(score_log), ["run_id"])
    )
    return publish_snapshots(metrics_df, "threshold_metrics", output_dir, interval)


def stream_missing_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all available events and return the missing-value profile."""
    target_dir = output_dir or new_temp_path(spark, "missing-profile")
    start_missing_profile(stream_feed(spark, data_dir), target_dir).awaitTermination()
    return read_output(spark, target_dir, "missing_profile")


def stream_daily_approval_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all available events and return the daily approval rates."""
    target_dir = output_dir or new_temp_path(spark, "approval-rates")
    start_daily_approval_rates(
        stream_feed(spark, data_dir), target_dir
    ).awaitTermination()
    return read_output(spark, target_dir, "approval_rates")


def stream_threshold_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all available logged scores and return the confusion matrix counts and metrics for each run."""
    target_dir = output_dir or new_temp_path(spark, "threshold-metrics")
    start_threshold_metrics(
        stream_table(spark, data_dir, "model_scores"), target_dir
    ).awaitTermination()
    return read_output(spark, target_dir, "threshold_metrics")
