"""Streaming ingestion of CSV files and validation of application events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from creditloom.functions.lending import LABEL
from creditloom.functions.numbers import is_infinite
from creditloom.functions.sql import named_columns, with_sql_columns
from creditloom.loans import KEY, NUMERIC_PREDICTORS, PREDICTORS, STATUS
from creditloom.operators.validation import missing_count_expr
from creditloom.plans.ingestion import accepted_rows, parse_applications, rejected_lines
from creditloom.sources.deliveries import number_lines
from creditloom.sources.storage import new_temp_path
from creditloom.streaming.feed import deduplicate_events, stream_feed
from creditloom.streaming.sinks import append_to_tables, read_output

# The first matching rule sets an event's verdict. Missing values and unexpected strings are handled during cleaning.
REJECTION_RULES = {
    "missing_id": f"{KEY} IS NULL",
    "bad_label": f"{STATUS} IS NOT NULL AND {LABEL} IS NULL",
    "infinite_value": " OR ".join(map(is_infinite, NUMERIC_PREDICTORS)),
    "zero_term": "loan_amount_term = 0",
}


def start_file_ingestion(
    text_df: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append incoming lines to ``applications`` or ``rejected``, and per-file counts to ``tallies``."""

    def route(parsed_df: DataFrame) -> dict[str, DataFrame]:
        count_exprs = named_columns(
            n_lines="count(1)",
            **{
                f"n_{outcome}": f"count_if(outcome = '{outcome}')"
                for outcome in ("skipped", "rejected", "accepted")
            },
            n_missing=f"sum(if(outcome = 'accepted', {missing_count_expr(parsed_df, PREDICTORS)}, 0))",
        )
        return {
            "applications": accepted_rows(parsed_df).drop("position"),
            "rejected": rejected_lines(parsed_df),
            "tallies": parsed_df.groupBy("file_name").agg(*count_exprs),
        }

    return append_to_tables(
        text_df,
        route,
        output_dir,
        interval,
        lambda df: parse_applications(number_lines(df)),
    )


def read_file_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return each ingested file's line counts by outcome, summed across micro-batches."""
    counts_df = read_output(spark, output_dir, "tallies")
    return counts_df.groupBy("file_name").agg(
        *named_columns(**{name: f"sum({name})" for name in counts_df.columns[1:]})
    )


def start_validation(
    events: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append each event, with its ``verdict`` and missing-value count, to ``accepted`` or ``quarantine``."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in REJECTION_RULES.items()
    )
    check_exprs = {
        "verdict": f"CASE {when_clauses} ELSE 'ok' END",
        "n_missing": missing_count_expr(events, PREDICTORS),
    }

    def route(batch_df: DataFrame) -> dict[str, DataFrame]:
        return {
            "accepted": batch_df.filter("verdict = 'ok'"),
            "quarantine": batch_df.filter("verdict != 'ok'"),
        }

    return append_to_tables(
        with_sql_columns(deduplicate_events(events), check_exprs),
        route,
        output_dir,
        interval,
    )


def stream_validate_applications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate all available events in the feed and return the result for each one."""
    target_dir = output_dir or new_temp_path(spark, "validation")
    start_validation(stream_feed(spark, data_dir), target_dir).awaitTermination()
    results_df = read_output(spark, target_dir, "accepted").unionByName(
        read_output(spark, target_dir, "quarantine")
    )
    return results_df.select("event_id", KEY, "verdict", "n_missing")
