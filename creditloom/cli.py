"""Command-line interface: ``python -m creditloom <command> ...``."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from creditloom.loans import EVENT_SCHEMA, SCORE_LOG_SCHEMA, TRAIN
from creditloom.models.families import (
    BOOSTING,
    FAMILIES,
    FAMILY_NAMES,
    FOREST,
    LOGISTIC,
    QUICK_FAMILIES,
)
from creditloom.plans import (
    cleaning,
    evaluation,
    exploration,
    features,
    ingestion,
    later_decisions,
    learned_cleaning,
    learned_training,
    run_reports,
    scoring,
    training,
    undeclared,
)
from creditloom.plans.workflow import STAGES, Workflow
from creditloom.session import start_session
from creditloom.sources.deliveries import read_deliveries, stream_deliveries
from creditloom.sources.tables import read_typed_applications, stream_parquet
from creditloom.streaming import feed, intake, live_scoring, monitoring, upsert

OPTIONS = {
    "landing": {
        "required": True,
        "help": "folder with delivered CSV files in train/ and test/",
    },
    "data": {
        "required": True,
        "help": "folder with the Parquet tables, as written by the ingest command",
    },
    "clean": {"required": True, "help": "folder written by the clean command"},
    "features": {"required": True, "help": "folder written by the features command"},
    "models": {
        "required": True,
        "help": "the models folder written by the train command",
    },
    "source": {"required": True, "help": "folder in which Parquet files arrive"},
    "start": {
        "required": True,
        "help": "Parquet table of undecided applications to start from",
    },
    "output": {"required": True, "help": "folder to write to"},
    "stage": {"choices": STAGES, "help": "run only this stage, even if it is finished"},
    "model": {
        "choices": FAMILY_NAMES,
        "default": LOGISTIC.name,
        "help": "the model that decides",
    },
    "quick": {
        "action": "store_true",
        "help": "search only the cheap corner of each grid",
    },
    "overlap": {
        "action": "store_true",
        "help": "approximate boosting with one pass per tree instead of one per level",
    },
    "bins": {
        "type": int,
        "help": "bins per feature in trees, up to 256; by default 256 in forests and 32 in boosting",
    },
    "dataset": {
        "default": TRAIN,
        "help": "the subfolder of the landing folder to read",
    },
    "storms": {
        "action": "store_true",
        "help": "thin out copies before the shuffle, if one event may come very often",
    },
    "interval": {
        "help": "keep running with a batch this often, such as '1 minute'; by default stop when caught up"
    },
}

COMMANDS: dict[str, tuple[Callable, Sequence[str]]] = {}


def command(*options: str) -> Callable:
    """Register a ``(spark, args)`` handler as a subcommand with the given options, named after the function."""

    def register(handler: Callable) -> Callable:
        COMMANDS[handler.__name__.strip("_").replace("_", "-")] = handler, [
            *options,
            "output",
        ]
        return handler

    return register


def _configure_families(args: argparse.Namespace):
    families = QUICK_FAMILIES if getattr(args, "quick", False) else FAMILIES
    bin_options = {"max_bins": args.bins} if args.bins else {}
    options = {
        FOREST.name: bin_options,
        BOOSTING.name: bin_options | {"overlap": args.overlap},
    }
    return [family.using(**options.get(family.name, {})) for family in families]


def _read_events(spark: SparkSession, args: argparse.Namespace):
    events = stream_parquet(spark, args.source, EVENT_SCHEMA)
    return feed.pre_deduplicate_events(events) if args.storms else events


@command("landing", "stage", "model", "quick", "overlap", "bins")
def _workflow(spark, args):
    """Run or resume all stages, from ingestion to prediction."""
    workflow = Workflow(
        spark, args.landing, args.output, _configure_families(args), args.model
    )
    if args.stage:
        workflow.run_stage(args.stage)
    else:
        workflow.run()


@command("landing")
def _ingest(spark, args):
    """Ingest delivered CSV files into typed tables."""
    ingestion.ingest_deliveries(spark, args.landing, args.output)


@command("data")
def _explore(spark, args):
    """Write the profiling reports on the raw applications."""
    exploration.explore_applications(spark, args.data, args.output).show(truncate=False)


@command("data")
def _clean(spark, args):
    """Impute missing values and encode the raw applications."""
    cleaning.write_clean_tables(read_typed_applications(spark, args.data), args.output)


@command("clean")
def _features(spark, args):
    """Build the model features from the clean tables."""
    features.write_feature_tables(spark, args.clean, args.output)


@command("features", "quick", "overlap", "bins")
def _train(spark, args):
    """Tune and save the three models."""
    training.train_models(
        spark, args.features, args.output, _configure_families(args)
    ).show(truncate=False)


@command("features", "models")
def _evaluate(spark, args):
    """Evaluate the saved models on the held-out applications."""
    evaluation.evaluate_models(spark, args.features, args.models, args.output).show(
        truncate=False
    )


@command("features", "models", "model")
def _predict(spark, args):
    """Predict approval for the undecided applications."""
    scoring.write_predictions(
        spark, args.features, args.models, args.output, args.model
    )


@command("source", "features", "models", "model")
def _evaluate_in_use(spark, args):
    """Compute weekly metrics for a saved model by comparing its scores with subsequent decisions."""
    events = spark.read.schema(EVENT_SCHEMA).parquet(args.source)
    later_decisions.write_weekly_quality(
        events, args.features, args.models, args.output, args.model
    ).show()


@command("landing", "dataset")
def _read_undeclared(spark, args):
    """Read CSV files without a declared schema into a typed table, matching their columns by name."""
    undeclared.read_dataset(
        read_deliveries(spark, args.landing), args.dataset, args.output
    )


@command("landing")
def _clean_undeclared(spark, args):
    """Impute missing values and encode the delivered files, inferring their columns and categories."""
    learned_cleaning.write_clean_tables(
        read_deliveries(spark, args.landing), args.output
    )


@command("clean", "overlap", "bins")
def _train_undeclared(spark, args):
    """Fit and save the three models on the tables written by clean-undeclared, and predict with the best."""
    learned_training.train_and_score(
        spark, args.clean, args.output, _configure_families(args)
    )


@command("data")
def _report_runs(spark, args):
    """Write the reports on logged model runs."""
    run_reports.write_run_reports(spark, args.data, args.output)


@command("landing", "interval")
def _stream_ingest(spark, args):
    """Ingest CSV files as they land."""
    intake.start_file_ingestion(
        stream_deliveries(spark, args.landing), args.output, args.interval
    ).awaitTermination()


@command("source", "storms", "interval")
def _stream_validate(spark, args):
    """Validate incoming events and quarantine the invalid ones."""
    intake.start_validation(
        _read_events(spark, args), args.output, args.interval
    ).awaitTermination()


@command("source", "features", "models", "model", "storms", "interval")
def _stream_score(spark, args):
    """Score incoming events."""
    events = _read_events(spark, args)
    query = live_scoring.start_scoring(
        events, args.features, args.models, args.output, args.model, args.interval
    )
    query.awaitTermination()


@command("source", "storms", "interval")
def _stream_gaps(spark, args):
    """Incrementally update the daily missing-value rates."""
    monitoring.start_missing_profile(
        _read_events(spark, args), args.output, args.interval
    ).awaitTermination()


@command("source", "storms", "interval")
def _stream_approvals(spark, args):
    """Incrementally update the daily approval rates."""
    monitoring.start_daily_approval_rates(
        _read_events(spark, args), args.output, args.interval
    ).awaitTermination()


@command("source", "interval")
def _stream_metrics(spark, args):
    """Incrementally update model run metrics as scores are logged."""
    score_log = stream_parquet(spark, args.source, SCORE_LOG_SCHEMA)
    monitoring.start_threshold_metrics(
        score_log, args.output, args.interval
    ).awaitTermination()


@command("source", "start", "storms", "interval")
def _stream_upsert(spark, args):
    """Upsert incoming events into the applications table."""
    undecided_df = spark.read.parquet(args.start)
    upsert.start_upserts(
        _read_events(spark, args), undecided_df, args.output, args.interval
    ).awaitTermination()


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = argparse.ArgumentParser(
        prog="creditloom", description="Loan-approval modelling on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    args = parser.parse_args(argv)
    args.run(SparkSession.getActiveSession() or start_session(), args)
