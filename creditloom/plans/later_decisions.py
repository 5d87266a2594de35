"""Model monitoring: compare each decision in the feed with the application's score before that decision."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.functions.dates import utc_week
from creditloom.functions.lending import HAS_LABEL, LABEL
from creditloom.functions.sql import named_columns
from creditloom.loans import KEY, PREDICTORS, STATUS
from creditloom.models.families import LOGISTIC, Model
from creditloom.models.store import load_model
from creditloom.operators import curves
from creditloom.operators.columns import align_features
from creditloom.operators.lookup import join_spreading_hot_keys
from creditloom.operators.versions import get_latest_records
from creditloom.plans.features import FeatureRecipe
from creditloom.plans.fitting import save_logistic_scorer
from creditloom.sources.csv_tables import write_csv
from creditloom.sources.storage import checkpoint, new_temp_path, write_table
from creditloom.sources.tables import read_table

_EVENT_ORDER = ("event_time", "event_id")
_BY_WEEK = ["decision_week"]


def join_decisions_to_scores(
    events: DataFrame, recipe: FeatureRecipe, model: Model
) -> DataFrame:
    """As-of join each application's latest decision to the score of its latest prior scorable, unlabelled event.

    Events are ordered by event time and then id, regardless of arrival order. The score is null if no event matches.
    Both latest records are selected by aggregation, which also deduplicates them. Skewed join keys are salted.
    """
    valid_events = events.filter(f"{KEY} IS NOT NULL AND event_time IS NOT NULL")
    labelled_events = valid_events.filter(HAS_LABEL).select(
        KEY, *_EVENT_ORDER, *named_columns(label=LABEL)
    )
    column_renames = {"event_time": "decided_at", "event_id": "deciding_event_id"}
    decisions = checkpoint(
        get_latest_records(labelled_events, KEY, _EVENT_ORDER).withColumnsRenamed(
            column_renames
        )
    )

    unlabelled_events = valid_events.filter(f"{STATUS} IS NULL").select(
        KEY, *_EVENT_ORDER, *PREDICTORS
    )
    is_before_decision = "event_time < decided_at OR event_time = decided_at AND event_id < deciding_event_id"
    prior_events = join_spreading_hot_keys(
        unlabelled_events, decisions.drop("label"), KEY
    ).filter(is_before_decision)
    scorable = align_features(
        recipe.apply(prior_events).filter("reason IS NULL"),
        model.fitted.features,
        [KEY, *_EVENT_ORDER],
    )
    scores = get_latest_records(
        model.predict(scorable).drop("prediction"), KEY, _EVENT_ORDER
    )
    return decisions.join(
        scores.selectExpr(KEY, "event_id AS scored_event_id", "score"), KEY, "left"
    )


def write_weekly_quality(
    events: DataFrame,
    recipe_dir: str,
    models_dir: str,
    output_dir: str,
    model_name: str = LOGISTIC.name,
) -> DataFrame:
    """Write the ``decisions`` and ``weekly_quality`` tables for a saved model, and return the latter.

    Weekly metrics cover scored applications only, and are null for weeks that have none.
    """
    spark = events.sparkSession
    decisions_path = f"{output_dir}/decisions"
    recipe = FeatureRecipe.load(spark, recipe_dir)
    model = load_model(spark, models_dir, model_name)
    write_table(join_decisions_to_scores(events, recipe, model), decisions_path)

    decisions = spark.read.parquet(decisions_path).select(
        "label", "score", *named_columns(decision_week=utc_week("decided_at"))
    )
    count_columns = named_columns(
        n_decided="count(1)",
        n_scored="count(score)",
        n_positive="count_if(label = 1 AND score IS NOT NULL)",
    )
    raw_metrics = curves.compute_metrics(
        curves.compute_threshold_counts(
            decisions.filter("score IS NOT NULL"), _BY_WEEK
        ),
        _BY_WEEK,
    )
    metrics = curves.round_metrics(raw_metrics).select(
        *_BY_WEEK, *curves.REPORTED_METRICS
    )
    report = checkpoint(
        decisions.groupBy(*_BY_WEEK).agg(*count_columns).join(metrics, _BY_WEEK, "left")
    )
    write_csv(report.coalesce(1), f"{output_dir}/weekly_quality")
    return report


def evaluate_on_later_decisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the recipe and logistic model, then compute weekly metrics against the decisions in the feed."""
    base_dir = output_dir or new_temp_path(spark, "in-use")
    save_logistic_scorer(spark, data_dir, base_dir)
    return write_weekly_quality(
        read_table(spark, data_dir, "loan_feed"),
        base_dir,
        f"{base_dir}/models",
        base_dir,
    )
