"""Streaming model scoring for application events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from creditloom.functions.sql import named_columns
from creditloom.loans import KEY, PREDICTORS
from creditloom.models.families import LOGISTIC
from creditloom.models.store import load_model
from creditloom.operators.columns import align_features
from creditloom.plans.features import FeatureRecipe
from creditloom.plans.fitting import save_logistic_scorer
from creditloom.plans.scoring import DECISION, REPORTED_PROBABILITY
from creditloom.sources.storage import new_temp_path
from creditloom.streaming.feed import deduplicate_events, stream_feed
from creditloom.streaming.sinks import append_to_tables, read_output


def start_scoring(
    events: DataFrame,
    recipe_dir: str,
    models_dir: str,
    output_dir: str,
    model_name: str = LOGISTIC.name,
    interval: str | None = None,
) -> StreamingQuery:
    """Score events with a saved feature recipe and any saved model, appending to ``predictions`` or ``rejected``."""
    spark = events.sparkSession
    recipe = FeatureRecipe.load(spark, recipe_dir)
    model = load_model(spark, models_dir, model_name)

    def route(batch_df: DataFrame) -> dict[str, DataFrame]:
        scored_df = model.predict(
            align_features(
                batch_df.filter("reason IS NULL"),
                model.fitted.features,
                ["event_id", KEY],
            )
        )
        prediction_columns = named_columns(
            predicted_status=DECISION, prob_y=REPORTED_PROBABILITY
        )
        return {
            "predictions": scored_df.select("event_id", KEY, *prediction_columns),
            "rejected": batch_df.filter("reason IS NOT NULL").select(
                "event_id", KEY, "reason"
            ),
        }

    features_df = recipe.apply(
        deduplicate_events(events.select("event_id", KEY, *PREDICTORS))
    )
    return append_to_tables(features_df, route, output_dir, interval)


def stream_score_applications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the feature recipe and logistic model, score all available events, and return the predictions."""
    target_dir = output_dir or new_temp_path(spark, "scoring")
    save_logistic_scorer(spark, data_dir, target_dir)
    start_scoring(
        stream_feed(spark, data_dir), target_dir, f"{target_dir}/models", target_dir
    ).awaitTermination()
    return read_output(spark, target_dir, "predictions")
