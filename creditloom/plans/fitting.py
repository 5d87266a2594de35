"""Fit each model family with its default hyperparameters and inspect the fitted models."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from creditloom.functions.sql import double_literal, named_columns
from creditloom.loans import FEATURES, KEY, TEST, TRAIN
from creditloom.models.families import (
    BOOSTING,
    FAMILIES,
    FOREST,
    LOGISTIC,
    Family,
    Model,
)
from creditloom.models.store import load_model, save_model
from creditloom.models.training_sets import TrainingSets
from creditloom.operators.columns import align_features, union_tables
from creditloom.operators.sampling import boosting_weights, with_split
from creditloom.plans.features import load_labelled_features, prepare_features
from creditloom.plans.stage_tables import get_row_key
from creditloom.session import run_concurrently, ensure_parallelism
from creditloom.sources.storage import checkpoint, new_temp_path
from creditloom.sources.tables import create_local_table


def train_validation_split(labelled: DataFrame) -> DataFrame:
    """Checkpoint the labelled rows for reuse and add a deterministic ``split`` column."""
    key = get_row_key(labelled)
    return with_split(checkpoint(ensure_parallelism(labelled, key)), key)


def get_training_rows(split_df: DataFrame) -> DataFrame:
    """Return the training split."""
    return split_df.filter("split = 'train'").drop("split")


def get_validation_rows(split_df: DataFrame) -> DataFrame:
    """Return the validation split, which is held out from both fitting and hyperparameter tuning."""
    return split_df.filter("split = 'validation'").drop("split")


def as_training_set(labelled: DataFrame) -> TrainingSets:
    """Build a single training set over the model features from all input rows."""
    return TrainingSets.of(labelled, get_row_key(labelled), FEATURES)


def predict_with_models(
    models: Sequence[Model], df: DataFrame, keep_columns: Sequence[str]
) -> DataFrame:
    """Return ``model_name``, ``keep_columns``, ``score`` and ``prediction`` for every model and row."""
    predictions = {
        model.name: model.predict(
            align_features(df, model.fitted.features, keep_columns)
        )
        for model in models
    }
    return union_tables(predictions, "model_name")


def save_logistic_scorer(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Save the recipe to ``output_dir`` and a logistic model fitted on all labelled rows to ``output_dir/models``."""
    tables, recipe = prepare_features(spark, data_dir)
    recipe.save(spark, output_dir)
    save_model(
        spark, LOGISTIC.fit(as_training_set(tables[TRAIN])), f"{output_dir}/models"
    )


def fit_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic regression on all labelled rows and return each term's scaling parameters and coefficient."""
    model = LOGISTIC.fit(as_training_set(load_labelled_features(spark, data_dir)))
    return create_local_table(
        spark,
        model.fitted.terms(),
        "term string, center double, scale double, coefficient double",
    )


def score_with_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic regression and return every application's approval probability and predicted class."""
    tables, _ = prepare_features(spark, data_dir)
    return LOGISTIC.fit(as_training_set(tables[TRAIN])).predict(union_tables(tables))


def _fit_and_score_splits(family: Family, labelled: DataFrame) -> DataFrame:
    split_df = train_validation_split(labelled)
    return family.fit(as_training_set(get_training_rows(split_df))).predict(split_df)


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 100 class-balanced trees of unlimited depth on the training split, and score both splits."""
    return _fit_and_score_splits(FOREST, load_labelled_features(spark, data_dir))


def fit_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 100 boosted trees with a positive-class weight on the training split, and score both splits."""
    return _fit_and_score_splits(BOOSTING, load_labelled_features(spark, data_dir))


def boosting_loss_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weighted training and validation log loss per boosting round, flagging the best early-stopping round."""
    split_df = train_validation_split(load_labelled_features(spark, data_dir))
    training_set = as_training_set(get_training_rows(split_df))
    staged_scores = (
        BOOSTING.fit(training_set).fitted.after_each_tree().score(split_df.drop(KEY))
    )

    negative_weight, positive_weight = map(
        double_literal, boosting_weights(*training_set.class_sizes[0])
    )
    losses = staged_scores.selectExpr(
        "split", "label", "posexplode(scores) AS (trees_before, score)"
    ).selectExpr(
        "trees_before + 1 AS round_no",
        "split",
        f"if(label = 1, {positive_weight}, {negative_weight}) AS weight",
        "-ln(if(label = 1, score, 1 - score)) AS loss",
    )
    split_conditions = {
        split: f"split = '{split}'" for split in ("train", "validation")
    }
    count_exprs = {
        f"n_{split}": f"count_if({condition})"
        for split, condition in split_conditions.items()
    }
    mean_loss_exprs = {
        f"{split}_loss": f"try_divide(sum(if({condition}, weight * loss, 0)), sum(if({condition}, weight, 0)))"
        for split, condition in split_conditions.items()
    }
    loss_history = checkpoint(
        losses.groupBy("round_no").agg(*named_columns(**count_exprs, **mean_loss_exprs))
    )
    best_round = loss_history.orderBy("validation_loss", "round_no").first().round_no
    return loss_history.selectExpr("*", f"round_no = {best_round} AS is_best")


def save_and_reload_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    families: Sequence[Family] = FAMILIES,
) -> DataFrame:
    """Fit, save and reload each model family, and score the test set with both the original and reloaded models."""
    models_dir = f"{output_dir or new_temp_path(spark, 'saved')}/models"
    tables, _ = prepare_features(spark, data_dir)
    training_set = as_training_set(tables[TRAIN])
    test_df = checkpoint(ensure_parallelism(tables[TEST], KEY))

    def score_test_set(model: Model, score_column: str) -> DataFrame:
        return predict_with_models([model], test_df, [KEY]).selectExpr(
            "model_name", KEY, f"score AS {score_column}"
        )

    def run_round_trip(family: Family) -> DataFrame:
        """Fit, save and reload one family. Run concurrently, as boosting's short jobs leave capacity for the forest."""
        fitted = family.fit(training_set)
        save_model(spark, fitted, models_dir)
        loaded = load_model(spark, models_dir, family.name)
        return score_test_set(fitted, "score_before").join(
            score_test_set(loaded, "score_after"), ["model_name", KEY]
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            spark, *(partial(run_round_trip, family) for family in families)
        ),
    )
