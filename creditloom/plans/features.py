"""Feature engineering: build the 19 model features from clean tables, in batch and for new applications."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from creditloom.functions.lending import (
    with_affordability,
    with_unchecked_affordability,
)
from creditloom.functions.numbers import is_finite
from creditloom.functions.sql import quote, with_sql_columns
from creditloom.loans import (
    DERIVED_COLUMNS,
    FEATURES,
    KEY,
    LOG_TRANSFORM_COLUMNS,
    MEASURE_COLUMNS,
    PREDICTORS,
    STATUS,
    TEST,
    TRAIN,
)
from creditloom.models.forest import ForestModels, ForestSettings
from creditloom.models.training_sets import TrainingSets
from creditloom.operators import scaling
from creditloom.operators.columns import aggregate_per_column, union_tables
from creditloom.operators.sampling import with_ordered_folds
from creditloom.operators.validation import build_non_finite_report, require_finite
from creditloom.plans.cleaning import (
    CleaningConstants,
    clean_tables,
    fit_cleaning_constants,
    write_clean_tables,
)
from creditloom.plans.exploration import summarise_affordability
from creditloom.plans.stage_tables import read_stage_table, get_row_key
from creditloom.session import run_concurrently
from creditloom.sources.csv_tables import write_csv, write_csv_tables
from creditloom.sources.storage import (
    MissingInputError,
    checkpoint,
    new_temp_path,
    read_json,
    write_json,
)
from creditloom.sources.tables import (
    read_applications,
    read_decided_applications,
    read_table,
)

IMPORTANCE_FOREST_SETTINGS = ForestSettings(n_trees=200)

# balance_income depends on the other two derived columns, so one null check covers all three.
_IS_DERIVABLE = "balance_income IS NOT NULL"


@dataclass(frozen=True)
class FeatureRecipe:
    """Fitted preprocessing parameters for transforming raw applications into model features."""

    cleaning: CleaningConstants
    shifts: dict[str, float]

    def apply(self, applications: DataFrame) -> DataFrame:
        """Replace the predictors with features and set ``reason`` on invalid rows. Supports streaming DataFrames."""
        passthrough_columns = [
            quote(name) for name in applications.columns if name not in PREDICTORS
        ]
        derived = with_affordability(
            self.cleaning.apply(applications, passthrough_columns)
        )
        log_transformed = scaling.apply_log_transform(
            with_sql_columns(derived, {"is_derivable": _IS_DERIVABLE}), self.shifts
        )
        reason_expr = f"""CASE
            WHEN {KEY} IS NULL THEN 'missing_id'
            WHEN NOT is_derivable THEN 'not_finite'
            WHEN {is_finite(' + '.join(self.shifts))} IS NOT TRUE THEN 'outside_log_range'
        END"""
        return with_sql_columns(log_transformed, {"reason": reason_expr}).drop(
            "is_derivable"
        )

    def save(self, spark: SparkSession, recipe_dir: str) -> None:
        """Write the fitted parameters to ``recipe.json``."""
        write_json(spark, f"{recipe_dir}/recipe.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, recipe_dir: str) -> "FeatureRecipe":
        """Load a saved recipe, raising ``MissingInputError`` if it does not exist."""
        payload = read_json(spark, f"{recipe_dir}/recipe.json")
        if payload is None:
            raise MissingInputError("The feature recipe", recipe_dir, "features")
        return cls(CleaningConstants(**payload["cleaning"]), payload["shifts"])


def compute_feature_tables(
    cleaned: Mapping[str, DataFrame],
) -> tuple[dict[str, DataFrame], dict[str, float]]:
    """Return the feature tables and the shifts that keep the log transform defined on all of them.

    Rows with non-finite derived columns (e.g. from a zero loan term) are dropped.
    """
    derived = {
        dataset: with_affordability(table).filter(_IS_DERIVABLE)
        for dataset, table in cleaned.items()
    }
    shifts = scaling.fit_log_shifts(union_tables(derived), LOG_TRANSFORM_COLUMNS)
    return {
        dataset: scaling.apply_log_transform(table, shifts)
        for dataset, table in derived.items()
    }, shifts


def prepare_features(
    spark: SparkSession, data_dir: str
) -> tuple[dict[str, DataFrame], FeatureRecipe]:
    """Return the feature tables and recipe, computed directly from the raw tables with no intermediate writes."""
    raw = read_applications(spark, data_dir)
    constants = fit_cleaning_constants(raw)
    tables, shifts = compute_feature_tables(clean_tables(raw, constants))
    return tables, FeatureRecipe(constants[TRAIN], shifts)


def load_labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature table for the labelled applications."""
    tables, _ = prepare_features(spark, data_dir)
    return tables[TRAIN]


def rank_features(labelled: DataFrame) -> DataFrame:
    """Rank features by importance in an unweighted random forest, flagging the top ten and top quartile."""
    training_set = TrainingSets.of(
        labelled, get_row_key(labelled), FEATURES, unweighted=[0]
    )
    importances = ForestModels.fit(
        training_set, [IMPORTANCE_FOREST_SETTINGS]
    ).importances()
    ranking = importances.selectExpr(
        "array_sort(collect_list(struct(-importance, feature, importance))) AS entries",
        "percentile(importance, 0.75) AS top_quartile",
    )
    return ranking.selectExpr(
        "top_quartile", "posexplode(entries) AS (place, entry)"
    ).selectExpr(
        "entry.feature",
        "entry.importance",
        "place + 1 AS importance_rank",
        "place < 10 AS is_top_ten",
        "entry.importance >= top_quartile AS is_top_quartile",
    )


def write_feature_tables(
    spark: SparkSession, clean_dir: str, output_dir: str
) -> dict[str, DataFrame]:
    """Build and validate features from the clean tables, then write features, rejected rows, reports and recipe."""
    cleaned = {
        dataset: checkpoint(read_stage_table(spark, clean_dir, dataset, "clean"))
        for dataset in (TRAIN, TEST)
    }
    tables, shifts = compute_feature_tables(cleaned)
    checks = [
        partial(require_finite, table, FEATURES, f"The {name} feature table")
        for name, table in tables.items()
    ]
    run_concurrently(spark, *checks)

    rejected = with_affordability(union_tables(cleaned)).filter(
        f"NOT ({_IS_DERIVABLE})"
    )
    reports = {
        "rejected": rejected.selectExpr("*", "'not_finite' AS reason"),
        "derived_summary": partial(summarise_affordability, cleaned),
        "feature_importance": partial(rank_features, tables[TRAIN]),
    }
    FeatureRecipe(CleaningConstants.load(spark, clean_dir), shifts).save(
        spark, output_dir
    )
    write_csv_tables(spark, output_dir, tables | reports)
    return tables


def build_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the cleaning and feature jobs on the raw tables, and return the union of both feature tables."""
    base_dir = output_dir or new_temp_path(spark, "features")
    write_clean_tables(read_applications(spark, data_dir), f"{base_dir}/clean")
    return union_tables(
        write_feature_tables(spark, f"{base_dir}/clean", f"{base_dir}/features")
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 19 features by normalised Gini importance in a random forest."""
    return rank_features(load_labelled_features(spark, data_dir))


def derive_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive household income, instalment and remaining income from raw applications, propagating nulls."""
    return with_affordability(read_decided_applications(spark, data_dir)).select(
        KEY, STATUS, *DERIVED_COLUMNS
    )


def check_finite(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Count missing and infinite numeric and derived values per raw table. If ``strict``, raise if any exist."""
    tables = {
        name: with_unchecked_affordability(table)
        for name, table in read_applications(spark, data_dir).items()
    }
    if strict:
        for dataset, table in tables.items():
            require_finite(table, MEASURE_COLUMNS, f"The raw {dataset} table")
    return union_tables(
        {
            dataset: build_non_finite_report(table, MEASURE_COLUMNS)
            for dataset, table in tables.items()
        }
    )


def log_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log-transformed column's train and test minimum, and the shift that raises both to at least 1."""
    raw = read_applications(spark, data_dir)
    derived = with_affordability(
        union_tables(clean_tables(raw, fit_cleaning_constants(raw)))
    ).filter(_IS_DERIVABLE)
    return aggregate_per_column(
        derived,
        LOG_TRANSFORM_COLUMNS,
        lambda value: {
            **{
                f"{dataset}_min": f"min(if(dataset = '{dataset}', {value}, null))"
                for dataset in raw
            },
            "shift": scaling.log_shift_expr(f"min({value})"),
        },
    )


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise both feature tables using the training table's means and standard deviations."""
    tables, _ = prepare_features(spark, data_dir)
    return scaling.standardise(
        union_tables(tables), scaling.fit_scaling_params(tables[TRAIN], FEATURES)
    )


def fold_scaling_constants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scaling parameters for each unshuffled fold, fitted on the other folds to avoid data leakage."""
    return scaling.fit_out_of_fold_scaling_params(
        with_ordered_folds(load_labelled_features(spark, data_dir), KEY), FEATURES
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled application's label and ordered feature array, without its id, for external ML libraries."""
    return load_labelled_features(spark, data_dir).selectExpr(
        "label", f"array({', '.join(FEATURES)}) AS features"
    )


def transform_events(events: DataFrame, recipe_dir: str, output_dir: str) -> DataFrame:
    """Transform deduplicated application events with a saved recipe, writing invalid events to ``rejected``."""
    recipe = FeatureRecipe.load(events.sparkSession, recipe_dir)
    transformed = recipe.apply(events.select("event_id", KEY, *PREDICTORS).distinct())
    write_csv(
        transformed.filter("reason IS NOT NULL").select("event_id", KEY, "reason"),
        f"{output_dir}/rejected",
    )
    return transformed.filter("reason IS NULL").select("event_id", KEY, *FEATURES)


def transform_new_applications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the feature recipe, then apply it to each distinct event in the feed."""
    base_dir = output_dir or new_temp_path(spark, "transformed")
    _, recipe = prepare_features(spark, data_dir)
    recipe.save(spark, base_dir)
    return transform_events(
        read_table(spark, data_dir, "loan_feed"), base_dir, base_dir
    )
