"""Cleaning pipeline that turns raw applications into fully imputed numeric tables, plus standalone jobs for each step."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from creditloom.functions.lending import HAS_LABEL, LABEL
from creditloom.functions.numbers import count_true, finite_or_null
from creditloom.functions.sql import named_columns, text_literal, with_sql_columns
from creditloom.loans import (
    BINARY_CODES,
    CLEAN_FEATURES,
    INDICATORS,
    KEY,
    MULTI_LEVEL_COLUMNS,
    NUMERIC_PREDICTORS,
    PREDICTORS,
    STATUS,
    TEST,
    TEXT_PREDICTORS,
    TRAIN,
)
from creditloom.operators import encoding, imputation
from creditloom.operators.columns import aggregate_per_column, union_tables
from creditloom.operators.imputation import fill_nulls, nullify_non_finite
from creditloom.operators.profiling import with_medians
from creditloom.operators.quantiles import exact_medians
from creditloom.operators.validation import build_missing_report, require_no_missing
from creditloom.plans.stage_tables import get_id_columns
from creditloom.session import run_concurrently
from creditloom.sources.csv_tables import write_csv_tables
from creditloom.sources.storage import (
    MissingInputError,
    checkpoint,
    new_temp_path,
    read_json,
    write_json,
    write_table,
)
from creditloom.sources.tables import (
    create_local_table,
    read_applications,
    read_decided_applications,
)


@dataclass(frozen=True)
class CleaningConstants:
    """Fill values and fallback codes fitted on one table. A constant is None if its column had no usable values."""

    fills: dict[str, str | float | None]
    fallback_codes: dict[str, int | None]

    def predictors(self) -> dict[str, str]:
        """Return a SQL expression per predictor that imputes missing values and encodes binary columns as 0/1."""
        exprs = {
            name: finite_or_null(name) if name in NUMERIC_PREDICTORS else name
            for name in PREDICTORS
        }
        imputed = {
            name: imputation.fill_null_expr(expr, self.fills[name])
            for name, expr in exprs.items()
        }
        encoded = {
            name: encoding.binary_code_expr(imputed[name], *levels)
            for name, levels in BINARY_CODES.items()
        }
        return imputed | {
            name: imputation.fill_null_expr(expr, self.fallback_codes[name])
            for name, expr in encoded.items()
        }

    def apply(
        self, applications: DataFrame, passthrough_exprs: Sequence[str]
    ) -> DataFrame:
        """Select ``passthrough_exprs`` and the 16 clean features. Operates row-wise, so it also supports streaming."""
        exprs = self.predictors()
        exprs |= {
            name: encoding.indicator_expr(exprs[column], level)
            for name, (column, level) in INDICATORS.items()
        }
        return applications.selectExpr(
            *passthrough_exprs, *(f"{exprs[name]} AS {name}" for name in CLEAN_FEATURES)
        )

    def save(self, spark: SparkSession, directory: str) -> None:
        """Write the constants to ``constants.json``."""
        write_json(spark, f"{directory}/constants.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> "CleaningConstants":
        """Load saved constants, raising ``MissingInputError`` if there are none."""
        payload = read_json(spark, f"{directory}/constants.json")
        if payload is None:
            raise MissingInputError(
                "The file of cleaning constants", directory, "clean"
            )
        return cls(**payload)


def fit_cleaning_constants(
    tables: Mapping[str, DataFrame],
) -> dict[str, CleaningConstants]:
    """Fit separate cleaning constants for each table, sharing scans across all tables and columns.

    Raises an error listing the columns and their missing counts if a table has a column that cannot be imputed.
    """
    combined_df = union_tables(tables)
    text_rows, medians = run_concurrently(
        combined_df.sparkSession,
        lambda: _compute_text_constants(combined_df).collect(),
        partial(exact_medians, combined_df, NUMERIC_PREDICTORS, ["dataset"]),
    )
    fills = medians | {(row.dataset, row.column_name): row.mode for row in text_rows}
    fallback_codes = {
        (row.dataset, row.column_name): row.fallback_code for row in text_rows
    }

    constants_by_dataset = {}
    for dataset, df in tables.items():
        constants = constants_by_dataset[dataset] = CleaningConstants(
            {name: fills.get((dataset, name)) for name in PREDICTORS},
            {name: fallback_codes.get((dataset, name)) for name in BINARY_CODES},
        )
        if None in (*constants.fills.values(), *constants.fallback_codes.values()):
            require_no_missing(
                df.select(*named_columns(**constants.predictors())),
                f"The clean {dataset} table",
            )
    return constants_by_dataset


def _compute_text_constants(combined_df: DataFrame) -> DataFrame:
    """Compute each text column's mode and, for binary columns, the majority code after mode imputation."""

    def encode_expr(value_expr: str) -> str:
        code_exprs = {
            text_literal(name): encoding.binary_code_expr(value_expr, *levels)
            for name, levels in BINARY_CODES.items()
        }
        return (
            "CASE column_name "
            + " ".join(f"WHEN {name} THEN {expr}" for name, expr in code_exprs.items())
            + " END"
        )

    counts_df = imputation.value_counts(combined_df, TEXT_PREDICTORS, ["dataset"])
    summary_df = counts_df.groupBy("dataset", "column_name").agg(
        *named_columns(
            mode=imputation.MODE_EXPR,
            n_nulls=imputation.NULL_COUNT_EXPR,
            lead=encoding.majority_margin_expr(encode_expr("value"), "n_rows"),
        )
    )
    return with_sql_columns(
        summary_df,
        {
            "fallback_code": f"int(lead + coalesce(2 * {encode_expr('mode')} - 1, 0) * n_nulls > 0)"
        },
    )


def clean_tables(
    raw_tables: Mapping[str, DataFrame], constants: Mapping[str, CleaningConstants]
) -> dict[str, DataFrame]:
    """Return clean train and test tables with the same features in the same order, dropping unlabelled training rows."""
    labelled_df = raw_tables[TRAIN].filter(HAS_LABEL)
    return {
        TRAIN: constants[TRAIN].apply(
            labelled_df, [*get_id_columns(labelled_df), f"{LABEL} AS label"]
        ),
        TEST: constants[TEST].apply(raw_tables[TEST], get_id_columns(raw_tables[TEST])),
    }


def write_clean_tables(
    raw_tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Validate and clean the raw tables, then write ``train``, ``test`` and the ``rejected`` rows as CSV.

    A value stays missing if and only if its column has no constant, so fitting the constants doubles as validation.
    """
    spark = raw_tables[TRAIN].sparkSession
    constants = fit_cleaning_constants(raw_tables)
    cleaned_tables = clean_tables(raw_tables, constants)
    rejected_df = (
        raw_tables[TRAIN]
        .filter(f"{LABEL} IS NULL")
        .selectExpr("*", "'bad_label' AS reason")
    )
    constants[TRAIN].save(spark, output_dir)
    write_csv_tables(spark, output_dir, cleaned_tables | {"rejected": rejected_df})
    return cleaned_tables


def clean_applications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the cleaning job, fitting constants per raw table, and return the union of the clean tables."""
    target_dir = output_dir or new_temp_path(spark, "clean")
    return union_tables(
        write_clean_tables(read_applications(spark, data_dir), target_dir)
    )


def fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fill value and missing count for each predictor in each table."""
    combined_df = nullify_non_finite(
        union_tables(read_applications(spark, data_dir)), NUMERIC_PREDICTORS
    )
    modes_df = imputation.compute_mode_table(combined_df, TEXT_PREDICTORS, ["dataset"])
    null_counts_df = aggregate_per_column(
        combined_df,
        NUMERIC_PREDICTORS,
        lambda column: {"n_nulls": f"count_if({column} IS NULL)"},
        ["dataset"],
    )
    fills_df = modes_df.unionByName(
        with_medians(null_counts_df, combined_df, NUMERIC_PREDICTORS, ["dataset"]),
        allowMissingColumns=True,
    )
    all_keys = [(dataset, name) for dataset in (TRAIN, TEST) for name in PREDICTORS]
    keys_df = create_local_table(spark, all_keys, "dataset string, column_name string")
    return keys_df.join(fills_df, keys_df.columns, "left").selectExpr(
        *keys_df.columns,
        "mode AS fill_text",
        "median AS fill_number",
        "coalesce(n_nulls, 0) AS n_gaps",
    )


def _fill_and_union(
    tables: Mapping[str, DataFrame], fills: Mapping[tuple, str | float | None]
) -> DataFrame:
    fills_by_dataset = defaultdict(dict)
    for (dataset, name), fill_value in fills.items():
        fills_by_dataset[dataset][name] = fill_value
    return union_tables(
        {
            dataset: fill_nulls(df, fills_by_dataset[dataset])
            for dataset, df in tables.items()
        }
    )


def _read_numeric_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        dataset: nullify_non_finite(
            df.select(KEY, *NUMERIC_PREDICTORS), NUMERIC_PREDICTORS
        )
        for dataset, df in read_applications(spark, data_dir).items()
    }


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls in the text predictors with each column's per-table mode."""
    tables = {
        dataset: df.select(KEY, *TEXT_PREDICTORS)
        for dataset, df in read_applications(spark, data_dir).items()
    }
    return _fill_and_union(
        tables,
        imputation.collect_modes(union_tables(tables), TEXT_PREDICTORS, ["dataset"]),
    )


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls, NaN and infinities in the numeric predictors with each column's exact per-table median."""
    tables = _read_numeric_tables(spark, data_dir)
    return _fill_and_union(
        tables, exact_medians(union_tables(tables), NUMERIC_PREDICTORS, ["dataset"])
    )


def approx_impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``impute_median``, but with approximate medians computed in a single pass."""
    tables = _read_numeric_tables(spark, data_dir)
    return _fill_and_union(
        tables,
        imputation.approx_medians(
            union_tables(tables), NUMERIC_PREDICTORS, ["dataset"]
        ),
    )


def encode_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the binary predictors and the label as 0/1. Unmatched predictor values fall back to the majority code."""
    encoded_df = encoding.with_binary_codes(
        read_decided_applications(spark, data_dir), BINARY_CODES
    )
    fallback_codes = encoded_df.agg(
        *named_columns(
            **{
                name: f"int({encoding.majority_margin_expr(name)} > 0)"
                for name in BINARY_CODES
            }
        )
    ).first()
    labelled_df = with_sql_columns(
        encoded_df,
        {
            "label": LABEL,
            "n_unmatched": count_true([f"{name} IS NULL" for name in BINARY_CODES]),
        },
    )
    return fill_nulls(labelled_df, fallback_codes.asDict()).select(
        KEY, *BINARY_CODES, "label", "n_unmatched"
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode both tables in long format, with one row per application and training category level."""
    tables = read_applications(spark, data_dir)
    levels_df = encoding.fit_category_levels(tables[TRAIN], MULTI_LEVEL_COLUMNS)
    return encoding.one_hot_encode_long(
        union_tables(tables), MULTI_LEVEL_COLUMNS, levels_df, ["dataset", KEY]
    )


def align_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the test set encoded with the training indicators, and report which are kept, added or dropped.

    The ``test`` table stores the flags as an array; ``indicators`` maps each array position to its exact name.
    """
    tables = read_applications(spark, data_dir)
    target_dir = output_dir or new_temp_path(spark, "aligned")
    levels_df = checkpoint(
        encoding.fit_category_levels(tables[TRAIN], MULTI_LEVEL_COLUMNS)
    )
    write_table(
        encoding.one_hot_encode_array(
            tables[TEST], MULTI_LEVEL_COLUMNS, levels_df, KEY
        ),
        f"{target_dir}/{TEST}",
    )
    write_table(
        levels_df.select("indicator_no", "indicator"), f"{target_dir}/indicators"
    )

    test_counts_df = imputation.value_counts(tables[TEST], MULTI_LEVEL_COLUMNS).filter(
        "value IS NOT NULL"
    )
    joined_df = levels_df.join(
        test_counts_df.withColumnRenamed("n_rows", "n_test"),
        ["column_name", "value"],
        "full",
    )
    return joined_df.selectExpr(
        "concat(column_name, '_', value) AS indicator",
        "CASE WHEN n_rows IS NULL THEN 'dropped' WHEN n_test IS NULL THEN 'added' ELSE 'kept' END AS outcome",
        "indicator_no",
        "coalesce(n_rows, 0) AS n_train",
        "coalesce(n_test, 0) AS n_test",
    )


def check_no_missing(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Count missing values per raw table, including statuses that map to no label. If ``strict``, raise on any."""
    tables = read_applications(spark, data_dir)
    tables[TRAIN] = with_sql_columns(tables[TRAIN], {STATUS: LABEL})
    if strict:
        for dataset, df in tables.items():
            require_no_missing(df, f"The raw {dataset} table")
    return union_tables(
        {dataset: build_missing_report(df) for dataset, df in tables.items()}
    )
