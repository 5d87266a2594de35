"""Data profiling for the raw applications: missing values, distributions, approval rates and class imbalance.

Values are not imputed or rounded, and strings are compared exactly, so inconsistent spellings stay visible.
"""

from collections.abc import Mapping
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from creditloom.functions.lending import (
    HAS_LABEL,
    IS_APPROVED,
    IS_REJECTED,
    LABEL,
    with_affordability,
    with_numeric_measures,
)
from creditloom.functions.numbers import is_finite, is_missing, percent
from creditloom.functions.sql import (
    double_literal,
    named_columns,
    quote,
    text_literal,
    with_sql_columns,
)
from creditloom.loans import (
    AMOUNT_COLUMNS,
    APPROVED,
    DERIVED_COLUMNS,
    KEY,
    MEASURE_COLUMNS,
    REJECTED,
    STATUS,
    TEST,
    TEXT_PREDICTORS,
    TRAIN,
)
from creditloom.operators import profiling
from creditloom.operators.columns import (
    aggregate_per_column,
    get_columns_of_kind,
    union_tables,
    unpivot_columns,
)
from creditloom.operators.imputation import compute_mode_table
from creditloom.operators.quantiles import QUARTILES, exact_quantiles, approx_quantiles
from creditloom.operators.sampling import VALIDATION_FRACTION
from creditloom.operators.versions import get_latest_records
from creditloom.sources.csv_tables import write_csv, write_csv_tables
from creditloom.sources.storage import new_temp_path
from creditloom.sources.tables import (
    create_local_table,
    read_applications,
    read_decided_applications,
    read_typed_applications,
    read_table,
)

PREVIEW_ROWS = 5

# Maps each approval pivot column to the (predictor, level) pair it covers.
PIVOT_LEVELS = {
    "graduate_pct": ("education", "Graduate"),
    "not_graduate_pct": ("education", "Not Graduate"),
    "rural_pct": ("property_area", "Rural"),
    "semiurban_pct": ("property_area", "Semiurban"),
    "urban_pct": ("property_area", "Urban"),
}


def _read_with_derived_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_numeric_measures(read_decided_applications(spark, data_dir))


def _build_overview(df: DataFrame) -> DataFrame:
    column_kinds = {
        name: kind
        for kind in ("text", "numeric")
        for name in get_columns_of_kind(df, kind)
    }
    column_kinds |= {KEY: "id", STATUS: "label"}
    stack_args = ", ".join(
        f"{position}, {text_literal(name)}, {text_literal(data_type)}, '{column_kinds.get(name, 'other')}'"
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    )
    stack_expr = f"stack({len(df.columns)}, {stack_args}) AS (column_no, column_name, data_type, kind)"
    return df.selectExpr("count(1) AS n_rows").selectExpr(
        stack_expr, "n_rows", f"{len(df.columns)} AS n_columns"
    )


def table_overview(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the size and stored schema of both raw tables, and write the first training rows as a preview."""
    tables = read_typed_applications(spark, data_dir)
    write_csv(
        tables[TRAIN].orderBy(KEY).limit(PREVIEW_ROWS),
        f"{output_dir or new_temp_path(spark, 'overview')}/preview",
    )
    return union_tables(
        {dataset: _build_overview(df) for dataset, df in tables.items()}
    )


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact quartiles of each numeric and derived column."""
    return profiling.describe(
        _read_with_derived_columns(spark, data_dir), MEASURE_COLUMNS
    )


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of each numeric and derived column in both tables, in a single pass."""
    tables = read_applications(spark, data_dir)
    quantiles_df = approx_quantiles(
        with_affordability(union_tables(tables)),
        MEASURE_COLUMNS,
        QUARTILES,
        ["dataset"],
    )
    all_keys = product(tables, MEASURE_COLUMNS, (1, 2, 3))
    keys_df = create_local_table(
        spark, all_keys, "dataset string, column_name string, quartile int"
    )
    return keys_df.join(
        broadcast(quantiles_df), ["dataset", "column_name"], "left"
    ).selectExpr(
        *keys_df.columns,
        "coalesce(n_values, 0) AS n_values",
        "element_at(estimates, quartile) AS estimate",
    )


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the columns that contain nulls or NaN by missing count."""
    missing_df = profiling.missing_counts(
        read_decided_applications(spark, data_dir)
    ).filter("n_missing > 0")
    ranking_df = missing_df.selectExpr(
        "array_sort(collect_list(struct(-n_missing, *))) AS entries"
    )
    return ranking_df.selectExpr("posexplode(entries) AS (place, entry)").selectExpr(
        "entry.column_name",
        "entry.n_missing",
        "entry.missing_pct",
        "place + 1 AS gap_rank",
    )


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count applications per status to show class imbalance and any invalid labels."""
    counts_df = (
        read_decided_applications(spark, data_dir)
        .filter(f"{STATUS} IS NOT NULL")
        .groupBy(STATUS)
        .agg(*named_columns(n_rows="count(1)"))
    )
    with_total_df = counts_df.withColumn(
        "total", counts_df.selectExpr("sum(n_rows)").scalar()
    )
    return with_total_df.select(
        STATUS, "n_rows", *named_columns(share_pct=percent("n_rows", "total"))
    )


def skewness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the skewness of each amount column.

    A column needs a transform if its absolute skewness, rounded to two decimals, exceeds 1.
    """
    profile_df = aggregate_per_column(
        _read_with_derived_columns(spark, data_dir),
        AMOUNT_COLUMNS,
        lambda column: {
            "n_values": f"count({column})",
            "skewness": profiling.skewness(column),
        },
    )
    return profile_df.selectExpr(
        "*", "(round(abs(skewness), 2) > 1) IS TRUE AS needs_transform"
    )


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 40 equal-width bins for each amount column."""
    return profiling.histograms(
        _read_with_derived_columns(spark, data_dir), AMOUNT_COLUMNS
    ).drop("skewness")


def log_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the histogram and skewness of applicant income before and after log1p, with no additional shift."""
    variants_df = read_decided_applications(spark, data_dir).select(
        *named_columns(
            raw="double(applicant_income)",
            log="if(applicant_income < 0, null, ln(1D + applicant_income))",
        )
    )
    return profiling.histograms(variants_df, variants_df.columns).withColumnRenamed(
        "column_name", "variant"
    )


def summarise_affordability(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the mean, median and percentage of negative values for each derived column.

    The percentage is over all rows, including those with missing values.
    """

    def build_agg_exprs(column: str) -> dict[str, str]:
        negative_count_expr = f"count_if({column} < 0)"
        return {
            "n_values": f"count({column})",
            "mean": f"avg({column})",
            "n_negative": negative_count_expr,
            "negative_pct": percent(negative_count_expr, "count(1)"),
        }

    derived_tables = {
        dataset: with_affordability(df).select(*DERIVED_COLUMNS)
        for dataset, df in tables.items()
    }
    summary_df = union_tables(
        {
            dataset: aggregate_per_column(df, DERIVED_COLUMNS, build_agg_exprs)
            for dataset, df in derived_tables.items()
        }
    )
    return profiling.with_medians(
        summary_df, union_tables(derived_tables), DERIVED_COLUMNS, ["dataset"]
    ).select(
        "dataset",
        "column_name",
        "n_values",
        "mean",
        "median",
        "n_negative",
        "negative_pct",
    )


def derived_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise household income, instalment and remaining income, and how often the instalment exceeds the income."""
    return summarise_affordability(read_applications(spark, data_dir))


def compare_train_and_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare missing rates, medians and value ranges between the train and test sets."""
    combined_df = with_numeric_measures(
        union_tables(read_applications(spark, data_dir))
    )
    probabilities = {"min": 0.0, "median": 0.5, "max": 1.0}
    quantiles = exact_quantiles(
        combined_df, MEASURE_COLUMNS, list(probabilities.values()), ["dataset"]
    )
    column_stats = {
        (dataset, quote(name)): dict(zip(probabilities, values))
        for (dataset, name), values in quantiles.items()
    }

    def build_agg_exprs(column: str) -> dict[str, str]:
        exprs = {}
        for dataset in (TRAIN, TEST):
            in_dataset = f"dataset = '{dataset}'"
            exprs[f"{dataset}_gap_pct"] = percent(
                f"count_if({in_dataset} AND {column} IS NULL)",
                f"count_if({in_dataset})",
            )
        for statistic in probabilities:
            for dataset in (TRAIN, TEST):
                exprs[f"{dataset}_{statistic}"] = double_literal(
                    column_stats.get((dataset, column), {}).get(statistic)
                )
        exprs["n_test_below"] = (
            f"count_if(dataset = '{TEST}' AND {column} < {exprs['train_min']})"
        )
        exprs["n_test_above"] = (
            f"count_if(dataset = '{TEST}' AND {column} > {exprs['train_max']})"
        )
        return exprs

    return aggregate_per_column(combined_df, MEASURE_COLUMNS, build_agg_exprs)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlations among the label and the eight numeric columns, using pairwise-complete rows."""
    labelled_df = with_sql_columns(
        _read_with_derived_columns(spark, data_dir), {STATUS: f"double({LABEL})"}
    )
    return profiling.correlations(labelled_df, [STATUS, *MEASURE_COLUMNS])


def crosstab_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approval and rejection rates for each level of the seven categorical predictors."""
    decided_df = read_decided_applications(spark, data_dir).filter(
        f"{STATUS} IS NOT NULL"
    )
    categorical_df = with_sql_columns(
        decided_df,
        {"credit_history": "CASE credit_history WHEN 0 THEN '0' WHEN 1 THEN '1' END"},
    )
    unpivoted_df = unpivot_columns(
        categorical_df, [*TEXT_PREDICTORS, "credit_history"], [STATUS]
    ).filter("value IS NOT NULL")
    counts_df = unpivoted_df.groupBy(
        "column_name", *named_columns(level_value="value")
    ).agg(
        *named_columns(
            n_rows="count(1)",
            n_approved=f"count_if({IS_APPROVED})",
            n_rejected=f"count_if({IS_REJECTED})",
        )
    )
    return with_sql_columns(
        counts_df,
        {
            f"{outcome}_pct": percent(f"n_{outcome}", "n_rows")
            for outcome in ("approved", "rejected")
        },
    )


def approval_rate_by_credit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approval rate for each finite value of credit history, by far the strongest predictor."""
    known_history_df = read_decided_applications(spark, data_dir).filter(
        is_finite("credit_history")
    )
    counts_df = known_history_df.groupBy("credit_history").agg(
        *named_columns(n_rows="count(1)", n_approved=f"count_if({IS_APPROVED})")
    )
    return with_sql_columns(
        counts_df, {"approval_pct": percent("n_approved", "n_rows")}
    )


def approval_rate_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approval rate per credit history, pivoted by education level and property area."""
    level_conditions = {
        name: f"{column} = {text_literal(level)}"
        for name, (column, level) in PIVOT_LEVELS.items()
    }
    rate_exprs = {
        name: percent(
            f"count_if({condition} AND {IS_APPROVED})", f"count_if({condition})"
        )
        for name, condition in level_conditions.items()
    }
    known_history_df = read_decided_applications(spark, data_dir).filter(
        is_finite("credit_history")
    )
    return known_history_df.groupBy("credit_history").agg(*named_columns(**rate_exprs))


def approval_rate_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approval rate per source branch after deduplicating to the latest event for each application."""
    events_df = read_table(spark, data_dir, "loan_feed").select(
        KEY, "event_time", "event_id", "branch_id", STATUS
    )
    latest_df = get_latest_records(
        events_df.filter(f"{KEY} IS NOT NULL"), KEY, ["event_time", "event_id"]
    )
    agg_columns = named_columns(
        n_applications="count(1)",
        n_decided=f"count({STATUS})",
        n_approved=f"count_if({IS_APPROVED})",
    )
    counts_df = (
        latest_df.filter("branch_id IS NOT NULL").groupBy("branch_id").agg(*agg_columns)
    )
    return with_sql_columns(
        counts_df, {"approval_pct": percent("n_approved", "n_decided")}
    )


def credit_history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the applications whose credit history is good, bad, missing or any other value."""
    counts_df = read_decided_applications(spark, data_dir).agg(
        *named_columns(
            n_rows="count(1)",
            n_good="count_if(credit_history = 1)",
            n_bad="count_if(credit_history = 0)",
            n_missing=f"count_if({is_missing('credit_history', 'double')})",
        )
    )
    return counts_df.selectExpr("*", "n_rows - n_good - n_bad - n_missing AS n_other")


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts of the derived columns for approved and rejected applications."""
    return profiling.box_summaries(
        _read_with_derived_columns(spark, data_dir).filter(HAS_LABEL),
        DERIVED_COLUMNS,
        STATUS,
    )


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the applications whose income or instalment is an outlier within their loan status."""
    return profiling.outliers(
        _read_with_derived_columns(spark, data_dir).filter(HAS_LABEL),
        DERIVED_COLUMNS,
        STATUS,
        KEY,
    )


def imbalance_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report class sizes: actual, with balanced class weights, and estimated after oversampling the training split."""
    counts_df = read_decided_applications(spark, data_dir).agg(
        *named_columns(
            total="count(1)",
            approved=f"count_if({IS_APPROVED})",
            rejected=f"count_if({IS_REJECTED})",
        )
    )
    train_fraction = double_literal(1 - VALIDATION_FRACTION)
    class_counts_df = counts_df.selectExpr(
        "*",
        f"stack(2, '{APPROVED}', approved, '{REJECTED}', rejected) AS ({STATUS}, n_rows)",
    )
    plan_df = class_counts_df.selectExpr(
        STATUS,
        "n_rows",
        "try_divide(total, 2 * n_rows) AS class_weight",
        "n_rows * try_divide(total, 2 * n_rows) AS weighted_rows",
        f"bigint(round({train_fraction} * n_rows)) AS n_train_estimate",
        f"bigint(round({train_fraction} * greatest(approved, rejected))) AS n_after_smote",
    )
    return plan_df.selectExpr("*", "n_after_smote - n_train_estimate AS n_synthetic")


def summarise_columns(applications: DataFrame) -> DataFrame:
    """Return one row per column: missing counts, plus the mode (text) or median, skewness and label correlation (numeric)."""
    raw_df = applications.drop(KEY)
    measures_df = with_sql_columns(
        with_numeric_measures(raw_df), {"label": f"double({LABEL})"}
    )

    def build_agg_exprs(column: str) -> dict[str, str]:
        return {
            "skewness": profiling.skewness(column),
            "label_corr": profiling.correlation(column, "label"),
        }

    missing_df = profiling.missing_counts(raw_df).unionByName(
        profiling.missing_counts(measures_df.select(*DERIVED_COLUMNS))
    )
    modes_df = compute_mode_table(
        raw_df, get_columns_of_kind(raw_df, "text")
    ).selectExpr("column_name", "mode AS top_value")
    numeric_stats_df = profiling.with_medians(
        aggregate_per_column(measures_df, MEASURE_COLUMNS, build_agg_exprs),
        measures_df,
        MEASURE_COLUMNS,
    )
    summary_df = missing_df.join(
        broadcast(modes_df.unionByName(numeric_stats_df, allowMissingColumns=True)),
        "column_name",
        "left",
    )
    return summary_df.select(
        *missing_df.columns, "top_value", "median", "skewness", "label_corr"
    )


def explore_applications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the exploration job: write the profiling reports as CSV and return the per-column summary."""
    target_dir = output_dir or new_temp_path(spark, "exploration")
    reports = (
        describe_numeric,
        missing_profile,
        label_distribution,
        skewness_profile,
        numeric_histograms,
        log_effect,
        crosstab_rates,
        approval_rate_by_credit_history,
        approval_rate_pivot,
        credit_history_coverage,
        derived_summary,
        box_stats,
        correlation_matrix,
        imbalance_plan,
    )
    jobs = {report.__name__: partial(report, spark, data_dir) for report in reports}
    write_csv_tables(
        spark,
        target_dir,
        jobs | {"table_overview": partial(table_overview, spark, data_dir, target_dir)},
    )
    return summarise_columns(read_decided_applications(spark, data_dir))
