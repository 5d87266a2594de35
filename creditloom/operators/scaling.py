"""Feature standardisation and log transforms for skewed features."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from creditloom.functions.sql import (
    double_literal,
    named_columns,
    quote,
    string_array,
    with_sql_columns,
)
from creditloom.operators.sampling import N_FOLDS, training_folds_expr
from creditloom.sources.tables import create_local_table


def _compute_moments(
    df: DataFrame, features: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Compute moments as one row per group and feature; a hundred aggregate columns would disable whole-stage codegen."""
    unpivoted_df = df.selectExpr(
        *group_cols,
        f"posexplode(array({', '.join(f'double({quote(name)})' for name in features)}))",
    )
    moments_df = unpivoted_df.groupBy(*group_cols, "pos").agg(
        *named_columns(
            n_rows="count(1)",
            mean="avg(col)",
            variance="var_pop(col)",
            low="min(col)",
            high="max(col)",
        )
    )
    return with_sql_columns(
        moments_df, {"feature": f"{string_array(features)}[pos]"}
    ).drop("pos")


def _scaling_params_from_moments(
    moments_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Derive ``center`` and ``scale``. Constant features are detected by min = max, as rounding can leave variance above 0."""
    param_cols = named_columns(
        center="if(low = high, low, mean)", scale="if(low = high, 1D, sqrt(variance))"
    )
    return moments_df.select(*group_cols, "feature", "n_rows", *param_cols)


def fit_scaling_params(
    df: DataFrame, features: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute each feature's ``center`` (mean) and ``scale`` (population standard deviation, or 1 if constant)."""
    return _scaling_params_from_moments(
        _compute_moments(df, features, group_cols), group_cols
    )


def fit_out_of_fold_scaling_params(
    df: DataFrame, features: Sequence[str], n_folds: int = N_FOLDS
) -> DataFrame:
    """For each ``fold``, fit scaling parameters on the rows outside it.

    One scan computes the moments of every fold, and the other folds' moments are then pooled.
    """
    fold_moments_df = _compute_moments(df, features, ["fold"])
    out_of_fold_df = fold_moments_df.selectExpr(
        "*", f"{training_folds_expr(n_folds)} AS held_out"
    )
    placeholder_rows = [
        (fold, feature, 0) for fold in range(n_folds) for feature in features
    ]
    placeholders_df = create_local_table(
        df.sparkSession, placeholder_rows, "held_out int, feature string, n_rows long"
    )

    pooling_window = "OVER (PARTITION BY held_out, feature)"
    pooled_mean_df = with_sql_columns(
        out_of_fold_df.unionByName(placeholders_df, allowMissingColumns=True),
        {
            "pooled_mean": f"try_divide(sum(n_rows * mean) {pooling_window}, sum(n_rows) {pooling_window})"
        },
    )
    pooled_moments_df = pooled_mean_df.groupBy("held_out", "feature").agg(
        *named_columns(
            n_rows="sum(n_rows)",
            mean="max(pooled_mean)",
            variance="try_divide(sum(n_rows * (variance + pow(mean - pooled_mean, 2))), sum(n_rows))",
            low="min(low)",
            high="max(high)",
        )
    )
    return _scaling_params_from_moments(
        pooled_moments_df.withColumnRenamed("held_out", "fold"), ["fold"]
    )


def standardise(df: DataFrame, params_df: DataFrame) -> DataFrame:
    """Replace each feature in ``params_df`` (see ``fit_scaling_params``) with ``(value - center) / scale``."""
    scaled_exprs = {
        row.feature: f"({quote(row.feature)} - {double_literal(row.center)}) / {double_literal(row.scale)}"
        for row in params_df.collect()
    }
    return with_sql_columns(df, scaled_exprs)


def log_shift_expr(min_expr: str) -> str:
    """Build an expression for the shift that raises a column's minimum to at least 1; 0 if the minimum is null."""
    return f"greatest(0D, 1 - {min_expr})"


def fit_log_shifts(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Compute each column's log-transform shift in one scan."""
    return (
        df.agg(
            *named_columns(
                **{name: log_shift_expr(f"min({quote(name)})") for name in columns}
            )
        )
        .first()
        .asDict()
    )


def apply_log_transform(df: DataFrame, shifts: Mapping[str, float]) -> DataFrame:
    """Replace each column with ``ln(1 + value + shift)``, or null where that is undefined."""
    return with_sql_columns(
        df,
        {
            name: f"log1p({quote(name)} + {double_literal(shift)})"
            for name, shift in shifts.items()
        },
    )
