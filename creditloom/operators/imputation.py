"""Missing value imputation: the mode for categorical columns and the median for numeric columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from creditloom.functions.numbers import count_true, finite_or_null
from creditloom.functions.sql import literal, named_columns, quote, with_sql_columns
from creditloom.operators.columns import unpivot_columns
from creditloom.operators.quantiles import approx_quantiles

# Aggregates over ``value_counts``. A tie for the mode goes to the lowest value by code point.
MODE_EXPR = "min(struct(-n_rows, value)) FILTER (WHERE value IS NOT NULL).value"
NULL_COUNT_EXPR = "sum(if(value IS NULL, n_rows, 0))"


def nullify_non_finite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast numeric columns to double and replace NaN and infinities with null, so they count as missing."""
    return with_sql_columns(df, {name: finite_or_null(quote(name)) for name in columns})


def value_counts(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count ``n_rows`` per group, ``column_name`` and ``value``, including nulls, in one scan."""
    return (
        unpivot_columns(df, columns, group_cols)
        .groupBy(*group_cols, "column_name", "value")
        .agg(*named_columns(n_rows="count(1)"))
    )


def compute_mode_table(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``mode`` and ``n_nulls`` per group and column, for columns of any cardinality."""
    return (
        value_counts(df, columns, group_cols)
        .groupBy(*group_cols, "column_name")
        .agg(*named_columns(mode=MODE_EXPR, n_nulls=NULL_COUNT_EXPR))
    )


def collect_modes(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> dict[tuple, str | None]:
    """Return the most frequent non-null values, keyed by ``(*group values, column name)``."""
    return {
        row[:-1]: row[-1]
        for row in compute_mode_table(df, columns, group_cols).drop("n_nulls").collect()
    }


def approx_medians(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> dict[tuple, float]:
    """Estimate the medians of the finite values in one pass, keyed by ``(*group values, column name)``."""
    return {
        row[:-2]: row.estimates[0]
        for row in approx_quantiles(df, columns, [0.5], group_cols).collect()
    }


def fill_null_expr(value_expr: str, fill_value: str | float | None) -> str:
    """Build an expression that replaces null with ``fill_value``."""
    return f"coalesce({value_expr}, {literal(fill_value)})"


def fill_nulls(
    df: DataFrame, fill_values: Mapping[str, str | float | None]
) -> DataFrame:
    """Replace nulls with each column's fill value, if it has one, and count replacements per row in ``n_filled``."""
    n_filled_expr = count_true(
        [
            f"{quote(name)} IS NULL"
            for name, fill_value in fill_values.items()
            if fill_value is not None
        ]
    )
    return with_sql_columns(
        df,
        {
            name: fill_null_expr(quote(name), fill_value)
            for name, fill_value in fill_values.items()
        }
        | {"n_filled": n_filled_expr},
    )
