"""Data quality checks for missing and infinite values, each with a report and a strict variant that raises."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from creditloom.functions.numbers import count_true, is_infinite, is_missing
from creditloom.functions.sql import named_columns, quote, text_literal


class ValidationError(ValueError):
    """Raised when a table fails a data quality check."""


def missing_conditions(
    table: DataFrame, columns: Sequence[str] | None = None
) -> dict[str, str]:
    """Build a SQL condition per column that is true when its value is null or NaN."""
    dtypes = dict(table.dtypes)
    return {
        name: is_missing(quote(name), dtypes[name]) for name in columns or table.columns
    }


def missing_count_expr(table: DataFrame, columns: Sequence[str]) -> str:
    """Build an expression that counts how many of a row's ``columns`` are null or NaN."""
    return count_true(list(missing_conditions(table, columns).values()))


def build_missing_report(table: DataFrame) -> DataFrame:
    """Return a one-row report that counts missing values and incomplete rows, and lists affected columns as ``name=count``."""
    conditions = missing_conditions(table)
    count_exprs = {
        name: f"count_if({condition})" for name, condition in conditions.items()
    }
    column_counts_sql = ", ".join(
        f"concat({text_literal(name)}, '=', nullif({count_expr}, 0))"
        for name, count_expr in count_exprs.items()
    )
    report_df = table.agg(
        *named_columns(
            n_rows="count(1)",
            n_missing=" + ".join(count_exprs.values()),
            n_incomplete_rows=f"count_if({' OR '.join(conditions.values())})",
            offenders=f"concat_ws(',', {column_counts_sql})",
        )
    )
    return report_df.selectExpr("*", "n_missing = 0 AS passed")


def require_no_missing(table: DataFrame, name: str) -> None:
    """Raise ``ValidationError`` with the table name and affected columns if any value is missing."""
    report = build_missing_report(table).first()
    if not report.passed:
        raise ValidationError(f"{name} has missing values: {report.offenders}")


def build_non_finite_report(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a one-row report that counts missing and infinite values in numeric columns, and the rows affected."""
    infinite_count_expr = count_true([is_infinite(quote(name)) for name in columns])
    report_df = table.select(
        *named_columns(
            missing=missing_count_expr(table, columns), infinite=infinite_count_expr
        )
    ).agg(
        *named_columns(
            n_rows="count(1)",
            n_missing="coalesce(sum(missing), 0)",
            n_infinite="coalesce(sum(infinite), 0)",
            n_bad_rows="count_if(missing + infinite > 0)",
        )
    )
    return report_df.selectExpr("*", "n_bad_rows = 0 AS passed")


def require_finite(table: DataFrame, columns: Sequence[str], name: str) -> None:
    """Raise ``ValidationError`` with the table name and both counts if any value is missing or infinite."""
    report = build_non_finite_report(table, columns).first()
    if not report.passed:
        raise ValidationError(
            f"{name} has {report.n_missing} missing and {report.n_infinite} infinite values"
        )
