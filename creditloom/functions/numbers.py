"""Numeric SQL expressions with explicit handling of nulls, NaN, infinities and division by zero."""

REPORT_DECIMALS = 4


def is_finite(value: str) -> str:
    """Test whether a value is finite. Spark orders NaN above infinity, so one comparison excludes both."""
    return f"(abs(double({value})) < double('inf'))"


def is_infinite(value: str) -> str:
    """Test for positive or negative infinity. The result is never null."""
    return f"(abs(double({value})) <=> double('inf'))"


def is_missing(value: str, data_type: str) -> str:
    """Test for null, or for NaN in a floating-point column. The string 'NaN' does not count as missing."""
    if data_type in ("double", "float"):
        return f"({value} IS NULL OR isnan({value}))"
    return f"({value} IS NULL)"


def finite_or_null(value: str) -> str:
    """Return the value as a double, or null if it is not finite.

    Modulo infinity leaves finite numbers unchanged and turns infinities into NaN. The value is referenced
    only once, so nested calls do not blow up the expression tree during predicate pushdown.
    """
    return f"nanvl(({value}) % double('inf'), null)"


def count_true(conditions: list[str]) -> str:
    """Count the conditions that are true for a row. Conditions must not evaluate to null."""
    return (
        "("
        + " + ".join([f"int({condition})" for condition in conditions] or ["0"])
        + ")"
    )


def percent(numerator: str, denominator: str) -> str:
    """Return ``100 * numerator / denominator``, or null if the denominator is 0."""
    return f"try_divide(100D * ({numerator}), {denominator})"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Return ``numerator / denominator``, or 0 if the denominator is 0."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def round_for_report(value: str) -> str:
    """Round half away from zero to report precision, pre-rounding to remove floating-point summation error."""
    return f"round(round({value}, 13), {REPORT_DECIMALS})"
