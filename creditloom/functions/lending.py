"""Lending business logic: the approval label and household affordability features."""

from pyspark.sql import DataFrame

from creditloom.functions.numbers import finite_or_null
from creditloom.functions.sql import with_sql_columns
from creditloom.loans import APPROVED, NUMERIC_PREDICTORS, REJECTED, STATUS

# Only an exact Y or N counts as a decision; any other status gets a null label.
LABEL = f"CASE {STATUS} WHEN '{APPROVED}' THEN 1 WHEN '{REJECTED}' THEN 0 END"
HAS_LABEL = f"({STATUS} IN ('{APPROVED}', '{REJECTED}'))"
IS_APPROVED = f"({STATUS} <=> '{APPROVED}')"
IS_REJECTED = f"({STATUS} <=> '{REJECTED}')"

# Incomes are monthly, the loan amount is in thousands and the term in months.
_TOTAL_INCOME = "double(applicant_income) + coapplicant_income"


def _affordability_exprs(instalment: str) -> dict[str, str]:
    balance = f"{_TOTAL_INCOME} - {instalment} * 1000"
    return {"total_income": _TOTAL_INCOME, "emi": instalment, "balance_income": balance}


def with_affordability(applications: DataFrame) -> DataFrame:
    """Add ``total_income``, the monthly instalment ``emi``, and the ``balance_income`` left after paying it.

    Each value is null unless both it and its inputs are finite.
    """
    exprs = _affordability_exprs(
        f"try_divide(loan_amount, {finite_or_null('loan_amount_term')})"
    )
    return with_sql_columns(
        applications, {name: finite_or_null(expr) for name, expr in exprs.items()}
    )


def with_unchecked_affordability(applications: DataFrame) -> DataFrame:
    """Add the affordability columns using plain IEEE 754 arithmetic, where a zero term gives infinity or NaN."""
    instalment = "coalesce(try_divide(loan_amount, loan_amount_term), loan_amount * pow(loan_amount_term, -1))"
    return with_sql_columns(applications, _affordability_exprs(instalment))


def with_numeric_measures(applications: DataFrame) -> DataFrame:
    """Add the affordability columns and cast numeric predictors to double, replacing non-finite values with null."""
    return with_sql_columns(
        with_affordability(applications),
        {name: finite_or_null(name) for name in NUMERIC_PREDICTORS},
    )
