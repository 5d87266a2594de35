"""Operators for selecting, aligning and reshaping columns."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType

from creditloom.functions.sql import quote, text_literal, with_sql_columns

TYPES_BY_KIND = {"text": StringType, "numeric": NumericType, "boolean": BooleanType}


def get_columns_of_kind(
    df: DataFrame, kind: str, excluding: Sequence[str] = ()
) -> list[str]:
    """Return the names of the 'text', 'numeric' or 'boolean' columns, in schema order."""
    matching = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, TYPES_BY_KIND[kind])
    ]
    return [name for name in matching if name not in excluding]


def align_features(
    df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns followed by exactly ``features``, in the order a model expects.

    Missing features are filled with 0, boolean features are cast to int, and all other columns are dropped.
    """
    missing_defaults = {name: "0" for name in features if name not in df.columns}
    boolean_casts = {
        name: f"int({quote(name)})"
        for name in get_columns_of_kind(df, "boolean", excluding=keep)
    }
    return with_sql_columns(df, missing_defaults | boolean_casts).selectExpr(
        *map(quote, [*keep, *features])
    )


def union_tables(tables: Mapping[str, DataFrame], tag: str = "dataset") -> DataFrame:
    """Union tables by column name, with each table's name in the leading ``tag`` column."""
    tagged_dfs = [
        df.selectExpr(f"{text_literal(name)} AS {tag}", "*")
        for name, df in tables.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` to long format: the ``keep`` columns, ``column_name`` and ``value``."""
    return df.unpivot(list(keep), list(map(quote, columns)), "column_name", "value")


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    measures: Callable[[str], Mapping[str, str]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate many columns in one scan, returning one row per group and ``column_name``.

    ``measures`` maps a quoted column to its named aggregate expressions. Without ``by``, every
    column gets a row even if the input is empty.
    """

    def build_struct_expr(column: str) -> str:
        fields = {"column_name": text_literal(column), **measures(quote(column))}
        return (
            "struct("
            + ", ".join(f"{expr} AS {name}" for name, expr in fields.items())
            + ")"
        )

    records = F.expr(f"array({', '.join(map(build_struct_expr, columns))}) AS records")
    return df.groupBy(*by).agg(records).selectExpr(*by, "inline(records)")
