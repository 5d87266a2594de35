"""Categorical encoding: 0/1 codes for binary columns and one-hot indicators for multi-level columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from creditloom.functions.sql import (
    named_columns,
    quote,
    string_array,
    text_literal,
    with_sql_columns,
)
from creditloom.operators.columns import unpivot_columns
from creditloom.operators.imputation import value_counts
from creditloom.operators.lookup import join_spreading_hot_keys
from creditloom.operators.ranking import (
    MAX_BUCKET_BITS,
    with_range_bucket,
    with_row_number,
)
from creditloom.session import get_task_slots
from creditloom.sources.storage import checkpoint

MAX_BROADCAST_BYTES = 32 << 20
BYTES_PER_LEVEL = 64


def binary_code_expr(value_expr: str, positive_level: str, negative_level: str) -> str:
    """Build an expression that is 1 or 0 for an exact match with the positive or negative level, and null otherwise."""
    return f"CASE {value_expr} WHEN {text_literal(positive_level)} THEN 1 WHEN {text_literal(negative_level)} THEN 0 END"


def with_binary_codes(
    df: DataFrame, levels_by_column: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Replace each binary column with its 0/1 code; unmatched values become null."""
    return with_sql_columns(
        df,
        {
            name: binary_code_expr(quote(name), *levels)
            for name, levels in levels_by_column.items()
        },
    )


def majority_margin_expr(code_expr: str, weight_expr: str = "1") -> str:
    """Build an aggregate for the weighted count of code 1 minus that of code 0; null if neither occurs."""
    return f"sum((2 * {code_expr} - 1) * {weight_expr})"


def indicator_expr(value_expr: str, level: str) -> str:
    """Build an expression that is 1 if the value equals ``level``, and 0 for any other value or null."""
    return f"int({value_expr} <=> {text_literal(level)})"


def fit_category_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return every non-null level as ``column_name, value, n_rows, indicator, indicator_no``.

    Indicators are numbered from 1, column by column and in code point order within a column.
    """
    levels_df = checkpoint(value_counts(df, columns).filter("value IS NOT NULL"))
    column_position_expr = f"array_position({string_array(columns)}, column_name)"
    bucketed_df = with_sql_columns(
        with_range_bucket(levels_df, "value"),
        {"bucket": f"shiftleft({column_position_expr}, {MAX_BUCKET_BITS}) + bucket"},
    )
    numbered_df = with_row_number(bucketed_df, ["value"], "indicator_no")
    return with_sql_columns(
        numbered_df,
        {
            "indicator": "concat(column_name, '_', value)",
            "indicator_no": "int(indicator_no)",
        },
    )


def one_hot_encode_array(
    df: DataFrame, columns: Sequence[str], levels_df: DataFrame, key: str
) -> DataFrame:
    """Return each row's ``key`` and a one-hot ``flags`` array, ordered by ``indicator_no``.

    An array supports any number of levels and, unlike columns, names that differ only in case.
    """
    unpivoted_df = unpivot_columns(df, columns, [key]).selectExpr(
        key, "to_json(array(column_name, value)) AS level"
    )
    lookup_df = levels_df.selectExpr(
        "to_json(array(column_name, value)) AS level", "indicator_no"
    )
    active_indicators_df = (
        join_spreading_hot_keys(unpivoted_df, lookup_df, "level")
        .groupBy(key)
        .agg(*named_columns(ones="collect_set(indicator_no)"))
    )
    flags_expr = f"transform(array_repeat(0, {levels_df.count()}), (zero, at) -> if(array_contains(ones, at + 1), 1, zero))"
    return (
        df.select(key)
        .join(active_indicators_df, key, "left")
        .select(key, *named_columns(flags=flags_expr))
    )


def one_hot_encode_long(
    df: DataFrame,
    columns: Sequence[str],
    levels_df: DataFrame,
    id_cols: Sequence[str],
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """One-hot encode any number of levels in long format, with a ``flag`` per row and indicator.

    The levels are broadcast if their estimated size fits in ``max_broadcast_bytes``. Otherwise they are
    replicated for a salted join, since a join on the column name alone would run on one task per column.
    """
    levels_df = checkpoint(
        levels_df.selectExpr(
            "column_name", "value AS level", "indicator_no", "indicator"
        )
    )
    unpivoted_df = unpivot_columns(df, columns, id_cols)
    (estimated_bytes,) = levels_df.selectExpr(
        f"coalesce(sum(2L * octet_length(indicator) + {BYTES_PER_LEVEL}), 0)"
    ).first()
    if estimated_bytes <= max_broadcast_bytes:
        joined_df = unpivoted_df.join(broadcast(levels_df), "column_name")
    else:
        n_salts = get_task_slots(df.sparkSession)
        salted_df = with_sql_columns(
            unpivoted_df, {"salt": f"pmod(hash({', '.join(id_cols)}), {n_salts})"}
        )
        replicated_levels_df = levels_df.selectExpr(
            "*", f"explode(sequence(0, {n_salts - 1})) AS salt"
        )
        joined_df = salted_df.join(
            replicated_levels_df.hint("merge"), ["column_name", "salt"]
        )
    return joined_df.select(
        *id_cols,
        "indicator_no",
        "indicator",
        *named_columns(flag="int(value <=> level)"),
    )
