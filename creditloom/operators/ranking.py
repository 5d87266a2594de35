"""Ranks and running totals that never sort a whole group in one task.

A window partitioned only by class or model would put most of a table on a few tasks. Instead, rows
are first assigned a ``bucket`` that preserves their sort order. Windows run within buckets, and a
small table of bucket totals provides each bucket's offset.
"""

import json
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import from_json, lit

from creditloom.functions.draws import SEED, random_int64
from creditloom.functions.numbers import count_true
from creditloom.functions.sql import (
    named_columns,
    quote,
    text_literal,
    with_sql_columns,
)
from creditloom.session import get_task_slots

MAX_BUCKET_BITS = 16
MIN_RANDOM_BUCKETS = 256
ROWS_PER_BUCKET = 250_000
SAMPLES_PER_BUCKET = 16
SKEW_FACTOR = 64

PartSizes = Callable[[dict[int, int]], Mapping[int, Sequence[int]]]


def _bucket_bits(n_buckets: int) -> int:
    return min((n_buckets - 1).bit_length(), MAX_BUCKET_BITS)


def estimate_range_boundaries(
    df: DataFrame, column: str, max_rows: int | None = None
) -> list:
    """Estimate boundaries that split a column into ranges of similar size, from a bounded sample.

    The boundaries only affect load balancing, never results. ``max_rows`` is any upper bound on the
    row count, such as the size of a Parquet table before filtering, and avoids a scan to count the rows.
    """
    values_df = df.select(column).dropna()
    n_rows = values_df.count() if max_rows is None else max_rows
    n_buckets = 1 << _bucket_bits(
        max(2 * get_task_slots(df.sparkSession), n_rows // ROWS_PER_BUCKET)
    )
    fraction = min(1.0, SAMPLES_PER_BUCKET * n_buckets / max(n_rows, 1))
    samples = sorted(values_df.sample(fraction, SEED).toArrow().column(0).to_pylist())
    return (
        [samples[i * len(samples) // n_buckets] for i in range(1, n_buckets)]
        if samples
        else []
    )


def probability_boundaries(n_rows: int) -> list[float]:
    """Return evenly spaced boundaries in (0, 1) for groups of ``n_rows`` probabilities, with extra buckets to absorb skew."""
    n_buckets = 1 << _bucket_bits(SKEW_FACTOR * n_rows // ROWS_PER_BUCKET + 1)
    return [i / n_buckets for i in range(1, n_buckets)]


def with_range_bucket(
    df: DataFrame, column: str, edges: list | None = None
) -> DataFrame:
    """Add a ``bucket`` that is non-decreasing in ``column``, by binary search in ``edges`` (estimated if omitted)."""
    edges = estimate_range_boundaries(df, column) if edges is None else edges
    edge_array = from_json(lit(json.dumps(edges)), f"array<{dict(df.dtypes)[column]}>")
    bucketed_df = df.withColumns({"edges": edge_array, "bucket": lit(0)})
    for bit in reversed(range(len(edges).bit_length())):
        step_expr = f"if({quote(column)} >= element_at(edges, bucket + {1 << bit}), {1 << bit}, 0)"
        bucketed_df = with_sql_columns(bucketed_df, {"bucket": f"bucket + {step_expr}"})
    return bucketed_df.drop("edges")


def with_random_order(
    df: DataFrame, key: str, purpose: str, seed: int = SEED
) -> DataFrame:
    """Add a pseudo-random ``sort_key`` derived from ``key``, and a ``bucket`` that preserves its order."""
    n_bits = _bucket_bits(max(MIN_RANDOM_BUCKETS, df.count() // ROWS_PER_BUCKET))
    keyed_df = with_sql_columns(
        df, {"sort_key": random_int64(quote(key), purpose, seed)}
    )
    return with_sql_columns(
        keyed_df, {"bucket": f"int(shiftright(sort_key, {64 - n_bits}))"}
    )


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    amounts: Sequence[str],
    look_ahead: bool = False,
) -> DataFrame:
    """Add ``running_<amount>`` (including the current row) and ``total_<amount>`` within each group.

    Rows are ordered by ``bucket`` and then ``order_cols``, which must be unique in a group; ``group_cols``
    must not contain nulls. With ``look_ahead``, ``next_<amount>`` is the next row's amount, null for the last row.
    """
    partition_keys = ", ".join([*group_cols, "bucket"])
    sort_keys = ", ".join(order_cols)
    group_window = f"PARTITION BY {', '.join(group_cols)}" if group_cols else ""
    bucket_window = f"PARTITION BY {partition_keys} ORDER BY {sort_keys}"
    bucket_agg_exprs = {}
    offset_exprs = {}
    in_bucket_exprs = {}
    output_exprs = {}
    for amount in amounts:
        bucket_agg_exprs[amount] = f"sum({amount})"
        offset_exprs[f"total_{amount}"] = f"sum({amount}) OVER ({group_window})"
        offset_exprs[f"earlier_{amount}"] = (
            f"sum({amount}) OVER ({group_window} ORDER BY bucket) - {amount}"
        )
        in_bucket_exprs[f"running_{amount}"] = (
            f"sum({amount}) OVER ({bucket_window} ROWS UNBOUNDED PRECEDING)"
        )
        output_exprs |= {
            f"running_{amount}": f"earlier_{amount} + running_{amount}",
            f"total_{amount}": f"total_{amount}",
        }
        if look_ahead:
            bucket_agg_exprs[f"first_{amount}"] = f"min_by({amount}, ({sort_keys}))"
            offset_exprs[f"later_{amount}"] = (
                f"lead(first_{amount}) OVER ({group_window} ORDER BY bucket)"
            )
            in_bucket_exprs[f"next_{amount}"] = f"lead({amount}) OVER ({bucket_window})"
            output_exprs[f"next_{amount}"] = f"coalesce(next_{amount}, later_{amount})"

    bucket_totals_df = df.groupBy(*group_cols, "bucket").agg(
        *named_columns(**bucket_agg_exprs)
    )
    offsets_df = bucket_totals_df.select(
        *group_cols, "bucket", *named_columns(**offset_exprs)
    )
    # The window leaves the rows partitioned and sorted by the join keys, so a sort-merge join adds no shuffle.
    joined_df = with_sql_columns(df, in_bucket_exprs).join(
        offsets_df.hint("merge"), [*group_cols, "bucket"]
    )
    return joined_df.select(*map(quote, df.columns), *named_columns(**output_exprs))


def with_row_number(
    df: DataFrame, order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Number all rows from 1, ordered by ``bucket`` and ``order_cols``, and drop ``bucket``."""
    numbered_df = with_running_totals(
        df.withColumn("one", lit(1)), [], order_cols, ["one"]
    )
    return numbered_df.withColumnRenamed("running_one", output_col).drop(
        "one", "total_one", "bucket"
    )


def build_part_number_exprs(
    df: DataFrame, group_col: str, order_cols: Sequence[str], part_sizes_fn: PartSizes
) -> dict[int, str]:
    """Build an expression per group that splits it, by ``order_cols``, into consecutive parts numbered from 0.

    ``group_col`` is a low-cardinality integer column, ``order_cols`` are integer or string columns, and
    ``part_sizes_fn`` maps the groups' row counts to their exact part sizes. Only the buckets in which
    a part starts are sorted. The expressions compare each row with those parts' first rows, so the
    full DataFrame is never shuffled.
    """
    bucket_sizes = defaultdict(dict)
    for group, bucket, n_rows in sorted(
        df.groupBy(group_col, "bucket").count().collect()
    ):
        bucket_sizes[group][bucket] = n_rows
    part_sizes = part_sizes_fn(
        {group: sum(buckets.values()) for group, buckets in bucket_sizes.items()}
    )

    part_starts = []
    for group, buckets in bucket_sizes.items():
        bucket_ids = list(buckets)
        offsets = [0, *accumulate(buckets.values())]
        for rank in accumulate(part_sizes[group][:-1]):
            if rank < offsets[-1]:
                idx = bisect_right(offsets, rank) - 1
                part_starts.append((group, bucket_ids[idx], rank - offsets[idx] + 1))

    boundary_rows = (
        _lookup_order_values(df, group_col, order_cols, part_starts)
        if part_starts
        else {}
    )
    boundary_conditions = {group: [] for group in bucket_sizes}
    for start in part_starts:
        boundary_literals = [
            text_literal(value) if isinstance(value, str) else f"{value}L"
            for value in boundary_rows[start]
        ]
        boundary_fields = ", ".join(
            f"{value} AS {name}" for value, name in zip(boundary_literals, order_cols)
        )
        boundary_conditions[start[0]].append(
            f"struct({', '.join(order_cols)}) >= struct({boundary_fields})"
        )
    return {
        group: count_true(conditions)
        for group, conditions in boundary_conditions.items()
    }


def with_part_number(
    df: DataFrame,
    group_col: str,
    order_cols: Sequence[str],
    part_sizes_fn: PartSizes,
    output_col: str,
) -> DataFrame:
    """Add each row's part number within its group (see ``build_part_number_exprs``), and drop ``bucket``."""
    when_clauses = [
        f"WHEN {group_col} = {group} THEN {part_expr}"
        for group, part_expr in build_part_number_exprs(
            df, group_col, order_cols, part_sizes_fn
        ).items()
    ]
    return with_sql_columns(
        df, {output_col: f"CASE {' '.join(when_clauses)} END" if when_clauses else "0"}
    ).drop("bucket")


def _lookup_order_values(
    df: DataFrame, group_col: str, order_cols: Sequence[str], positions: list[tuple]
) -> dict[tuple, tuple]:
    """Return the ``order_cols`` values at each (group, bucket, row number within the bucket)."""
    bucket_filter = " OR ".join(
        f"({group_col} = {group} AND bucket = {bucket})"
        for group, bucket, _ in positions
    )
    position_filter = " OR ".join(
        f"({group_col} = {group} AND bucket = {bucket} AND place = {row_number})"
        for group, bucket, row_number in positions
    )
    row_number_expr = f"row_number() OVER (PARTITION BY {group_col}, bucket ORDER BY {', '.join(order_cols)}) AS place"
    matched_df = (
        df.filter(bucket_filter)
        .selectExpr(group_col, "bucket", row_number_expr, *order_cols)
        .filter(position_filter)
    )
    return {row[:3]: row[3:] for row in matched_df.collect()}
