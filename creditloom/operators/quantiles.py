"""Exact quantiles by iterative histogram refinement.

The first pass counts values in logarithmic bins to locate the bin that holds each target rank.
Further passes subdivide only those bins, until every rank falls on a bin's minimum or maximum.
Two passes usually suffice, and four cover a trillion distinct values. Only bin counts are
shuffled or collected, so neither a heavily repeated value nor a huge group causes task skew.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from creditloom.functions.numbers import is_finite
from creditloom.functions.sql import named_columns, quote, with_sql_columns
from creditloom.operators.columns import unpivot_columns
from creditloom.sources.tables import create_local_table

QUARTILES = (0.25, 0.5, 0.75)
CELLS_PER_DOUBLING = 64
SUBDIVISIONS = 8_192
SKETCH_ACCURACY = 4_000


class _ValueRange(NamedTuple):
    """The values of one group from ``low`` to ``high``, starting at rank ``first_rank``."""

    group: tuple
    low: float
    high: float
    first_rank: int


def exact_quantiles(
    table: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    by: Sequence[str] = (),
) -> dict[tuple, list[float]]:
    """Compute linearly interpolated quantiles of the finite values, keyed by ``(*group values, column name)``.

    A column without a finite value has no entry. ``by`` is meant for a few non-null groups, such as
    datasets or classes, because the result is collected to the driver.
    """
    key_cols = [*by, "column_name"]
    values_df = _unpivot_finite_values(table, columns, by)

    # The offset keeps the logarithm of the smallest double positive, so bins sort in the same order as values.
    log_bin_expr = f"if(value = 0, 0, signum(value) * floor((log2(abs(value)) + 1100) * {CELLS_PER_DOUBLING}))"
    positions, searches = {}, []
    for group, histogram in _compute_histogram(
        values_df, key_cols, log_bin_expr
    ).groupby(key_cols):
        positions[group] = [
            probability * (int(histogram["n"].sum()) - 1)
            for probability in probabilities
        ]
        ranks = {
            round_fn(position)
            for position in positions[group]
            for round_fn in (math.floor, math.ceil)
        }
        searches.append((group, 0, histogram, ranks))

    rank_values = _find_values_at_ranks(values_df, key_cols, searches)
    return {
        group: [
            _interpolate(rank_values[group], position) for position in group_positions
        ]
        for group, group_positions in positions.items()
    }


def exact_medians(
    table: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> dict[tuple, float]:
    """Compute the medians of the finite values, keyed like ``exact_quantiles``."""
    return {
        group: median
        for group, (median,) in exact_quantiles(table, columns, [0.5], by).items()
    }


def approx_quantiles(
    table: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``n_values`` and one-pass ``estimates`` per group and column, with relative rank error at most 1 / SKETCH_ACCURACY."""
    probabilities_sql = ", ".join(f"{probability}D" for probability in probabilities)
    agg_cols = named_columns(
        n_values="count(1)",
        estimates=f"approx_percentile(value, array({probabilities_sql}), {SKETCH_ACCURACY})",
    )
    return (
        _unpivot_finite_values(table, columns, by)
        .groupBy(*by, "column_name")
        .agg(*agg_cols)
    )


def _unpivot_finite_values(
    table: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    doubles_df = with_sql_columns(
        table, {name: f"double({quote(name)})" for name in columns}
    )
    return unpivot_columns(doubles_df, columns, by).where(is_finite("value"))


def _compute_histogram(
    values_df: DataFrame, key_cols: Sequence[str], bin_expr: str
) -> pd.DataFrame:
    counts_df = values_df.groupBy(*key_cols, *named_columns(cell=bin_expr)).agg(
        *named_columns(n="count(1)", low="min(value)", high="max(value)")
    )
    return counts_df.toArrow().to_pandas().sort_values("low")


def _find_values_at_ranks(
    values_df: DataFrame, key_cols: list[str], searches: list[tuple]
) -> dict[tuple, dict[int, float]]:
    """Find the value at each target rank of each group, refining all unresolved ranges in one scan per iteration."""
    rank_values = defaultdict(dict)
    while True:
        pending_ranks = defaultdict(set)
        for group, first_rank, histogram, ranks in searches:
            for rank, value_range, last_rank in _find_enclosing_ranges(
                group, first_rank, histogram, ranks
            ):
                if (
                    rank == value_range.first_rank
                    or value_range.low == value_range.high
                ):
                    rank_values[group][rank] = value_range.low
                elif rank == last_rank:
                    rank_values[group][rank] = value_range.high
                else:
                    pending_ranks[value_range].add(rank)
        if not pending_ranks:
            return rank_values
        ranges = list(pending_ranks)
        searches = [
            (
                ranges[range_idx].group,
                ranges[range_idx].first_rank,
                histogram,
                pending_ranks[ranges[range_idx]],
            )
            for range_idx, histogram in _subdivide_ranges(
                values_df, key_cols, ranges
            ).groupby("span_no")
        ]


def _find_enclosing_ranges(
    group: tuple, first_rank: int, histogram: pd.DataFrame, ranks: set[int]
) -> Iterator[tuple[int, _ValueRange, int]]:
    counts, lows, highs = (histogram[name].to_numpy() for name in ("n", "low", "high"))
    end_ranks = first_rank + np.cumsum(counts)
    for rank in ranks:
        idx = np.searchsorted(end_ranks, rank, side="right")
        yield rank, _ValueRange(
            group,
            float(lows[idx]),
            float(highs[idx]),
            int(end_ranks[idx] - counts[idx]),
        ), end_ranks[idx] - 1


def _subdivide_ranges(
    values_df: DataFrame, key_cols: list[str], ranges: list[_ValueRange]
) -> pd.DataFrame:
    schema = values_df.selectExpr(
        *key_cols, "0 AS span_no", "value AS span_low", "value AS span_high"
    ).schema
    rows = [
        (*value_range.group, range_idx, value_range.low, value_range.high)
        for range_idx, value_range in enumerate(ranges)
    ]
    joined_df = values_df.join(
        broadcast(create_local_table(values_df.sparkSession, rows, schema)), key_cols
    )
    bin_expr = f"floor((value - span_low) / (span_high - span_low) * {SUBDIVISIONS})"
    return _compute_histogram(
        joined_df.where("value BETWEEN span_low AND span_high"), ["span_no"], bin_expr
    )


def _interpolate(values_by_rank: dict[int, float], position: float) -> float:
    lower = values_by_rank[math.floor(position)]
    upper = values_by_rank[math.ceil(position)]
    weight = position % 1
    return lower if lower == upper else lower * (1 - weight) + upper * weight
