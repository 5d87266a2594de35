"""Minimax contiguous sharding: split a sequence of indivisible groups to minimise the size of the largest shard.

Groups are ordered by digest and aggregated into digest ranges. The smallest feasible capacity is found by
binary search with a greedy feasibility check over these ranges. A multi-group range is initially treated as
splittable at any point, which can only underestimate the capacity. If a split point falls inside such a range,
Spark subdivides the range and the search is repeated. Once all split points fall on range boundaries, they are
also optimal for the individual groups, and only groups near a split point have been collected to the driver.
No Python runs on the executors.
"""

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    pmod,
    substring,
    when,
    xxhash64,
)

from creditloom.functions.sql import named_columns
from creditloom.llm.frames import (
    DIGEST_BYTES,
    select_with_passthrough,
    column,
    content_digest,
    restore,
)
from creditloom.sources.storage import scratch_tables, materialise

MAX_SHARDS = 4096
# Approximate number of independently sorted buckets (the ``lane`` column) used to number slots, across all shards.
SLOT_BUCKETS = 16_384


class DigestRange(NamedTuple):
    """Total size and count of the groups whose hexadecimal digests start with ``prefix``."""

    prefix: str
    size: int
    n_groups: int


def assign_shards(
    df: DataFrame,
    n_shards: int,
    size: Column,
    group_key: Column,
    id_column: str = "doc_id",
    max_listed_groups: int = 2048,
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's consecutive zero-based index in its shard, in deterministic pseudo-random order.

    Rows with the same ``group_key`` (string or binary) share a shard; nulls form one group. A null or negative
    ``size`` is treated as 0. An oversized group gets its own shard, and the other groups are balanced across
    the remaining shards. With few groups, trailing shards may be empty. Duplicate rows and rows with a null ID
    each get their own slot. ``max_listed_groups`` limits how many individual groups a range is expanded into at
    once and does not affect the result.
    """
    if not 1 <= n_shards <= MAX_SHARDS:
        raise ValueError(f"n_shards must be from 1 to {MAX_SHARDS}")
    digest = coalesce(F.hex(content_digest(group_key)), lit("00" * DIGEST_BYTES))
    keyed_df = select_with_passthrough(
        df,
        id=column(id_column),
        size=greatest(size.cast("long"), lit(0)),
        digest=digest,
    )
    keyed_df = keyed_df.withColumn(
        "lane", pmod(xxhash64("id", "digest"), lit(SLOT_BUCKETS // n_shards))
    )

    with scratch_tables(df.sparkSession) as checkpoint:
        partial_totals = checkpoint(
            keyed_df.groupBy("digest", "lane").agg(
                *named_columns(size="sum(size)", n_rows="count(*)")
            )
        )
        groups = checkpoint(
            partial_totals.groupBy("digest")
            .agg(*named_columns(size="sum(size)"))
            .sortWithinPartitions("digest")
        )
        shard = expr(
            _shard_lookup_sql(
                _find_shard_boundaries(groups, n_shards, max_listed_groups)
            )
        )
        buckets = partial_totals.groupBy(shard.alias("shard"), "lane").agg(
            *named_columns(n_rows="sum(n_rows)")
        )
        first_slot = F.sum("n_rows").over(
            Window.partitionBy("shard").orderBy("lane")
        ) - col("n_rows")
        buckets = materialise(
            buckets.select("shard", "lane", first_slot.alias("first_slot"))
        )

    sharded_df = keyed_df.withColumn("shard", shard).join(
        broadcast(buckets), ["shard", "lane"]
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "lane").orderBy("digest", "id", "size")
    )
    return restore(
        sharded_df.withColumn("slot", col("first_slot") + row_number - 1),
        df,
        "shard",
        "slot",
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write rows to a new directory as Parquet, partitioned by shard and sorted by slot within and across files."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _find_shard_boundaries(
    groups: DataFrame, n_shards: int, max_listed_groups: int
) -> list[str]:
    """Return the starting digest prefix of every non-empty shard except the first."""
    non_empty_groups = groups.filter("size > 0")
    ranges = _aggregate_by_prefix(non_empty_groups, lit(2))
    while ranges:
        cumulative_sizes = list(accumulate(entry.size for entry in ranges))
        split_points = _minimax_split_points(ranges, cumulative_sizes, n_shards)[:-1]
        boundary_ranges = [
            ranges[bisect_right(cumulative_sizes, point)] for point in split_points
        ]
        coarse_ranges = {entry for entry in boundary_ranges if entry.n_groups > 1}
        if not coarse_ranges:
            return [entry.prefix for entry in boundary_ranges]
        ranges = sorted(
            [
                *(set(ranges) - coarse_ranges),
                *_split_ranges(non_empty_groups, coarse_ranges, max_listed_groups),
            ]
        )
    return []


def _minimax_split_points(
    ranges: Sequence[DigestRange], cumulative_sizes: Sequence[int], n_shards: int
) -> list[int]:
    """Return the cumulative size at the end of each shard, using the smallest capacity that fits all groups."""
    low, high = 1, cumulative_sizes[-1]
    while low < high:
        capacity = (low + high) // 2
        if (
            _greedy_split_points(ranges, cumulative_sizes, n_shards, capacity)[-1]
            == cumulative_sizes[-1]
        ):
            high = capacity
        else:
            low = capacity + 1
    return _greedy_split_points(ranges, cumulative_sizes, n_shards, low)


def _greedy_split_points(
    ranges: Sequence[DigestRange],
    cumulative_sizes: Sequence[int],
    n_shards: int,
    capacity: int,
) -> list[int]:
    """Fill shards greedily in order. A group larger than ``capacity`` gets its own shard, as it cannot be split."""
    split_points, assigned_size = [], 0
    while assigned_size < cumulative_sizes[-1] and len(split_points) < n_shards:
        limit = min(assigned_size + capacity, cumulative_sizes[-1])
        range_idx = bisect_right(cumulative_sizes, limit)
        if range_idx < len(ranges) and ranges[range_idx].n_groups == 1:
            start = cumulative_sizes[range_idx] - ranges[range_idx].size
            limit = start if start > assigned_size else cumulative_sizes[range_idx]
        split_points.append(assigned_size := limit)
    return split_points


def _split_ranges(
    groups: DataFrame, ranges: set[DigestRange], max_listed_groups: int
) -> list[DigestRange]:
    """Split each range into individual groups, or into up to 256 subranges if it exceeds ``max_listed_groups``."""
    length_cases = []
    for length in {len(entry.prefix) for entry in ranges}:
        for is_small, new_length in ((True, 2 * DIGEST_BYTES), (False, length + 2)):
            prefixes = [
                entry.prefix
                for entry in ranges
                if (entry.n_groups <= max_listed_groups) == is_small
            ]
            length_cases.append(
                when(substring("digest", 1, length).isin(prefixes), new_length)
            )
    return _aggregate_by_prefix(groups, coalesce(*length_cases))


def _aggregate_by_prefix(groups: DataFrame, prefix_length: Column) -> list[DigestRange]:
    """Aggregate groups by digest prefix, skipping those for which ``prefix_length`` is null."""
    prefixed_df = groups.withColumn(
        "prefix", substring("digest", lit(1), prefix_length)
    ).filter("prefix IS NOT NULL")
    totals = prefixed_df.groupBy("prefix").agg(F.sum("size"), count("*"))
    return sorted(DigestRange(*row) for row in totals.collect())


def _shard_lookup_sql(boundaries: Sequence[str], first_shard: int = 0) -> str:
    """Build a SQL expression that maps ``digest`` to its shard by binary search over the shard boundaries."""
    if not boundaries:
        return str(first_shard)
    mid = len(boundaries) // 2
    left_sql = _shard_lookup_sql(boundaries[:mid], first_shard)
    right_sql = _shard_lookup_sql(boundaries[mid + 1 :], first_shard + mid + 1)
    return f"if(digest < '{boundaries[mid]}', {left_sql}, {right_sql})"
