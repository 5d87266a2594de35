"""Test shard assignment against the optimal partitioning of all groups, computed by dynamic programming."""

import hashlib
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from creditloom.llm import queries
from creditloom.llm.sharding import assign_shards, write_shards
from tests.llm import corpus

SIZED_DOCUMENT_SCHEMA = "doc_id long, text string, bytes long"


def group_sort_key(group: str | bytes | None) -> bytes:
    return (
        b""
        if group is None
        else hashlib.sha256(
            group.encode() if isinstance(group, str) else group
        ).digest()[:16]
    )


def min_largest_shard_size(sizes: list[int], n_shards: int) -> int:
    prefix_sums = np.cumsum([0, *sizes])
    best = prefix_sums
    for _ in range(n_shards - 1):
        best = np.array(
            [
                np.maximum(best[: i + 1], total - prefix_sums[: i + 1]).min()
                for i, total in enumerate(prefix_sums)
            ]
        )
    return best[-1]


def validate_and_get_shard_sizes(rows: list[tuple], n_shards: int) -> list[int]:
    """Assert that (text, size, shard, slot) rows form contiguous, optimal shards with no slot gaps, and return the sorted sizes."""
    group_sizes = Counter()
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for text, size, shard, slot in rows:
        group_sizes[group_sort_key(text), shard] += max(size or 0, 0)
        shard_sizes[shard] += max(size or 0, 0)
        slots_by_shard[shard].append(slot)
    sorted_groups = sorted(group_sizes)
    assert len({sort_key for sort_key, _ in sorted_groups}) == len(sorted_groups)
    assert [shard for _, shard in sorted_groups] == sorted(
        shard for _, shard in sorted_groups
    )
    assert set(slots_by_shard) <= set(range(n_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert max(shard_sizes.values()) == min_largest_shard_size(
        [group_sizes[group] for group in sorted_groups], n_shards
    )
    return sorted(shard_sizes.values())


def run_assign_shards(spark, rows, n_shards, **options):
    return assign_shards(
        corpus.create_documents_df(spark, rows, SIZED_DOCUMENT_SCHEMA),
        n_shards,
        col("bytes"),
        col("text"),
        **options,
    )


@pytest.mark.parametrize(
    ("n_shards", "max_listed_groups"), [(1, 2048), (8, 2048), (8, 1), (37, 2048)]
)
def test_minimises_largest_shard_size(spark, n_shards, max_listed_groups):
    rng = random.Random(n_shards)
    rows = [
        (i, str(rng.randrange(2500)), int(rng.paretovariate(1.5) * 100))
        for i in range(3000)
    ]
    actual = run_assign_shards(
        spark, rows, n_shards, max_listed_groups=max_listed_groups
    ).collect()
    assert sorted(row[:3] for row in actual) == rows
    validate_and_get_shard_sizes([row[1:] for row in actual], n_shards)


def test_isolates_hot_key_and_balances_remaining_shards(spark):
    rows = [(i, "hot" if i % 3 == 0 else str(i), 10) for i in range(1500)]
    shard_sizes = validate_and_get_shard_sizes(
        [row[1:] for row in run_assign_shards(spark, rows, 8).collect()], 8
    )
    assert (
        len(shard_sizes) == 8
        and shard_sizes[-1] == 5000
        and shard_sizes[-2] <= 10_000 / 6
    )


def test_edge_case_assignments_are_independent_of_input_partitioning(spark):
    rows = [(*row, len(row[1] or "")) for row in corpus.make_edge_case_rows()] + [
        (1, "a", None),
        (2, "b", -5),
    ]
    actual = run_assign_shards(spark, rows, 3).collect()
    assert Counter(row[:3] for row in actual) == Counter(rows)
    validate_and_get_shard_sizes([row[1:] for row in actual], 3)
    assert Counter(actual) == Counter(run_assign_shards(spark, rows[::-1], 3).collect())


def test_handles_empty_input_and_conflicting_columns(spark):
    assert run_assign_shards(spark, [], 8).collect() == []
    docs_df = corpus.add_conflicting_columns(
        corpus.create_documents_df(spark, [(1, "a")])
    )
    corpus.assert_conflicting_columns_preserved(
        assign_shards(docs_df, 8, lit(1), col("text")), "shard", "slot"
    )


def test_write_shards_round_trips_rows(spark, tmp_path):
    assigned_df = run_assign_shards(spark, [(i, str(i), 1) for i in range(40)], 4)
    write_shards(assigned_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards")).select(
        assigned_df.columns
    )
    assert sorted(written_df.collect()) == sorted(assigned_df.collect())


def test_assignments_are_balanced_on_sample_data(spark, medium_dir):
    texts = dict(corpus.read_rows(medium_dir, "documents", "doc_id", "text"))
    actual = queries.shard_assignments(spark, medium_dir).collect()
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes")
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:4] for row in actual) == sorted(expected)
    shard_sizes = validate_and_get_shard_sizes(
        [
            (group_sort_key(texts[row.doc_id]), row.size, row.shard, row.slot)
            for row in actual
        ],
        8,
    )
    assert len(shard_sizes) == 8 and shard_sizes[0] > 0.85 * shard_sizes[-1]
