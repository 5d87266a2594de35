"""Test source mixing: targets match exact iterative redistribution, and rounding is unbiased with bounded error."""

import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from creditloom.llm import queries
from creditloom.llm.mixing import (
    RoundingUnit,
    mix_sources,
    pivotal_step,
    repeat_rows,
    round_robin_weights,
)
from tests.llm import corpus

SIZED_DOCUMENT_SCHEMA = "doc_id long, source string, words long"


def compute_expected_targets(
    sizes: dict, budget_ratio: Fraction = Fraction(3, 2)
) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped_weights, capped_targets = {
        source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        remaining_budget = budget_ratio * sum(sizes.values()) - sum(
            capped_targets.values()
        )
        targets = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source, target in targets.items()
            if target > 2 * sizes[source]
        }
        if not newly_capped:
            return targets | capped_targets
        capped_targets |= newly_capped
        uncapped_weights = {
            source: weight
            for source, weight in uncapped_weights.items()
            if source not in newly_capped
        }


def assert_valid_mix(
    rows: list[tuple], budget_ratio: Fraction = Fraction(3, 2)
) -> None:
    """Validate targets, copy counts and rounding error for (id, source, size, source_size, target, copies) rows."""
    sizes = Counter()
    sampled_sizes = Counter()
    unit_sizes = defaultdict(Counter)
    for doc_id, source, size, _, _, copies in rows:
        size = max(size or 0, 0)
        sizes[source] += size
        sampled_sizes[source] += size * copies
        unit_sizes[source][doc_id, size] += size
    targets = compute_expected_targets(sizes, budget_ratio)
    for _, source, _, source_size, target, copies in rows:
        assert (source_size, target) == (
            sizes[source],
            pytest.approx(float(targets[source])),
        )
        assert (
            copies in (0, 1, 2)
            and abs(copies - targets[source] / max(source_size, 1)) < 1
        )
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max(unit_sizes[source].values())
        for source in sizes
    )


def run_mix_sources(spark, rows, budget_ratio=1.5, **options):
    docs_df = corpus.create_documents_df(spark, rows, SIZED_DOCUMENT_SCHEMA)
    return mix_sources(
        docs_df, col("words"), round_robin_weights([3, 1, 2]), budget_ratio, **options
    )


@pytest.mark.parametrize(
    "pair",
    [
        ((10, 0.3), (10, 0.4)),
        ((5, 0.9), (70, 0.6)),
        ((900, 0.2), (3, 0.5)),
        ((4, 0.5), (4, 0.5)),
    ],
)
def test_pivotal_step_rounds_one_unit_and_preserves_mass_and_expected_values(pair):
    first, second = (
        RoundingUnit(b"", 0, 0, mass, 1, 0, fraction) for mass, fraction in pair
    )
    draws = (np.arange(10_000) + 0.5) / 10_000
    outcomes = [
        sorted(pivotal_step(first, second._replace(node=1), draw)) for draw in draws
    ]
    fractions = np.array([[unit.fraction for unit in outcome] for outcome in outcomes])
    assert np.isin(fractions, (0, 1)).any(axis=1).all()
    assert fractions @ [first.mass, second.mass] == pytest.approx(
        sum(mass * fraction for mass, fraction in pair)
    )
    assert fractions.mean(axis=0) == pytest.approx(
        [first.fraction, second.fraction], abs=1e-3
    )


def test_multi_level_rounding_meets_targets_and_is_unbiased_and_deterministic(spark):
    rng = random.Random(1)
    sources = rng.choices(
        ["hot", "B", "a", "é", "😀", "￿", None], [50, 1, 10, 12, 14, 9, 20], k=4000
    )
    rows = [(i, source, rng.choice([3, 40])) for i, source in enumerate(sources)]
    actual = run_mix_sources(spark, rows, fan_in=8).collect()
    assert_valid_mix(actual)
    for size in (3, 40):
        hot_rows = [row for row in actual if row.source == "hot" and row.words == size]
        assert np.mean([row.copies for row in hot_rows]) == pytest.approx(
            hot_rows[0].target / hot_rows[0].source_size, abs=0.06
        )
    assert Counter(actual) == Counter(
        run_mix_sources(spark, rows[::-1], fan_in=8).collect()
    )


@pytest.mark.parametrize("share", [Fraction(3, 2), Fraction(5)])
def test_handles_edge_case_rows(spark, share):
    rows = [
        (1, "a", 10),
        (1, "a", 10),
        (1, "a", 7),
        (None, "a", 4),
        (None, None, None),
        (2, "", 10**9),
        (3, "b", 0),
    ]
    rows += [(4, "c", -2), (5, "c", 6), (6, None, 5), *[(7, "d", 1)] * 200]
    result_df = run_mix_sources(spark, rows, float(share))
    actual = result_df.collect()
    assert Counter(row[:3] for row in actual) == Counter(rows)
    assert_valid_mix(actual, share)
    repeated_rows = repeat_rows(result_df).collect()
    assert Counter(map(tuple, repeated_rows)) == Counter(
        (*row, i) for row in actual for i in range(row.copies)
    )


def test_handles_empty_input_and_conflicting_columns(spark):
    assert run_mix_sources(spark, []).collect() == []
    docs_df = corpus.add_conflicting_columns(
        corpus.create_documents_df(spark, [(1, "a")], "doc_id long, source string")
    )
    result_df = mix_sources(docs_df, lit(1), lit(1))
    corpus.assert_conflicting_columns_preserved(
        result_df, "source_size", "target", "copies"
    )


def test_mix_is_valid_on_sample_data(spark, medium_dir):
    docs_by_id = {
        doc_id: fields
        for doc_id, *fields in corpus.read_rows(
            medium_dir, "documents", "doc_id", "source", "text"
        )
    }
    actual = queries.source_mix(spark, medium_dir).collect()
    expected_sizes = [
        (doc_id, len(text.encode().split())) for doc_id, (_, text) in docs_by_id.items()
    ]
    assert sorted(row[:2] for row in actual) == sorted(expected_sizes)
    assert all(row.taken == row.size * row.copies for row in actual)
    assert_valid_mix(
        [
            (row.doc_id, docs_by_id[row.doc_id][0], *row[1:4], row.copies)
            for row in actual
        ]
    )
