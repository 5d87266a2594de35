"""Tests that splits and folds have exact sizes and depend only on keys, labels and the seed."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creditloom.operators import sampling
from creditloom.sources.tables import create_local_table
from tests.support import assert_same_rows, to_pandas


def create_labelled_df(spark, n_negative, n_positive):
    labels = [0] * n_negative + [1] * n_positive
    return create_local_table(
        spark,
        [(f"id{i:05}", label) for i, label in enumerate(labels)],
        "id string, label int",
    )


@pytest.mark.parametrize(
    "sizes, validation",
    [
        ((192, 422), (38, 85)),
        ((31, 70), (6, 15)),
        ((2, 2), (0, 1)),
        ((0, 7), (0, 2)),
        ((1, 0), (1, 0)),
        ((0, 0), (0, 0)),
    ],
)
def test_split_sizes_are_exact(spark, sizes, validation):
    split_df = sampling.with_split(create_labelled_df(spark, *sizes), "id")
    assert sampling.count_classes(split_df) == sizes
    assert sampling.count_classes(split_df.where("split = 'validation'")) == validation


@settings(derandomize=True, database=None)
@given(st.integers(0, 60), st.integers(0, 60))
def test_fold_sizes_match_round_robin_assignment(n_negative, n_positive):
    fold_ids = np.arange(n_negative + n_positive) % 5
    expected = [
        np.bincount(class_fold_ids, minlength=5).tolist()
        for class_fold_ids in np.split(fold_ids, [n_negative])
    ]
    assert sampling.stratified_fold_sizes({0: n_negative, 1: n_positive}) == dict(
        enumerate(expected)
    )


def test_ordered_folds_are_contiguous_within_each_class(spark):
    folds_df = sampling.with_ordered_folds(
        create_labelled_df(spark, 7, 4).repartition(3), "id"
    ).orderBy("id")
    assert [row.fold for row in folds_df.collect()] == [0, 0, 1, 1, 2, 3, 4, 0, 2, 3, 4]


@pytest.mark.parametrize(
    "assign",
    [sampling.with_split, sampling.with_shuffled_folds, sampling.with_ordered_folds],
)
def test_assignment_is_independent_of_row_order_and_partitioning(spark, assign):
    df = create_labelled_df(spark, 300, 700)
    assert_same_rows(
        assign(df.orderBy(df.id.desc()).repartition(7), "id"), assign(df, "id")
    )


def test_class_weights():
    assert sampling.balanced_weights(100, 300) == (2, 2 / 3)
    assert sampling.balanced_weights(0, 5)[1] == 1
    assert sampling.boosting_weights(100, 300) == (1, 0.3333)
    assert sampling.boosting_weights(1, 32) == (1, 0.0313)
