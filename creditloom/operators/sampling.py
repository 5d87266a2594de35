"""Reproducible splits, folds and class weights for rows with a unique key and a 0/1 ``label``."""

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame

from creditloom.functions.draws import SEED
from creditloom.functions.sql import double_literal, with_sql_columns
from creditloom.operators.ranking import (
    with_part_number,
    with_random_order,
    with_range_bucket,
)

VALIDATION_FRACTION = Fraction(1, 5)
N_FOLDS = 5


def count_classes(rows: DataFrame) -> tuple[int, int]:
    """Count the rows with label 0 and with label 1."""
    return tuple(rows.selectExpr("count_if(label = 0)", "count_if(label = 1)").first())


def stratified_train_sizes(
    class_sizes: Mapping[int, int], validation_share: Fraction = VALIDATION_FRACTION
) -> dict[int, int]:
    """Return training rows per class. The validation size is rounded up, and the rest is allocated by largest remainder."""
    n_rows = sum(class_sizes.values())
    n_train = n_rows - math.ceil(n_rows * validation_share)
    quotas = {
        label: Fraction(n_train * size, max(n_rows, 1))
        for label, size in class_sizes.items()
    }
    train_sizes = {label: math.floor(quota) for label, quota in quotas.items()}
    labels_by_remainder = sorted(
        quotas, key=lambda label: (train_sizes[label] - quotas[label], label)
    )
    for label in labels_by_remainder[: n_train - sum(train_sizes.values())]:
        train_sizes[label] += 1
    return train_sizes


def stratified_fold_sizes(
    class_sizes: Mapping[int, int], n_folds: int = N_FOLDS
) -> dict[int, list[int]]:
    """Return rows per class and fold under round-robin assignment, one class after the other."""
    fold_sizes, n_assigned = {}, 0
    for label, size in sorted(class_sizes.items()):
        base_size, remainder = divmod(size, n_folds)
        fold_sizes[label] = [
            base_size + ((fold - n_assigned) % n_folds < remainder)
            for fold in range(n_folds)
        ]
        n_assigned += size
    return fold_sizes


def with_split(
    rows: DataFrame,
    key: str,
    validation_share: Fraction = VALIDATION_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add a pseudo-random, stratified ``split`` ('train' or 'validation') with exact sizes."""

    def compute_split_sizes(class_sizes: dict[int, int]) -> dict[int, list[int]]:
        train_sizes = stratified_train_sizes(class_sizes, validation_share)
        return {
            label: [train_sizes[label], size - train_sizes[label]]
            for label, size in class_sizes.items()
        }

    shuffled_df = with_random_order(rows, key, "split", seed)
    split_df = with_part_number(
        shuffled_df, "label", ["sort_key", key], compute_split_sizes, "split"
    )
    return with_sql_columns(
        split_df.drop("sort_key"), {"split": "if(split = 0, 'train', 'validation')"}
    )


def with_shuffled_folds(
    rows: DataFrame, key: str, n_folds: int = N_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a pseudo-random, stratified ``fold``; sizes differ by at most one, per class and overall."""
    shuffled_df = with_random_order(rows, key, "fold", seed)
    folds_df = with_part_number(
        shuffled_df,
        "label",
        ["sort_key", key],
        lambda class_sizes: stratified_fold_sizes(class_sizes, n_folds),
        "fold",
    )
    return folds_df.drop("sort_key")


def with_ordered_folds(rows: DataFrame, key: str, n_folds: int = N_FOLDS) -> DataFrame:
    """Add a stratified ``fold`` such that each fold holds a contiguous range of each class in key order."""
    bucketed_df = with_range_bucket(rows, key)
    return with_part_number(
        bucketed_df,
        "label",
        [key],
        lambda class_sizes: stratified_fold_sizes(class_sizes, n_folds),
        "fold",
    )


def training_folds_expr(n_folds: int = N_FOLDS) -> str:
    """Build an ``explode`` expression over the folds whose models train on a row: all but its own ``fold``."""
    return f"explode(array_remove(sequence(0, {n_folds - 1}), fold))"


def balanced_weights(n_negative: int, n_positive: int) -> tuple[float, float]:
    """Return weights for labels 0 and 1 that give each class the same total and sum to the row count over all rows."""
    class_sizes = (n_negative, n_positive)
    n_classes = sum(size > 0 for size in class_sizes)
    return tuple(
        sum(class_sizes) / (n_classes * size) if size else 1.0 for size in class_sizes
    )


def boosting_weights(n_negative: int, n_positive: int) -> tuple[float, float]:
    """Return weight 1 for label 0 and, for label 1, the negative-to-positive ratio rounded half up to 4 decimals."""
    if not n_positive:
        return 1.0, 1.0
    return (
        1.0,
        math.floor(Fraction(10_000 * n_negative, n_positive) + Fraction(1, 2)) / 10_000,
    )


def with_class_weights(rows: DataFrame) -> DataFrame:
    """Add ``balanced_weight`` and ``boosting_weight``, both computed from the class counts of ``rows``."""
    class_sizes = count_classes(rows)
    weights = {
        "balanced_weight": balanced_weights(*class_sizes),
        "boosting_weight": boosting_weights(*class_sizes),
    }
    return with_sql_columns(
        rows,
        {
            name: f"if(label = 1, {double_literal(positive_weight)}, {double_literal(negative_weight)})"
            for name, (negative_weight, positive_weight) in weights.items()
        },
    )
