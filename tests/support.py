"""Test helpers for comparing Spark and DuckDB results, plus brute-force reference implementations."""

from collections.abc import Callable, Iterable, Sequence
from contextlib import contextmanager, redirect_stdout
from dataclasses import replace
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from creditloom.loans import FEATURES
from creditloom.models.boosting import BoostingSettings
from creditloom.models.families import (
    BOOSTING,
    FOREST,
    LOGISTIC,
    Family,
    build_param_grid,
)
from creditloom.models.forest import ForestSettings


def _with_grid(family: Family, grid: tuple) -> Family:
    return replace(family, baseline=grid[0], for_comparison=grid[-1], grid=grid)


# Model families with only a few trees, for job integration tests.
TINY_FAMILIES = (
    LOGISTIC,
    _with_grid(
        FOREST, build_param_grid(ForestSettings, max_depth=[4, None], n_trees=[10, 20])
    ),
    _with_grid(
        BOOSTING,
        build_param_grid(BoostingSettings, max_depth=[2, 3], n_trees=[4, 6, 8]),
    ),
)

# Production hyperparameters, with overlap enabled so that boosting needs a sixth of the passes.
OVERLAPPING_FAMILIES = (LOGISTIC, FOREST, BOOSTING.using(overlap=True))


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def _sort_key(value):
    if isinstance(value, list | tuple):
        return tuple(map(_sort_key, value))
    return f"{value + 0.0:.7g}" if isinstance(value, float) else repr(value)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    sort_column_indices = sorted(
        range(len(columns)), key=lambda index: pa.types.is_floating(columns[index].type)
    )
    rows = zip(*(column.to_pylist() for column in columns))
    return sorted(
        rows, key=lambda row: _sort_key([row[index] for index in sort_column_indices])
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that two tables have the same columns and rows, ignoring row order and floating-point error."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        for name, value, expected_value in zip(
            actual.column_names, actual_row, expected_row
        ):
            if value != expected_value and isinstance(expected_value, float | list):
                expected_value = pytest.approx(
                    expected_value, rel=1e-9, abs=1e-9, nan_ok=True
                )
            assert (
                value == expected_value
            ), f"{name} differs: {actual_row} != {expected_row}"


def to_pandas(df) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas via Arrow."""
    return df.toArrow().to_pandas()


def read_report(directory) -> pd.DataFrame:
    """Read a CSV output directory with pandas, independently of Spark's CSV reader."""
    parts = [pd.read_csv(path) for path in sorted(Path(directory).glob("*.csv"))]
    return pd.concat([part for part in parts if len(part)] or parts, ignore_index=True)


def write_landing_file(
    path: Path, lines: Iterable[str], line_ending: str = "\n"
) -> None:
    """Write lines to a file in a landing directory."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_ending for line in lines).encode())


def get_physical_plan(df) -> str:
    """Return the formatted physical plan of a DataFrame."""
    with redirect_stdout(StringIO()) as plan:
        df.explain("formatted")
    return plan.getvalue()


@contextmanager
def session_setting(spark, name: str, value: str):
    """Temporarily override a Spark config value, restoring it on exit."""
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def fit_reference_logistic(
    train_pdf: pd.DataFrame, c: float = 1.0, features: Sequence[str] = FEATURES
) -> Callable[[pd.DataFrame], pd.Series]:
    """Fit a standardised, class-balanced, L2-regularised logistic regression in memory and return its scoring function."""
    values = train_pdf[list(features)].astype(float)
    label = train_pdf["label"].to_numpy(int)
    weight = (len(label) / (2 * np.bincount(label)))[label]

    def build_design_matrix(pdf: pd.DataFrame) -> pd.DataFrame:
        return (
            (pdf[list(features)] - values.mean()) / values.std(ddof=0).replace(0, 1)
        ).assign(intercept=1.0)

    inputs = build_design_matrix(train_pdf).to_numpy()
    penalty = np.diag([1 / c] * len(features) + [0])
    coefficients = np.zeros(len(penalty))
    for _ in range(80):
        probability = 1 / (1 + np.exp(-inputs @ coefficients))
        gradient = inputs.T @ (weight * (probability - label)) + penalty @ coefficients
        hessian = (
            inputs.T * weight * probability * (1 - probability)
        ) @ inputs + penalty
        coefficients -= 0.5 * np.linalg.solve(hessian, gradient)
    return lambda pdf: 1 / (1 + np.exp(-build_design_matrix(pdf) @ coefficients))


def pairwise_auc(labels, scores) -> float:
    """Compute ROC-AUC by comparing every positive with every negative."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2


def pairwise_distances(points: np.ndarray) -> np.ndarray:
    """Return the pairwise Euclidean distance matrix, with infinity on the diagonal."""
    distances = np.sqrt(sum((axis[:, None] - axis) ** 2 for axis in points.T))
    np.fill_diagonal(distances, np.inf)
    return distances
