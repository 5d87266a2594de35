"""Tests that exact quantiles match NumPy and approximate quantiles stay within their rank error bound."""

from math import inf, nan

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creditloom.loans import NUMERIC_PREDICTORS
from creditloom.operators.quantiles import QUARTILES, exact_quantiles
from creditloom.plans.cleaning import approx_impute_median
from creditloom.plans.exploration import approx_quartiles
from creditloom.plans.exploration_sql import CELLS_CTE
from creditloom.sources.tables import create_local_table
from tests.support import run_sql, to_pandas

PROBABILITIES = (0.0, 0.01, *QUARTILES, 1.0)


def compute_quantiles(spark, values, probabilities=PROBABILITIES):
    df = create_local_table(spark, [(value,) for value in values], "x double")
    return exact_quantiles(df, ["x"], probabilities).get(("x",))


def test_quartiles_interpolate_and_ignore_null_and_non_finite_values(spark):
    assert compute_quantiles(
        spark, [10.0, None, 1.0, nan, 3.0, inf, 2.0, -inf], QUARTILES
    ) == [1.75, 2.5, 4.75]


def test_column_without_finite_values_has_no_quantiles(spark):
    assert compute_quantiles(spark, [None, nan]) is None
    assert compute_quantiles(spark, []) is None


@pytest.mark.parametrize(
    "values",
    [
        np.append(1000 + np.arange(5000) * 1e-12, [1000.001, 1003]),
        np.append(
            np.full(3000, 360.0), np.random.default_rng(1).normal(360, 0.5, 6000)
        ),
        np.arange(-700, 900) * 5e-324,
        np.array([-1e308, -0.0, 0.0, 1e-300, 1e308]),
    ],
    ids=["crowded", "heaped", "subnormal", "extreme"],
)
def test_quantiles_are_exact_for_pathological_distributions(spark, values):
    ranks = [0, len(values) // 4, len(values) // 2, len(values) - 1]
    actual = compute_quantiles(
        spark, values.tolist(), [rank / (len(values) - 1) for rank in ranks]
    )
    assert actual == pytest.approx(np.sort(values)[ranks].tolist(), rel=3e-16, abs=0)


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(st.lists(st.floats(-1e9, 1e9), min_size=1, max_size=60))
def test_exact_quantiles_match_numpy(spark, values):
    assert compute_quantiles(spark, values) == pytest.approx(
        np.quantile(values, PROBABILITIES).tolist(), abs=1e-6
    )


def is_within_rank_error(values, estimate, probability):
    tolerance = 0.001 * len(values) + 1
    return (
        (values < estimate).sum() - tolerance
        <= probability * len(values)
        <= (values <= estimate).sum() + tolerance
    )


def test_approx_quartiles_are_within_rank_error(spark, medium_dir):
    values_pdf = run_sql(
        f"{CELLS_CTE} FROM numbers WHERE v IS NOT NULL", medium_dir
    ).to_pandas()
    values_by_column = dict(list(values_pdf.groupby(["dataset", "column_name"])["v"]))
    estimates = approx_quartiles(spark, medium_dir).collect()
    assert len(estimates) == 48
    for row in estimates:
        values = values_by_column[row.dataset, row.column_name]
        assert row.n_values == len(values)
        assert is_within_rank_error(values, row.estimate, row.quartile / 4)


def test_approx_median_imputes_only_missing_values(spark, data_dir):
    raw_pdf = (
        run_sql(f"{CELLS_CTE} FROM inputs", data_dir)
        .to_pandas()
        .set_index(["dataset", "loan_id"])
        .sort_index()
    )
    imputed_pdf = (
        to_pandas(approx_impute_median(spark, data_dir))
        .set_index(["dataset", "loan_id"])
        .sort_index()
    )
    assert (
        imputed_pdf["n_filled"].tolist()
        == raw_pdf[list(NUMERIC_PREDICTORS)].isna().sum(axis=1).tolist()
    )
    for dataset in ("train", "test"):
        for column in NUMERIC_PREDICTORS:
            before, after = (
                raw_pdf.loc[dataset, column],
                imputed_pdf.loc[dataset, column],
            )
            assert after[before.notna()].equals(before.dropna())
            fill_values = after[before.isna()].unique()
            assert len(fill_values) <= 1
            assert all(
                is_within_rank_error(before.dropna(), fill_value, 0.5)
                for fill_value in fill_values
            )
