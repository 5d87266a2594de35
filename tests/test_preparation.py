"""Tests for cleaning, feature engineering and profiling: hand-checked rows, empty tables, job outputs and failures."""

from math import inf, log, nan

import pytest

from creditloom.loans import CLEAN_FEATURES, FEATURES, MULTI_LEVEL_COLUMNS
from creditloom.operators import columns, encoding
from creditloom.operators.validation import ValidationError
from creditloom.plans import cleaning, exploration, features
from creditloom.sources.storage import MissingInputError
from creditloom.sources.tables import (
    create_local_table,
    read_decided_applications,
    read_table,
)
from tests.awkward_data import make_application, make_applications, write_tables
from tests.support import assert_same_rows, read_report


def write_train_and_test_tables(base_dir, **values):
    return write_tables(
        base_dir,
        loan_train=make_applications(**values),
        loan_test=[make_application("T")],
    )


def collect_train_values(df, column):
    return [
        row[column] for row in df.filter("loan_id != 'T'").orderBy("loan_id").collect()
    ]


def test_mode_imputation_breaks_ties_by_lowest_value(spark, tmp_path):
    data_dir = write_train_and_test_tables(
        tmp_path, gender=["b", "a", "b", "a", None], married=[None] * 5
    )
    imputed_df = cleaning.impute_mode(spark, data_dir)
    assert collect_train_values(imputed_df, "gender") == list("babaa")
    assert collect_train_values(imputed_df, "married") == [None] * 5
    assert collect_train_values(imputed_df, "n_filled") == [0, 0, 0, 0, 1]


def test_median_imputation_interpolates_integer_column(spark, tmp_path):
    imputed_df = cleaning.impute_median(
        spark,
        write_train_and_test_tables(tmp_path, applicant_income=[1, 2, 3, 10, None]),
    )
    assert collect_train_values(imputed_df, "applicant_income") == [1, 2, 3, 10, 2.5]


def test_imputed_values_count_towards_fallback_encoding(spark, tmp_path):
    data_dir = write_train_and_test_tables(
        tmp_path, education=["Graduate", "Not Graduate", None, "other"]
    )
    assert collect_train_values(
        cleaning.clean_applications(spark, data_dir), "education"
    ) == [1, 0, 1, 1]
    assert collect_train_values(
        cleaning.encode_binary(spark, data_dir), "education"
    ) == [1, 0, 0, 0]


def test_cleaning_fails_before_writing_if_column_has_no_valid_values(spark, tmp_path):
    data_dir = write_train_and_test_tables(
        tmp_path, gender=["?", "?"], loan_amount=[nan, inf], property_area=[None, None]
    )
    with pytest.raises(
        ValidationError, match="train table .* gender=2,loan_amount=2,property_area=2"
    ):
        cleaning.clean_applications(spark, data_dir, f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_strict_validation_errors_include_table_name_and_counts(spark, tmp_path):
    data_dir = write_train_and_test_tables(
        tmp_path,
        loan_amount_term=[0.0, 360.0],
        credit_history=[1.0, nan],
        loan_status=["Y", "y"],
    )
    with pytest.raises(
        ValidationError, match="train table .* credit_history=1,loan_status=1"
    ):
        cleaning.check_no_missing(spark, data_dir, strict=True)
    with pytest.raises(
        ValidationError, match="train table has 1 missing and 2 infinite"
    ):
        features.check_finite(spark, data_dir, strict=True)


def test_log_shift_applies_when_minimum_is_below_one(spark, tmp_path):
    data_dir = write_train_and_test_tables(
        tmp_path, applicant_income=[5], coapplicant_income=[0.0], loan_amount=[90.0]
    )
    shifts = {
        row.column_name: row.shift
        for row in features.log_shifts(spark, data_dir).collect()
    }
    assert list(shifts.values()) == [0, 1, 0, 0, 0.75, 246]
    assert features.load_labelled_features(
        spark, data_dir
    ).first().coapplicant_income == pytest.approx(log(2))


def test_jobs_write_outputs_and_row_counts_reconcile(spark, awkward_dir, tmp_path):
    features.build_features(spark, awkward_dir, str(tmp_path))
    table_names = ("train", "test", "rejected")
    clean_tables, feature_tables = (
        {name: read_report(tmp_path / job / name) for name in table_names}
        for job in ("clean", "features")
    )
    assert list(clean_tables["test"]) == ["loan_id", *CLEAN_FEATURES]
    assert list(feature_tables["train"]) == ["loan_id", "label", *FEATURES]
    assert (
        len(clean_tables["train"]) + len(clean_tables["rejected"])
        == read_decided_applications(spark, awkward_dir).count()
    )
    assert sum(map(len, feature_tables.values())) == len(clean_tables["train"]) + len(
        clean_tables["test"]
    )
    assert set(feature_tables["rejected"]["loan_amount_term"]) == {0}
    assert len(read_report(tmp_path / "features/derived_summary")) == 6
    assert len(read_report(tmp_path / "features/feature_importance")) == 19
    _, recipe = features.prepare_features(spark, awkward_dir)
    assert features.FeatureRecipe.load(spark, f"{tmp_path}/features") == recipe


def test_transforming_new_applications_requires_saved_recipe_and_writes_rejected_rows(
    spark, awkward_dir, tmp_path
):
    feed_df = read_table(spark, awkward_dir, "loan_feed")
    with pytest.raises(MissingInputError, match="'features' stage"):
        features.transform_events(feed_df, str(tmp_path), str(tmp_path))
    accepted_df = features.transform_new_applications(spark, awkward_dir, str(tmp_path))
    rejected_pdf = read_report(tmp_path / "rejected")
    assert (
        accepted_df.count() + len(rejected_pdf)
        == feed_df.select("event_id").distinct().count()
    )
    assert set(rejected_pdf["reason"]) >= {"missing_id", "not_finite"}

    valid_df = feed_df.filter("loan_id = 'T1' AND loan_amount_term = 360")
    negative_income_df = valid_df.withColumn(
        "applicant_income", valid_df.event_id - 9000
    )
    assert features.transform_events(
        negative_income_df, str(tmp_path), str(tmp_path)
    ).isEmpty()
    assert set(read_report(tmp_path / "rejected")["reason"]) == {"outside_log_range"}


@pytest.mark.parametrize("n_more_areas", [0, 10_001])
def test_aligned_table_has_exactly_the_training_indicators(
    spark, tmp_path, n_more_areas
):
    areas = ["Rural", "Urban", "urban", *(f"zone {i:05}" for i in range(n_more_areas))]
    data_dir = write_tables(
        tmp_path,
        loan_train=make_applications(
            property_area=areas[::-1], dependents=[None] + ["3+"] * (len(areas) - 1)
        ),
        loan_test=make_applications(
            property_area=["Urban", "Coastal"], dependents=["3+", None]
        ),
    )
    report_df = cleaning.align_columns(spark, data_dir, f"{tmp_path}/out").filter(
        "outcome != 'dropped'"
    )
    expected_indicators = list(
        enumerate(
            [*(f"property_area_{area}" for area in areas), "dependents_3+"], start=1
        )
    )
    for df in (report_df, spark.read.parquet(f"{tmp_path}/out/indicators")):
        assert (
            sorted(map(tuple, df.select("indicator_no", "indicator").collect()))
            == expected_indicators
        )
    aligned_df = spark.read.parquet(f"{tmp_path}/out/test")
    zeros = [0] * n_more_areas
    assert sorted(map(tuple, aligned_df.collect())) == [
        ("A0", [0, 1, 0, *zeros, 1]),
        ("A1", [0, 0, 0, *zeros, 0]),
    ]


def test_one_hot_encoding_matches_with_and_without_broadcast(spark, awkward_dir):
    df = read_decided_applications(spark, awkward_dir)
    args = (
        df,
        MULTI_LEVEL_COLUMNS,
        encoding.fit_category_levels(df, MULTI_LEVEL_COLUMNS),
        ["loan_id"],
    )
    assert_same_rows(
        encoding.one_hot_encode_long(*args, max_broadcast_bytes=0),
        encoding.one_hot_encode_long(*args),
    )


def test_selects_columns_by_type_and_aligns_features(spark):
    df = create_local_table(
        spark,
        [("k", "x", 1.5, True)],
        "id string, word string, `a.b` double, flag boolean",
    )
    columns_by_kind = {
        kind: columns.get_columns_of_kind(df, kind, excluding=["id"])
        for kind in columns.TYPES_BY_KIND
    }
    assert columns_by_kind == {
        "text": ["word"],
        "numeric": ["a.b"],
        "boolean": ["flag"],
    }
    aligned_df = columns.align_features(df, ["flag", "absent", "a.b"], keep=["id"])
    assert aligned_df.dtypes == [
        ("id", "string"),
        ("flag", "int"),
        ("absent", "int"),
        ("a.b", "double"),
    ]
    assert tuple(aligned_df.first()) == ("k", 1, 0, 1.5)


def test_profiles_match_hand_computed_values(spark, tmp_path):
    data_dir = write_train_and_test_tables(
        tmp_path,
        applicant_income=[1, 2, 3, 4, 100],
        coapplicant_income=[0.0] * 5,
        loan_amount=[1, 2, 3, 10, nan],
        loan_amount_term=[None, None, None, 6.0, 12.0],
    )
    skewness = [
        row[2:] for row in exploration.skewness_profile(spark, data_dir).collect()
    ]
    assert skewness[1:] == [
        (0, False),
        (pytest.approx(1.7636, abs=1e-4), True),
        (None, False),
    ]
    box_stats = (
        exploration.box_stats(spark, data_dir)
        .filter("column_name = 'total_income'")
        .first()
    )
    assert box_stats[2:] == (5, 2, 3, 4, 1, 4, 1)
    bins_df = exploration.numeric_histograms(spark, data_dir).filter(
        "column_name = 'coapplicant_income' AND n_values > 0"
    )
    assert bins_df.first()[1:] == (20, 0, pytest.approx(0.025), 5)
    correlations_df = exploration.correlation_matrix(spark, data_dir).filter(
        "column_a = 'coapplicant_income'"
    )
    assert {row.correlation for row in correlations_df.collect()} == {None}


def test_exploration_writes_every_report(spark, small_dir, tmp_path):
    exploration.explore_applications(spark, small_dir, str(tmp_path))
    reports = {
        report_dir.name: read_report(report_dir) for report_dir in tmp_path.iterdir()
    }
    assert len(reports.pop("preview")) == 5
    assert len(reports) == 15
    for name, written_pdf in reports.items():
        expected_df = getattr(exploration, name)(spark, small_dir)
        assert (list(written_pdf), len(written_pdf)) == (
            expected_df.columns,
            expected_df.count(),
        )
