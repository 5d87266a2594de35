"""Tests for the data that each boosting pass reads and returns."""

from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from creditloom.models import boosting
from creditloom.models.boosting import BoostedModels, BoostingSettings
from creditloom.models.training_sets import TrainingSets
from creditloom.operators.arrow_tasks import binary_column_to_numpy, sum_over_partitions
from creditloom.session import get_task_slots

FLAG_COLUMNS = [f"flag_{i}" for i in range(6)]


@pytest.fixture(scope="module")
def rows(spark):
    flag_exprs = [f"getbit(id, {i}) AS {name}" for i, name in enumerate(FLAG_COLUMNS)]
    return spark.range(0, 600, numPartitions=2).selectExpr(
        "id", "int(pmod(hash(id), 70) < id % 64) AS label", *flag_exprs
    )


def test_six_flags_pack_into_one_byte_alongside_label_and_margin(rows, monkeypatch):
    sum_spy = Mock(wraps=boosting.sum_over_partitions)
    monkeypatch.setattr(boosting, "sum_over_partitions", sum_spy)
    BoostedModels.fit(
        TrainingSets.of(rows, "id", FLAG_COLUMNS),
        [BoostingSettings(max_depth=1, n_trees=1)],
    )
    state_df = sum_spy.call_args.args[0].drop("set_no")
    assert sum(len(value) for block in state_df.collect() for value in block) == 600 * (
        1 + 1 + 8
    )


def test_training_sets_spread_across_partitions_match_separate_fits(rows, monkeypatch):
    monkeypatch.setattr("creditloom.models.training_sets.MAX_ROWS_PER_PARTITION", 300)
    monkeypatch.setattr(boosting, "MIN_PAIRS_PER_TASK", 1)
    sets = TrainingSets.of(rows, "id", FLAG_COLUMNS, "id % 5 != set_no", 5)
    settings = [BoostingSettings(0.8, 0.3, 3, 2, 0.8)]
    blocks_df = sets.binned_by_set(sets.bin_edges(32), sets.partitions)
    layout_pdf = blocks_df.selectExpr(
        "set_no", "spark_partition_id() AS task", "length(labels) AS n_rows"
    ).toPandas()
    assert layout_pdf.groupby("set_no")["n_rows"].sum().tolist() == [480] * 5
    assert layout_pdf.groupby("task")["set_no"].nunique().tolist() == [2] * 8
    assert layout_pdf.groupby("set_no")["task"].nunique().min() >= 2

    single_set = TrainingSets.of(rows.where("id % 5 != 3"), "id", FLAG_COLUMNS)
    actual = BoostedModels.fit(sets, settings).sequences[3]
    expected = BoostedModels.fit(single_set, settings).sequences[0]
    np.testing.assert_array_equal(actual.cuts, expected.cuts)
    np.testing.assert_allclose(actual.leaves, expected.leaves, atol=1e-12)


def test_later_passes_skip_margins_of_finished_models(rows, monkeypatch):
    sets = TrainingSets.of(
        rows.selectExpr("*", "id % 29 AS x", "id % 31 AS y"),
        "id",
        [*FLAG_COLUMNS, "x", "y"],
    )
    large_settings = BoostingSettings(max_depth=2, n_trees=3)
    small_settings = BoostingSettings(max_depth=1, n_trees=2)
    expected = BoostedModels.fit(sets, [large_settings]).sequences[0]

    sum_spy = Mock(wraps=boosting.sum_over_partitions)
    monkeypatch.setattr(boosting, "sum_over_partitions", sum_spy)
    monkeypatch.setattr(boosting, "PASSES_PER_CHECKPOINT", 3)
    monkeypatch.setattr("creditloom.models.boosting_tasks.ROWS_PER_PAIRED_CELL", 0.001)
    actual = BoostedModels.fit(sets, [small_settings, large_settings]).sequences[1]
    margin_bytes_per_pass = [
        sum(len(block.margins) for block in call.args[0].collect())
        for call in sum_spy.call_args_list
    ]
    assert margin_bytes_per_pass == [600 * 16] * 3 + [600 * 8] * 3
    np.testing.assert_array_equal(actual.cuts, expected.cuts)
    np.testing.assert_allclose(actual.leaves, expected.leaves, atol=1e-12)


def test_pass_limits_arrow_batch_size_and_restores_session_config(spark):
    def summarise_batch_sizes(batches):
        batch_sizes = [len(batch) for batch in batches]
        return {0: np.array([sum(batch_sizes), max(batch_sizes)])}

    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    blocks_df = spark.range(0, 20, numPartitions=1).selectExpr(
        "binary(repeat(string(id % 10), 1000000)) AS block"
    )
    original_value = spark.conf.get(config_key)
    n_blocks, max_batch_size = sum_over_partitions(blocks_df, 1, summarise_batch_sizes)[
        0
    ]
    assert (n_blocks, spark.conf.get(config_key)) == (20, original_value)
    assert max_batch_size <= 3


def test_pass_runs_one_task_per_slot_on_overpartitioned_input(spark, rows, monkeypatch):
    settings = [BoostingSettings(max_depth=2, n_trees=2)]
    slots = get_task_slots(spark)
    expected = BoostedModels.fit(
        TrainingSets.of(rows, "id", FLAG_COLUMNS), settings
    ).sequences[0]

    sum_spy = Mock(wraps=boosting.sum_over_partitions)
    monkeypatch.setattr(boosting, "sum_over_partitions", sum_spy)
    monkeypatch.setattr(boosting, "MIN_PAIRS_PER_TASK", 1)
    monkeypatch.setattr("creditloom.models.training_sets.ROWS_PER_FULL_PARTITION", 1)
    sets = TrainingSets.of(rows.repartition(3 * slots, "id"), "id", FLAG_COLUMNS)
    actual = BoostedModels.fit(sets, settings).sequences[0]
    assert (sets.partitions, sum_spy.call_args.args[0].rdd.getNumPartitions()) == (
        3 * slots,
        slots,
    )
    np.testing.assert_array_equal(actual.cuts, expected.cuts)
    np.testing.assert_allclose(actual.leaves, expected.leaves, atol=1e-12)


@pytest.mark.parametrize("kind", [pa.binary(), pa.large_binary()])
def test_binary_column_to_numpy_handles_slices_chunks_and_nulls(kind):
    batch = pa.record_batch(
        {"bytes": pa.array([b"\1\2", None, b"", b"\3", b"\4"], kind)}
    )
    parts = batch[3:4], batch[1:3], batch[:0], pa.Table.from_batches([batch[3:], batch])
    assert [
        binary_column_to_numpy(part, "bytes", np.uint8).tolist() for part in parts
    ] == [[3], [], [], [3, 4, 1, 2, 3, 4]]
