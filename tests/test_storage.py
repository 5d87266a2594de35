"""Tests for overwriting an existing output path."""

import pytest

from creditloom.sources.storage import REPLACED_DIR, write_table


def read_ids(spark, path) -> list[int]:
    return sorted(row.id for row in spark.read.parquet(str(path)).collect())


def test_overwritten_output_is_backed_up_and_hidden_from_readers(spark, tmp_path):
    for start_id in (0, 10, 20):
        write_table(spark.range(start_id, start_id + 2), f"{tmp_path}/batch_no=1")
    assert read_ids(spark, tmp_path) == [20, 21]
    assert sorted(
        read_ids(spark, backup_dir)
        for backup_dir in (tmp_path / REPLACED_DIR).iterdir()
    ) == [[0, 1], [10, 11]]


def test_overwrite_preserves_unrelated_files(spark, tmp_path):
    write_table(spark.range(2), f"{tmp_path}/table")
    (tmp_path / "table/notes.txt").write_text("mine")
    write_table(spark.range(3), f"{tmp_path}/table")
    assert [file.read_text() for file in tmp_path.rglob("notes.txt")] == ["mine"]


@pytest.mark.parametrize(
    "names", [[], ["part-00000.parquet"]], ids=["empty", "half_written"]
)
def test_overwriting_incomplete_output_leaves_only_new_rows(spark, tmp_path, names):
    (tmp_path / "table").mkdir()
    for name in names:
        (tmp_path / "table" / name).touch()
    write_table(spark.range(2), f"{tmp_path}/table")
    assert read_ids(spark, tmp_path / "table") == [0, 1]
    assert [file.name for file in tmp_path.glob(f"{REPLACED_DIR}/*/*")] == names
