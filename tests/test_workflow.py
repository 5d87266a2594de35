"""End-to-end tests for the pipeline stages and CLI, from CSV files to predictions."""

import shutil

import pytest

from creditloom import cli
from creditloom.plans import cleaning
from creditloom.streaming.upsert import ApplicationTable
from tests.awkward_data import HEADER, VALID_LINE
from tests.support import TINY_FAMILIES, write_landing_file, read_report, run_sql


def write_archive_to_landing(data_dir, landing_dir):
    files_sql = "SELECT dataset, file_name, list(line_text ORDER BY line_no) AS lines FROM loan_csv_lines GROUP BY ALL"
    for file in run_sql(files_sql, data_dir).to_pylist():
        write_landing_file(
            landing_dir / file["dataset"] / file["file_name"], file["lines"]
        )


@pytest.fixture
def landing(small_dir, tmp_path):
    write_archive_to_landing(small_dir, tmp_path / "landing")
    write_landing_file(
        tmp_path / "landing/train/copies.csv", [HEADER, *[VALID_LINE] * 20]
    )
    write_landing_file(
        tmp_path / "landing/test/copies.csv", [HEADER, *[VALID_LINE[:-2]] * 3]
    )
    return f"{tmp_path}/landing"


def test_report_runs_command_writes_every_report(spark, small_dir, tmp_path):
    cli.main(["report-runs", "--data", small_dir, "--output", str(tmp_path)])
    assert [len(read_report(report_dir)) > 0 for report_dir in tmp_path.iterdir()] == [
        True
    ] * 12


def test_cli_commands_chain_end_to_end(
    spark, landing, small_dir, tmp_path, monkeypatch
):
    def run_command(command, **input_dirs):
        options = [
            f"--{option}={tmp_path / subdir}"
            for option, subdir in (input_dirs | {"output": command}).items()
        ]
        cli.main([command, *options])

    for name in ("loan_feed", "model_scores"):
        (tmp_path / name).mkdir()
        shutil.copy(f"{small_dir}/{name}.parquet", tmp_path / name)
    monkeypatch.setattr(cli, "FAMILIES", TINY_FAMILIES[:1])
    run_command("ingest", landing="landing")
    run_command("clean", data="ingest")
    run_command("features", clean="clean")
    run_command("train", features="features")
    run_command("predict", features="features", models="train/models")
    run_command(
        "stream-score", source="loan_feed", features="features", models="train/models"
    )
    run_command(
        "stream-upsert", source="loan_feed", start="ingest/ingested/table=loan_test"
    )
    run_command("stream-metrics", source="model_scores")

    assert len(read_report(tmp_path / "predict/predictions")) == len(
        read_report(tmp_path / "features/test")
    )
    for table in ("stream-score/predictions", "stream-metrics/threshold_metrics"):
        assert not spark.read.parquet(f"{tmp_path}/{table}").isEmpty()
    loan_ids = [
        row.loan_id
        for row in ApplicationTable(spark, f"{tmp_path}/stream-upsert").read().collect()
    ]
    assert loan_ids.count("LN1") == 1
