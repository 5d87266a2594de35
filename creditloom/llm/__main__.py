"""Command-line interface for the corpus jobs: ``python -m creditloom.llm JOB --data FOLDER --output FOLDER``."""

import argparse
from collections.abc import Sequence

from creditloom.llm import queries
from creditloom.session import start_session
from creditloom.sources.storage import exists

JOBS = {
    "score-quality": queries.quality_scores,
    "scan-licences": queries.licence_report,
    "search-embeddings": queries.nearest_embeddings,
    "find-repeats": queries.repeat_removal_report,
    "find-contamination": queries.contamination_report,
    "scan-secrets": queries.secret_report,
    "group-near-duplicates": queries.near_duplicate_groups,
    "assign-shards": queries.shard_assignments,
    "archive-pages": queries.archived_pages,
    "mix-sources": queries.source_mix,
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="python -m creditloom.llm",
        description="Prepare a text corpus for training.",
    )
    parser.add_argument(
        "--master", help="Spark master; by default, spark-submit's choice"
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--data", required=True, help="folder with the corpus's Parquet tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result, as Parquet"
        )
        subparser.set_defaults(job=job)
        if job is queries.archived_pages:
            subparser.add_argument(
                "--archive",
                dest="output_dir",
                required=True,
                help="folder for the WARC files",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job, failing fast if the output directory already exists."""
    options = vars(build_parser().parse_args(argv))
    job, master, data_dir, output_path = (
        options.pop(name) for name in ("job", "master", "data", "output")
    )
    spark = start_session(master)
    if exists(spark, output_path):
        raise SystemExit(f"{output_path} already exists; choose a new output folder")
    job(spark, data_dir, **options).write.parquet(output_path)


if __name__ == "__main__":
    main()
