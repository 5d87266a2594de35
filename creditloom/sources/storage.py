"""Shared storage utilities for checkpoints, output directories and small JSON documents.

All I/O uses the Hadoop FileSystem API, so a path may be local, on HDFS or in an object store.
"""

import json
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from creditloom.session import switched_on

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Small row groups let a materialised table be read by many more tasks than wrote it. A single row can be
# several megabytes, so Parquet must be allowed to check the row group size after every row.
PARQUET_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}

# Spark's readers ignore directories whose names start with an underscore.
REPLACED_DIR = "_replaced"

Materialiser = Callable[[DataFrame], DataFrame]

_shared_dir_lock = threading.Lock()


class MissingInputError(FileNotFoundError):
    """Raised when a required input has not been written by an upstream stage."""

    def __init__(self, input_name: str, location: str, stage: str):
        super().__init__(
            f"{input_name} is missing from {location}; run the '{stage}' stage first"
        )


class OwnedDirectories:
    """Tracks the directories a job creates in the current run, which are the only ones it may delete."""

    def __init__(self, spark: SparkSession):
        self.spark, self._made = spark, set()

    def claim(self, path: str) -> str:
        """Mark an output path as owned by this job if it does not exist yet, and return the path."""
        if not exists(self.spark, path):
            self._made.add(path)
        return path

    def remove(self, path: str) -> None:
        """Delete a directory if this job owns it; otherwise do nothing."""
        if path in self._made:
            fs, hadoop_path = _get_fs_and_path(self.spark, path)
            fs.delete(hadoop_path, True)
            self._made.remove(path)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _shared_dir_lock:
        if sc.getCheckpointDir() is None:
            if not configured_dir and sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            sc.setCheckpointDir(
                configured_dir or tempfile.mkdtemp(prefix="creditloom-")
            )
    return configured_dir or sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, for jobs with no explicit output location."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    get_shared_dir(table.sparkSession)
    return table.checkpoint()


def materialise(table: DataFrame) -> DataFrame:
    """Like ``checkpoint``, but write compressed Parquet, which has a known size, and clean up the shuffle files."""
    return _materialise_at(table, new_temp_path(table.sparkSession, "table"))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materialiser]:
    """Yield a function like ``materialise`` that writes to a temporary directory, which is deleted on exit."""
    owned_dirs = OwnedDirectories(spark)
    scratch_dir = owned_dirs.claim(new_temp_path(spark, "scratch"))
    try:
        yield lambda table: _materialise_at(table, f"{scratch_dir}/{uuid.uuid4().hex}")
    finally:
        owned_dirs.remove(scratch_dir)


def _materialise_at(table: DataFrame, path: str) -> DataFrame:
    spark = table.sparkSession
    with switched_on(spark, SHUFFLE_CLEANUP_SETTING):
        table.write.options(**PARQUET_WRITE_OPTIONS).parquet(path)
    return spark.read.schema(table.schema).parquet(path)


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the context and unpersist it on exit."""
    try:
        yield table.persist()
    finally:
        table.unpersist()


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI (with scheme and authority), so it resolves the same way on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory, failing if the destination already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if exists(spark, new_path) or not fs.rename(
        hadoop_path, _get_fs_and_path(spark, new_path)[1]
    ):
        raise FileExistsError(f"{path} cannot be renamed to {new_path}")


def write_table(
    table: DataFrame, path: str, file_format: str = "parquet", **options: Any
) -> None:
    """Write a table without deleting existing data.

    Complete or partial output from a previous job is moved to the sibling ``REPLACED_DIR`` directory. Raises
    ``FileExistsError`` if the directory has no ``_SUCCESS`` marker and contains files other than Spark output.
    """
    spark = table.sparkSession
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if exists(spark, f"{path}/_SUCCESS"):
        _move_to_replaced_dir(spark, path)
    elif fs.exists(hadoop_path) and (statuses := list(fs.listStatus(hadoop_path))):
        partition_prefixes = (
            [f"{options['partitionBy']}="] if "partitionBy" in options else []
        )
        output_prefixes = ("part-", ".part-", "_temporary", *partition_prefixes)
        if not all(
            status.getPath().getName().startswith(output_prefixes)
            for status in statuses
        ):
            raise FileExistsError(
                f"{path} holds files that no job wrote; choose another output folder"
            )
        _move_to_replaced_dir(spark, path)
    table.write.save(path, file_format, "append", **options)


def _move_to_replaced_dir(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    backup_dir = f"{fs.makeQualified(hadoop_path).getParent().toString().rstrip('/')}/{REPLACED_DIR}"
    fs.mkdirs(_get_fs_and_path(spark, backup_dir)[1])
    rename(spark, path, f"{backup_dir}/{hadoop_path.getName()}-{uuid.uuid4().hex}")


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small document, such as fitted parameters, to a single JSON file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(document).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read the JSON document at ``path``, or return None if it is missing or invalid (e.g. partially written)."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()
