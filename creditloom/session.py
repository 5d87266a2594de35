"""Spark session setup and helpers for running independent jobs concurrently."""

import math
import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Spark tasks already use every core, so NumPy threads would only oversubscribe the CPU.
    "spark.executorEnv.OMP_NUM_THREADS": "1",
    # Boosting checkpoints its margins repeatedly; let Spark clean up the stale checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming deduplication keeps every event id in state, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Small local fits run many short Python tasks; Unix domain sockets avoid a TCP ACK delay on each one.
LOCAL_SETTINGS = {"spark.python.unix.domain.socket.enabled": "true"}

MAX_CONCURRENT_JOBS = 8

# Active config overrides: (session, config key) -> (reference count, original value).
_conf_overrides: dict[tuple[SparkSession, str], tuple[int, str]] = {}
_conf_override_lock = threading.Lock()


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. ``master`` defaults to the one set by spark-submit."""
    builder = SparkSession.builder.appName("creditloom").config(
        map=RECOMMENDED_SETTINGS
    )
    if master:
        builder = builder.master(master).config(
            map=LOCAL_SETTINGS if master.startswith("local") else {}
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


@contextmanager
def switched_on(
    spark: SparkSession, setting: str, value: str = "true"
) -> Iterator[None]:
    """Temporarily override a Spark setting, restoring the original value when the last concurrent context exits."""
    with _conf_override_lock:
        ref_count, original_value = _conf_overrides.get(
            (spark, setting), (0, spark.conf.get(setting))
        )
        _conf_overrides[spark, setting] = ref_count + 1, original_value
        spark.conf.set(setting, value)
    try:
        yield
    finally:
        with _conf_override_lock:
            ref_count, original_value = _conf_overrides.pop((spark, setting))
            if ref_count > 1:
                _conf_overrides[spark, setting] = ref_count - 1, original_value
            else:
                spark.conf.set(setting, original_value)


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of task slots, with a minimum of two so that work is always partitioned."""
    return max(2, spark.sparkContext.defaultParallelism)


def round_up_to_task_slots(spark: SparkSession, num_tasks: float) -> int:
    """Round a task count up to a multiple of the slot count, so no wave of equal-sized tasks leaves slots idle."""
    slots = get_task_slots(spark)
    return slots * max(1, math.ceil(num_tasks / slots))


def get_partition_count(df: DataFrame) -> int:
    """Return the number of partitions in a scanned or materialised DataFrame."""
    return df.rdd.getNumPartitions()


def ensure_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scanned DataFrame by ``key`` only if it has fewer partitions than there are task slots."""
    slots = get_task_slots(df.sparkSession)
    return df if get_partition_count(df) >= slots else df.repartition(slots, key)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
