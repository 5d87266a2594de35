"""Streaming sinks. Writes are idempotent because Spark may replay a micro-batch after a restart."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from creditloom.sources.storage import cached, write_table
from creditloom.streaming.editions import SnapshotStore


def start_foreach_batch(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a ``foreachBatch`` query with its checkpoint location under ``output_dir``."""
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{output_dir}/progress"
    )
    triggered_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.foreachBatch(write_batch).start()


def append_to_tables(
    stream_df: DataFrame,
    route: Callable[[DataFrame], Mapping[str, DataFrame]],
    output_dir: str,
    interval: str | None = None,
    preprocess: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Preprocess each micro-batch once, split it with ``route``, and append to Parquet tables partitioned by batch."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(preprocess(batch_df)) as preprocessed_df:
            for name, df in route(preprocessed_df).items():
                write_table(df, f"{output_dir}/{name}/batch_no={batch_id}")

    return start_foreach_batch(stream_df, write_batch, output_dir, interval)


def publish_snapshots(
    agg_df: DataFrame, name: str, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Publish a full snapshot of a small aggregate, such as totals per day or model run, after every micro-batch.

    The previous snapshot is retained for in-flight readers.
    """
    snapshots = SnapshotStore(agg_df.sparkSession, f"{output_dir}/{name}")

    def publish(batch_df: DataFrame, _: int) -> None:
        previous_version = max(snapshots.finished(), default=0)
        snapshots.write(batch_df, previous_version + 1)
        snapshots.discard_before(previous_version)

    return start_foreach_batch(agg_df, publish, output_dir, interval, "complete")


def read_output(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read a table written by one of these sinks. For snapshot tables, read the latest committed version."""
    snapshots = SnapshotStore(spark, f"{output_dir}/{name}")
    versions = snapshots.finished()
    return spark.read.parquet(
        snapshots.path(versions[-1]) if versions else snapshots.folder
    ).drop("batch_no")
