"""Upsert events from the feed into a merge-on-read applications table.

The keys in a micro-batch are spread across the whole table, so rewriting it for every batch would cause
heavy write amplification. Instead, each batch writes only its latest record per key under ``changes``.
Changes are compacted into a new snapshot once they exceed a size or batch count threshold, and reads merge
in any uncompacted ones. The previous snapshot and its changes are retained for in-flight readers.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from creditloom.functions.sql import with_sql_columns
from creditloom.loans import APPLICATION_SCHEMA, KEY, STATUS
from creditloom.operators.versions import get_latest_records
from creditloom.sources.storage import get_size_bytes
from creditloom.streaming.editions import SnapshotStore
from creditloom.streaming.sinks import start_foreach_batch

COLUMNS = (*APPLICATION_SCHEMA.names, "event_id", "event_time", "change_kind")
MAX_CHANGE_SHARE = 0.5
MAX_CHANGE_BATCHES = 256

# Initial rows have a null event time and event id, so any event supersedes them.
_VERSION_ORDER = ("event_time", "event_id")
_INITIAL_BATCH_ID = -1


class ApplicationTable:
    """Merge-on-read table with one row per application id, each marked 'unchanged', 'inserted' or 'updated'."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.snapshots = SnapshotStore(spark, f"{folder}/snapshots")
        self.changes = SnapshotStore(spark, f"{folder}/changes")

    def create(self, initial_df: DataFrame) -> None:
        """Write the initial snapshot unless the table already exists. Duplicate ids are deduplicated on merge."""
        if not self.snapshots.finished():
            null_columns = {
                STATUS: "string(null)",
                "event_id": "bigint(null)",
                "event_time": "timestamp(null)",
            }
            snapshot_df = with_sql_columns(
                initial_df, null_columns | {"change_kind": "'unchanged'"}
            )
            self.snapshots.write(snapshot_df.select(*COLUMNS), _INITIAL_BATCH_ID)

    def merge(self, events: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch of events. Duplicates, stale versions and replayed batches have no effect."""
        last_compacted_id = self.snapshots.finished()[-1]
        if batch_id <= last_compacted_id or batch_id in self.changes.finished():
            return
        changes_df = with_sql_columns(
            events.filter(f"{KEY} IS NOT NULL"), {"change_kind": "'inserted'"}
        ).select(*COLUMNS)
        self.changes.write(
            get_latest_records(changes_df, KEY, _VERSION_ORDER), batch_id
        )

        snapshot_size, *change_sizes = (
            get_size_bytes(self.spark, path) for path in self._current_paths()
        )
        if (
            sum(change_sizes) > MAX_CHANGE_SHARE * snapshot_size
            or len(change_sizes) >= MAX_CHANGE_BATCHES
        ):
            self.snapshots.write(self.read(), batch_id)
            self.snapshots.discard_before(last_compacted_id)
            self.changes.discard_before(last_compacted_id + 1)

    def read(self) -> DataFrame:
        """Return the latest snapshot merged with any uncompacted changes."""
        paths = self._current_paths()
        versions_df = self.spark.read.parquet(*paths).select(*COLUMNS)
        if len(paths) == 1:
            return versions_df
        change_kind = (
            "if(min(change_kind) = max(change_kind), min(change_kind), 'updated')"
        )
        return get_latest_records(
            versions_df, KEY, _VERSION_ORDER, change_kind=change_kind
        )

    def _current_paths(self) -> list[str]:
        """Return the path of the latest committed snapshot, followed by the paths of subsequent change batches."""
        snapshot_version = self.snapshots.finished()[-1]
        return [
            self.snapshots.path(snapshot_version),
            *(
                self.changes.path(v)
                for v in self.changes.finished()
                if v > snapshot_version
            ),
        ]


def start_upserts(
    events: DataFrame,
    initial_df: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert events into the ``ApplicationTable`` in ``output_dir``, initialising it from ``initial_df`` if needed."""
    table = ApplicationTable(events.sparkSession, output_dir)
    table.create(initial_df)
    return start_foreach_batch(events, table.merge, output_dir, interval)
