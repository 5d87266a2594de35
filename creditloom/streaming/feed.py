"""Read and deduplicate the application event feed."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from creditloom.sources.tables import stream_table


def stream_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event feed as a stream with its declared schema."""
    return stream_table(spark, data_dir, "loan_feed")


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate redelivered events by ``event_id``.

    No watermark is set, because events and their duplicates can arrive arbitrarily late and a watermark
    would drop them. The state therefore holds one id per event, evenly partitioned by that id.
    """
    return events.dropDuplicates(["event_id"])


def pre_deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate within each Arrow batch, for feeds where one event may be redelivered millions of times.

    Streaming deduplication runs only after the shuffle, where such a hot key would skew a single task. Apply this
    to the events before starting a query on them; it does not change the results, but adds a pass through Python.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch["event_id"].to_numpy(), return_index=True)[1]
            )

    return events.mapInArrow(deduplicate_batches, events.schema)
