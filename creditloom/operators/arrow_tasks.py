"""Arrow helpers for passing NumPy arrays to Spark tasks as typed columns, shuffling them and collecting their sums."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.group_ops import PandasCogroupedOps
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from creditloom.functions.sql import named_columns, with_sql_columns
from creditloom.session import switched_on

PARTIAL_SUM_SCHEMA = StructType(
    [StructField("key", LongType()), StructField("sums", BinaryType())]
)
SUM_FAN_IN = 32

# Spark converts rows and arrays to Arrow value by value, but copies a binary value in bulk. Rows that tasks read
# repeatedly are therefore stored as blocks (serialised Arrow batches), and long arrays are passed as raw bytes.
BLOCK_SCHEMA = "n_rows long, block binary"
ROWS_PER_BLOCK = 30_000
# Each block is a single Spark row, so by default a task would buffer 64 MB of them in newly mapped memory.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
STREAMED_BATCH_BYTES = 2 << 20

ArrowBatch = pa.RecordBatch | pa.Table


def columns_to_matrix(batch: ArrowBatch, columns: Sequence[str]) -> np.ndarray:
    """Convert numeric columns to a float64 matrix with one row per column."""
    return np.array(
        [batch[name].to_numpy(zero_copy_only=False) for name in columns],
        dtype=np.float64,
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def flatten_list_column(batch: ArrowBatch, column: str) -> np.ndarray:
    """Return all elements of a list column in row order."""
    return pc.list_flatten(batch[column]).to_numpy(zero_copy_only=False)


def list_column_to_matrix(batch: ArrowBatch, column: str) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    return flatten_list_column(batch, column).reshape(batch.num_rows, -1)


def group_by_address(
    addresses: np.ndarray, columns: Mapping[str, np.ndarray]
) -> pa.RecordBatch:
    """Collect each column's values into one list per ``address``, so that a shuffle moves fewer, larger rows."""
    order = np.argsort(
        addresses.astype(np.min_scalar_type(addresses.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(np.diff(addresses[order], prepend=-1))
    bounds = np.append(starts, len(order)).astype(np.int32)
    arrays = {
        name: pa.ListArray.from_arrays(
            bounds * math.prod(values.shape[1:]), values.take(order, axis=0).ravel()
        )
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"address": pa.array(addresses[order[starts]], pa.int64()), **arrays}
    )


def group_bytes_by_address(
    addresses: np.ndarray, columns: Mapping[str, np.ndarray]
) -> pa.RecordBatch:
    """Like ``group_by_address``, but encode each list as one binary value."""
    grouped = group_by_address(addresses, columns)
    arrays = {}
    for name, values in columns.items():
        offsets = pc.multiply_checked(
            grouped[name].offsets, pa.scalar(values.itemsize, pa.int32())
        )
        buffers = [None, offsets.buffers()[1], grouped[name].values.buffers()[1]]
        arrays[name] = pa.Array.from_buffers(pa.binary(), len(grouped), buffers)
    return pa.record_batch({"address": grouped["address"], **arrays})


def to_binary_array(bounds: np.ndarray, values: np.ndarray) -> pa.Array:
    """Encode each slice of ``values`` between consecutive ``bounds`` as one binary value."""
    offsets = pa.array(bounds * values[:1].nbytes, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values.ravel())]
    )


def binary_column_to_numpy(
    batch: ArrowBatch, column: str, dtype: np.dtype | type
) -> np.ndarray:
    """Decode a binary column into a flat array in row order. A single batch is decoded without copying."""
    parts = []
    for values in (
        batch[column].chunks if isinstance(batch, pa.Table) else [batch[column]]
    ):
        if len(values := values.drop_null() if values.null_count else values):
            _, offsets, data = values.buffers()
            bounds = np.frombuffer(
                offsets, np.int64 if pa.types.is_large_binary(values.type) else np.int32
            )
            parts.append(
                memoryview(data or b"")[
                    bounds[values.offset] : bounds[values.offset + len(values)]
                ]
            )
    return np.frombuffer(
        parts[0].toreadonly() if len(parts) == 1 else b"".join(parts), dtype
    )


def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialise rows into BLOCK_SCHEMA blocks of at most ROWS_PER_BLOCK rows."""

    def serialise_block(rows: pa.RecordBatch) -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema) as writer:
            writer.write_batch(rows)
        return pa.record_batch(
            {"n_rows": [len(rows)], "block": [sink.getvalue().to_pybytes()]}
        )

    pending = []
    for batch in batches:
        pending = pa.concat_batches([pending, batch]) if len(pending) else batch
        while len(pending) >= ROWS_PER_BLOCK:
            yield serialise_block(pending[:ROWS_PER_BLOCK])
            pending = pending[ROWS_PER_BLOCK:]
    if len(pending):
        yield serialise_block(pending)


def from_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deserialise BLOCK_SCHEMA blocks into record batches, skipping null blocks."""
    for block in (
        block for batch in batches for block in batch["block"] if block.is_valid
    ):
        yield from pa.ipc.open_stream(block.as_buffer())


def sum_over_partitions(
    table: DataFrame,
    partitions: int,
    summarise: Callable[[Iterator[pa.RecordBatch]], dict[int, np.ndarray]],
) -> dict[int, np.ndarray]:
    """Sum by key the fixed-size arrays that ``summarise`` returns for each partition. The sums are flattened.

    Uses tree aggregation, so neither a task nor the driver receives more than SUM_FAN_IN arrays per key.
    """

    def to_batches(sums: Mapping[int, np.ndarray]) -> list[pa.RecordBatch]:
        return [
            pa.record_batch(
                [pa.array([key], pa.int64()), [np.float64(array).tobytes()]],
                PARTIAL_SUM_SCHEMA.names,
            )
            for key, array in sums.items()
        ]

    def sum_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches(to_batches(_sum_arrays_by_key(group)))

    sums_df = table.mapInArrow(
        lambda batches: iter(to_batches(summarise(batches))), PARTIAL_SUM_SCHEMA
    )
    while partitions > SUM_FAN_IN:
        partitions = math.ceil(partitions / SUM_FAN_IN)
        bucketed_df = with_sql_columns(
            sums_df, {"lane": f"spark_partition_id() % {partitions}"}
        ).repartitionById(partitions, "lane")
        sums_df = bucketed_df.groupBy("lane", "key").applyInArrow(
            sum_group, PARTIAL_SUM_SCHEMA
        )
    with switched_on(
        table.sparkSession, BATCH_BYTES_SETTING, str(STREAMED_BATCH_BYTES)
    ):
        return _sum_arrays_by_key(sums_df.toArrow())


def _sum_arrays_by_key(partial_sums: pa.Table) -> dict[int, np.ndarray]:
    totals = {}
    for key, sums in zip(partial_sums["key"].to_pylist(), partial_sums["sums"]):
        totals[key] = totals.get(key, 0) + np.frombuffer(sums.as_buffer())
    return totals


def salted_cogroup(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    loads_df: DataFrame,
    salt_by: str,
    load_per_bucket: int,
    partitions: int,
) -> PandasCogroupedOps:
    """Cogroup ``skewed_df`` with ``lookup_df`` on ``address``, salting hot keys to handle skew.

    ``loads_df`` has ``address`` and ``load``. A hot key is split into salt buckets (``lane``) of about
    ``load_per_bucket``, each with a copy of its lookup rows. The bucket counts are broadcast, so callers must
    bound the number of distinct addresses.
    """
    bucket_counts = broadcast(
        loads_df.groupBy("address").agg(
            *named_columns(lanes=f"int(ceil(sum(load) / {load_per_bucket}))")
        )
    )
    salted_df = with_sql_columns(
        skewed_df.join(bucket_counts, "address"),
        {"lane": f"pmod(hash({salt_by}), lanes)"},
    ).drop("lanes")
    replicated_df = with_sql_columns(
        lookup_df.join(bucket_counts, "address"),
        {"lane": "explode(sequence(0, lanes - 1))"},
    ).drop("lanes")
    # Both sides may share lineage; re-aliasing their columns avoids ambiguous references.
    left, right = (
        side.toDF(*side.columns).repartition(partitions, "address", "lane")
        for side in (salted_df, replicated_df)
    )
    return left.groupBy("address", "lane").cogroup(right.groupBy("address", "lane"))
