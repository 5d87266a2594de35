"""Helpers for processing Arrow batches on executors."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def map_text_bytes(
    func: Callable[[bytes], Any], result_type: str, content: Column
) -> Column:
    """Apply a function to the bytes of each text, converting only one value at a time to a Python object."""
    data_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(data_type)

    @arrow_udf(data_type)
    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([func(text.as_py()) for text in texts], arrow_type)

    return apply(content)


def get_data_and_offsets(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based value offsets of a binary array, which must not contain nulls."""
    array = array.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def changes(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the values that differ from the previous one. The first element is always true."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Resize batches sorted by an integer key to about ``target_rows`` rows each, without splitting a key group.

    Callers are responsible for limiting group size.
    """
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        keys = buffer[key].to_numpy()
        while len(keys) > target_rows and (
            end := int(np.searchsorted(keys, keys[target_rows - 1], "right"))
        ) < len(keys):
            yield buffer.slice(0, end)
            buffer, keys = buffer.slice(end), keys[end:]
    if buffer is not None and buffer.num_rows:
        yield buffer
