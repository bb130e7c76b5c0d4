"""Run NumPy code over a DataFrame in Arrow batches (slabs) sized to fit a task's memory."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_BATCH_BYTES = 3 * 2**20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Spark includes the row that exceeds the limit in the batch, so leave headroom for that row.
_ARROW_BATCH_BYTES = MAX_BATCH_BYTES * 3 // 4

Columns = Mapping[str, Any]


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    if batch.num_rows > 1 and batch.nbytes > MAX_BATCH_BYTES:
        yield from _split_batch(batch.slice(0, batch.num_rows // 2))
        yield from _split_batch(batch.slice(batch.num_rows // 2))
    elif batch.num_rows:
        yield batch


def _release_memory() -> None:
    """Release freed memory to the OS so that a reused worker does not stay at its peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Pass each partition's batches to ``func``, which yields the columns of ``schema`` by name.

    Rows are never split: a row larger than ``MAX_BATCH_BYTES`` gets its own batch. Batches are
    buffered off-heap several times during transfer to Python, so if the session has no Arrow batch
    byte limit, this sets one that fits within ``MAX_BATCH_BYTES``.
    """
    if df.sparkSession.conf.get(BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(BATCH_BYTES_SETTING, str(_ARROW_BATCH_BYTES))
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(
            chunk for batch in batches for chunk in _split_batch(batch)
        ):
            yield pa.record_batch(
                [columns[name] for name in arrow_schema.names], schema=arrow_schema
            )
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each batch. Columns of ``schema`` that it omits are passed through."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            {**dict(zip(batch.column_names, batch.columns)), **func(batch)}
            for batch in batches
        )

    return map_partitions(df, process_batches, schema)


class WorkerBroadcast:
    """Broadcast ``data``, optionally building a value from it once per Python worker.

    The value is built lazily and cached across tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        data: Any,
        factory: Callable[[Any], Any] = lambda data: data,
    ) -> None:
        self._shared = spark.sparkContext.broadcast(
            {"recipe": cloudpickle.dumps((factory, data))}
        )

    def get(self) -> Any:
        cache = self._shared.value
        if "built" not in cache:
            factory, data = cloudpickle.loads(cache["recipe"])
            cache["built"] = factory(data)
        return cache["built"]


def to_numpy(column: pa.Array) -> np.ndarray:
    """Convert an Arrow column to NumPy. String and binary values become Python objects."""
    return column.to_numpy(zero_copy_only=False)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and row ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and row offsets of a list array. Null rows count as empty."""
    return lists.flatten(), lengths_to_offsets(
        to_numpy(lists.value_lengths().fill_null(0))
    )


def to_string_array(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a string or binary array from bytes and row ``offsets`` without copying ``data``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def from_string_array(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and row offsets of a string or binary array, which must have no nulls."""
    strings = strings.cast(pa.binary())
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int32, len(strings) + 1, 4 * strings.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
