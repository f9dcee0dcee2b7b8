"""Helpers for Arrow/NumPy conversion, distributed array aggregation and per-worker caching."""

import gc
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_REDUCE_TASKS = 32


def to_tensor(column: pa.Array | pa.ChunkedArray, *shape: int) -> np.ndarray:
    """Convert a column of equal-length, possibly nested, lists to a ``rows x shape`` array."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    for _ in shape:
        values = values.flatten()
    return values.to_numpy(zero_copy_only=False).reshape(len(column), *shape)


def to_matrix(batch: pa.RecordBatch | pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Stack numeric columns into a matrix of doubles, converting nulls to NaN."""
    return np.column_stack(
        [batch[name].to_numpy(zero_copy_only=False).astype(float) for name in columns]
    )


def to_lists(tensor: np.ndarray) -> pa.ListArray:
    """Convert an array with two or more dimensions to a column with one, possibly nested, list per row."""
    offsets = np.arange(len(tensor) + 1, dtype=np.int32) * tensor.shape[1]
    items = tensor.reshape(offsets[-1], *tensor.shape[2:])
    return pa.ListArray.from_arrays(
        offsets, to_lists(items) if items.ndim > 1 else items
    )


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Any], *args: Any
) -> Callable[[], Any]:
    """Broadcast picklable ``args`` and return a getter for the cached result of ``factory(*args)``.

    Each Python worker builds the object lazily and reuses it across tasks for as long as it holds
    the broadcast. A new worker, such as one started after executor loss, builds its own copy.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Any:
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(*broadcast.value["arguments"])
        return broadcast.value["built"]

    return get_or_create


@cache
def ready_for_short_tasks() -> None:
    """Exclude the worker's existing objects from garbage collection. Call inside tasks that run by the thousand.

    Workers run GC after every task, and traversing pandas and PyArrow objects takes longer than a short task.
    """
    gc.collect()
    gc.freeze()


@dataclass(frozen=True)
class MappedArray:
    """A file-backed array accessible to all workers. Pickled by path and unpickled as a read-only array.

    Spark copies a cached array from the JVM to Python in every task; memory mapping avoids that copy.
    """

    path: str
    kind: str
    shape: tuple[int, ...]

    @classmethod
    def write(cls, directory: str, values: np.ndarray) -> "MappedArray":
        """Write ``values`` to a uniquely named file, so a task retry never overwrites a file being read."""
        path = f"{directory}/{uuid.uuid4().hex}"
        values.tofile(path)
        return cls(path, values.dtype.str, values.shape)

    def __reduce__(self) -> tuple:
        return _memory_map_array, (self.path, self.kind, self.shape)


def _memory_map_array(path: str, kind: str, shape: tuple[int, ...]) -> np.ndarray:
    with pa.memory_map(path) as file:
        return np.frombuffer(file.read_buffer(), kind).reshape(shape)


def sum_over_partitions(
    df: DataFrame,
    summarise: Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]],
    shape: Sequence[int],
) -> np.ndarray:
    """Sum the arrays of the given ``shape`` that ``summarise`` yields across all partitions.

    Each task emits one partial sum, or none if it has no arrays. Partial sums are reduced in a fixed number
    of buckets, so the number of arrays collected is bounded regardless of data size or task count.
    """

    def sum_and_serialise(arrays: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total, has_data = np.zeros(shape), False
        for array in arrays:
            total += array
            has_data = True
        if has_data:
            yield pa.record_batch({"total": pa.array([total.tobytes()], pa.binary())})

    def deserialise(data: bytes) -> np.ndarray:
        return np.frombuffer(data).reshape(shape)

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return sum_and_serialise(
            deserialise(value.as_py()) for batch in batches for value in batch["total"]
        )

    partials_df = df.mapInArrow(
        lambda batches: sum_and_serialise(summarise(batches)), "total binary"
    )
    bucketed_df = partials_df.withColumn("lane", F.spark_partition_id() % _REDUCE_TASKS)
    num_tasks = min(
        _REDUCE_TASKS,
        1 + df.sparkSession.sparkContext.defaultParallelism // _REDUCE_TASKS,
    )
    totals = (
        bucketed_df.repartition(num_tasks, "lane")
        .mapInArrow(merge_partials, "total binary")
        .collect()
    )
    return sum((deserialise(row.total) for row in totals), np.zeros(shape))


def descend(
    points: np.ndarray, split_axes: np.ndarray, thresholds: np.ndarray, depth: int
) -> np.ndarray:
    """Return the node each point reaches at ``depth`` in a binary tree stored in heap order.

    The root is node 1. At node ``n``, values at or below the threshold go to ``2n`` and the rest to ``2n + 1``.
    Returned node indices are zero-based within their level.
    """
    node = np.ones(len(points), dtype=np.int64)
    row_offsets = np.arange(len(points)) * points.shape[1]
    for _ in range(depth):
        node = 2 * node + (
            points.take(row_offsets + split_axes.take(node)) > thresholds.take(node)
        )
    return node - 2**depth
