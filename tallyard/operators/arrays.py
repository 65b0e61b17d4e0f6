"""Helpers for processing numeric columns with NumPy on executors and aggregating the results."""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from tallyard.runtime.sizing import get_task_slots

# Limits on the number and total size of partial sums merged by a single task or the driver.
_MAX_FAN_IN = 32
_MAX_MERGED_BYTES = 64 << 20


def as_matrix(batch: pa.RecordBatch | pa.Table, names: Sequence[str]) -> np.ndarray:
    """Convert the named columns to a float64 matrix with one row per input row."""
    return np.column_stack(
        [np.asarray(batch[name], dtype=np.float64) for name in names]
    )


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return pairwise squared Euclidean distances, with shape ``(len(points), len(others))``."""
    left = np.column_stack([points, (points**2).sum(axis=1), np.ones(len(points))])
    right = np.column_stack(
        [-2 * others, np.ones(len(others)), (others**2).sum(axis=1)]
    )
    sq_dists = left @ right.T
    return np.maximum(sq_dists, 0, out=sq_dists)


def group_by_partition_id(df: DataFrame, id_col: str, num_groups: int) -> GroupedData:
    """Group rows by an ID below ``num_groups``, distributing the groups evenly across partitions.

    By default Spark sizes tasks by bytes, which is a poor estimate of compute cost.
    """
    return df.repartitionById(
        min(num_groups, get_task_slots(df.sparkSession)), id_col
    ).groupBy(id_col)


def sum_over_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply ``batch_fn`` to each Arrow batch and sum the fixed-shape arrays by tree aggregation."""

    def make_sum_fn(map_fn: Callable[[pa.RecordBatch], np.ndarray]):
        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = sum((map_fn(batch) for batch in batches), np.zeros(shape))
            yield pa.record_batch({"total": [total.tobytes()]})

        return sum_partition

    def sum_buffers(buffers: list[bytes]) -> np.ndarray:
        return sum(
            (np.frombuffer(buffer).reshape(shape) for buffer in buffers),
            np.zeros(shape),
        )

    fan_in = min(max(_MAX_MERGED_BYTES // (8 * math.prod(shape)), 2), _MAX_FAN_IN)
    num_partitions = df.rdd.getNumPartitions()
    partial_sums_df = df.mapInArrow(make_sum_fn(batch_fn), "total binary")
    merge_fn = make_sum_fn(lambda batch: sum_buffers(batch["total"].to_pylist()))
    while num_partitions > fan_in:
        num_partitions = math.ceil(num_partitions / fan_in)
        partial_sums_df = partial_sums_df.repartition(num_partitions).mapInArrow(
            merge_fn, "total binary"
        )
    return sum_buffers([row.total for row in partial_sums_df.collect()])
