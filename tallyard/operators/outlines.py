"""Convex hulls of grouped points. Partial hulls can be merged, so only vertices are shuffled."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from tallyard.functions.names import column, columns
from tallyard.operators.filters import drop_nulls

# Per-batch hulls are combined into this many partial hulls per group before the final merge.
_NUM_PARTIAL_HULLS = 32


def convex_hulls(points: DataFrame, group: str, key: str, x: str, y: str) -> DataFrame:
    """Return each group's hull vertices with their ``corner_no`` and the group size, ``members``.

    Vertices are numbered from 1, counter-clockwise from the smallest (x, y). Duplicate points are
    represented by the smallest key. Rows with a missing group or coordinate are dropped.
    """

    def compute_hull(table: pa.Table) -> pa.Table:
        table = table.sort_by([(name, "ascending") for name in (x, y, key)])
        vertices = table.take(
            _find_hull_vertices(table[x].to_numpy() + 1j * table[y].to_numpy())
        )
        # Store the point count on the first vertex so that it is preserved when hulls are merged.
        member_counts = np.zeros(len(vertices), np.int64)
        member_counts[0] = pc.sum(table["members"]).as_py()
        return vertices.drop_columns("members").append_column(
            "members", pa.array(member_counts)
        )

    def compute_batch_hulls(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group_value in batch[group].unique():
                yield from compute_hull(
                    pa.table(batch.filter(pc.equal(batch[group], group_value)))
                ).to_batches()

    def finalize_hull(table: pa.Table) -> pa.Table:
        vertices = compute_hull(table)
        member_counts = pa.repeat(vertices["members"][0], len(vertices))
        vertex_numbers = pa.array(range(1, len(vertices) + 1), pa.int32())
        hull = vertices.drop_columns("members").append_column("members", member_counts)
        return hull.append_column("corner_no", vertex_numbers)

    valid_points = drop_nulls(points, group, x, y).select(*columns([group, key, x, y]))
    valid_points = valid_points.withColumn("members", lit(1).cast("long"))
    schema = valid_points.schema.toNullable().toDDL()
    buckets = valid_points.mapInArrow(compute_batch_hulls, schema).groupBy(
        column(group), pmod(F.hash(column(key)), lit(_NUM_PARTIAL_HULLS))
    )
    partial_hulls = buckets.applyInArrow(compute_hull, schema).groupBy(column(group))
    return partial_hulls.applyInArrow(finalize_hull, f"{schema}, corner_no int")


def _find_hull_vertices(points: np.ndarray) -> list[int]:
    """Return the hull vertex indices of sorted complex points, using Andrew's monotone chain."""
    unique_indices = np.flatnonzero(np.append(True, points[1:] != points[:-1])).tolist()
    coords = points.tolist()

    def is_left_turn(i: int, j: int, k: int) -> bool:
        return ((coords[j] - coords[i]).conjugate() * (coords[k] - coords[i])).imag > 0

    def build_half_hull(indices: Iterable[int]) -> list[int]:
        stack: list[int] = []
        for index in indices:
            while len(stack) > 1 and not is_left_turn(*stack[-2:], index):
                stack.pop()
            stack.append(index)
        return stack[:-1]

    return (
        build_half_hull(unique_indices) + build_half_hull(reversed(unique_indices))
        or unique_indices
    )
