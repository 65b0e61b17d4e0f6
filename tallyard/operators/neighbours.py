"""A k-nearest-neighbour self-join that avoids comparing all pairs.

A k-d tree partitions the points into cells of about equal size. Each point first searches its own
cell, which bounds the distance to its k-th neighbour, and then the few nearest cells, which tighten
that bound. Finally it is sent to every remaining cell that may contain points within the bound.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import get, shiftright, sort_array

from tallyard.functions.names import column, named_sql_exprs, quote
from tallyard.operators.arrays import as_matrix, group_by_partition_id
from tallyard.operators.ranking import top_k
from tallyard.operators.sampling import seeded_uniform
from tallyard.runtime.staging import stage

CELL_POINTS = 2048

# Caps the size of the split tree sent to each task: 2^22 cells take about 40 MB.
_MAX_DEPTH = 22
# Caps the bounding boxes sent with the tree. Deeper levels are pruned by split plane instead.
_BOX_BYTES = 32 << 20
_NEAREST_CELLS = 4
_LEVELS_PER_PASS = 10
_SAMPLE_PER_CELL = 64
_DISTANCES_PER_BATCH = 1 << 17
_QUERIES_PER_BATCH = 1024
# Maximum jitter added during cell assignment, so that duplicate points can be split across cells.
_JITTER = 1e-9


@dataclass(frozen=True)
class _SplitTree:
    """A complete binary tree of splits. Node 1 is the root, and node i has children 2i and 2i+1."""

    axes: np.ndarray
    cuts: np.ndarray

    def cell_of(self, points: np.ndarray, depth: int) -> np.ndarray:
        """Return the node that contains each point at the given depth."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), dtype=np.int32)
        for _ in range(depth):
            nodes = 2 * nodes + (points[rows, self.axes[nodes]] > self.cuts[nodes])
        return nodes


@dataclass(frozen=True)
class _KDTree:
    """A split tree with a minimum bounding box for each node in its upper levels."""

    splits: _SplitTree
    depth: int
    lows: np.ndarray
    highs: np.ndarray

    def near(
        self,
        points: np.ndarray,
        own_cells: np.ndarray,
        radii: np.ndarray,
        cell_ranks: range,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (row, cell) arrays for the other cells within each point's radius.

        Cells are ranked by distance, starting at 0, and only those in ``cell_ranks`` are returned.
        """
        rows = np.flatnonzero(radii > 0)
        nodes = np.ones(len(rows), dtype=np.int32)
        axis_dists = np.zeros((len(rows), points.shape[1]))
        for level in range(1, self.depth + 1):
            rows = np.tile(rows, 2)
            parents = np.tile(nodes, 2)
            nodes = np.concatenate([2 * nodes, 2 * nodes + 1])
            coords = points[rows]
            if 2**level < len(self.lows):
                axis_dists = np.maximum(
                    self.lows[nodes] - coords, coords - self.highs[nodes]
                ).clip(0)
            else:
                axis_dists = np.vstack([axis_dists, axis_dists])
                split_idx = np.arange(len(coords)), self.splits.axes[parents]
                offsets = coords[split_idx] - self.splits.cuts[parents]
                axis_dists[split_idx] = np.maximum(
                    axis_dists[split_idx], np.where(nodes % 2, -offsets, offsets)
                )
            in_radius = (axis_dists**2).sum(axis=1) < radii[rows] ** 2
            rows = rows[in_radius]
            nodes = nodes[in_radius]
            axis_dists = axis_dists[in_radius]
        order = np.lexsort((nodes, (axis_dists**2).sum(axis=1), rows))
        order = order[nodes[order] != own_cells[rows[order]]]
        ranks = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
        selected = order[(ranks >= cell_ranks.start) & (ranks < cell_ranks.stop)]
        return rows[selected], nodes[selected]


def nearest_neighbours(
    points: DataFrame,
    key: str,
    features: Sequence[str],
    k: int,
    *,
    reach: float = 1.0,
    cell_points: int = CELL_POINTS,
) -> DataFrame:
    """Return each key's ``k`` nearest other keys as ``rank_no``, ``neighbour`` and ``distance``.

    With a ``reach`` of 1 the search is exact. A smaller value shrinks the search radius, which in
    high dimensions prunes most cell searches with little loss of recall; no distance then exceeds
    the true k-th distance by more than a factor of 1/reach. ``points`` is scanned repeatedly.
    """
    if k < 1 or not 0 < reach <= 1:
        raise ValueError("k must be positive and the reach above 0 and at most 1.")
    axes = [f"x{index}" for index in range(len(features))]
    coords_df = points.selectExpr(
        f"{quote(key)} AS id",
        *[f"double({quote(name)}) AS {axis}" for name, axis in zip(features, axes)],
    ).withColumn("nudge", seeded_uniform("id", 1) * _JITTER)
    n = coords_df.count()
    depth = min(math.ceil(math.log2(max(n / cell_points, 1))), _MAX_DEPTH)
    splits = _find_splits(coords_df, axes, n, depth)

    own_cell_results = stage(
        _search_own_cell(
            _assign_cells(coords_df, axes, splits, depth), axes, k, 2**depth
        )
    )
    candidates = own_cell_results.selectExpr(
        "id", "inline(arrays_zip(neighbours, distances)) AS (neighbour, distance)"
    )

    def select_nearest(df: DataFrame) -> DataFrame:
        return top_k(df, k, ["distance", "neighbour"], ["id"])

    members = own_cell_results.select("cell", "id", *axes)
    cell_ranks = range(2**depth - 1)
    if near_ranks := cell_ranks[:_NEAREST_CELLS]:
        tree = _compute_bounding_boxes(members, axes, splits, depth)
        queries = own_cell_results.withColumn(
            "bound", get(sort_array("distances"), k - 1)
        )
        candidates = candidates.union(
            _search_other_cells(queries, members, axes, k, tree, near_ranks, reach)
        )
    if far_ranks := cell_ranks[_NEAREST_CELLS:]:
        current_nearest = stage(select_nearest(candidates))
        bounds = current_nearest.where(f"rank_no = {k}").selectExpr(
            "id", "distance AS bound"
        )
        queries = members.join(bounds.hint("shuffle_hash"), "id", "left")
        far_candidates = _search_other_cells(
            queries, members, axes, k, tree, far_ranks, reach
        )
        candidates = current_nearest.drop("rank_no").union(far_candidates)
    nearest = select_nearest(candidates)
    return nearest.select(column("id").alias(key), "rank_no", "neighbour", "distance")


def _to_jittered_matrix(
    batch: pa.RecordBatch | pa.Table, axes: list[str]
) -> np.ndarray:
    return as_matrix(batch, axes) + as_matrix(batch, ["nudge"])


def _assign_cells(
    coords_df: DataFrame, axes: list[str], splits: _SplitTree, depth: int
) -> DataFrame:
    def add_cell_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "cell",
                pa.array(splits.cell_of(_to_jittered_matrix(batch, axes), depth)),
            )

    return coords_df.mapInArrow(
        add_cell_ids, f"{coords_df.schema.toNullable().toDDL()}, cell INT"
    )


def _find_splits(
    coords_df: DataFrame, axes: list[str], n: int, depth: int
) -> _SplitTree:
    """Build the tree several levels per pass; each task splits one cell using a sample of it."""
    splits = _SplitTree(np.zeros(2**depth, dtype=np.int16), np.full(2**depth, np.inf))
    for start_depth in range(0, depth, _LEVELS_PER_PASS):
        levels = min(_LEVELS_PER_PASS, depth - start_depth)

        def split_cell(sample: pa.Table) -> pa.Table:
            nodes = _median_splits(
                _to_jittered_matrix(sample, axes), sample["cell"][0].as_py(), levels
            )
            return pa.table(list(map(list, zip(*nodes))), names=["node", "axis", "cut"])

        sample_df = coords_df.where(
            seeded_uniform("id", 2) < _SAMPLE_PER_CELL * 2 ** (start_depth + levels) / n
        )
        cells = group_by_partition_id(
            _assign_cells(sample_df, axes, splits, start_depth), "cell", 2**start_depth
        )
        new_splits = cells.applyInArrow(
            split_cell, "node long, axis long, cut double"
        ).toArrow()
        splits.axes[new_splits["node"].to_numpy()] = new_splits["axis"].to_numpy()
        splits.cuts[new_splits["node"].to_numpy()] = new_splits["cut"].to_numpy()
    return splits


def _median_splits(
    sample: np.ndarray, node: int, levels: int
) -> Iterator[tuple[int, int, float]]:
    """Recursively split the sample at the median of the axis with the largest spread."""
    if levels == 0 or len(sample) == 0:
        return
    medians = np.median(sample, axis=0)
    axis = int(np.abs(sample - medians).mean(axis=0).argmax())
    yield node, axis, float(medians[axis])
    above_median = sample[:, axis] > medians[axis]
    yield from _median_splits(sample[~above_median], 2 * node, levels - 1)
    yield from _median_splits(sample[above_median], 2 * node + 1, levels - 1)


def _search_own_cell(
    assigned_df: DataFrame, axes: list[str], k: int, cells: int
) -> DataFrame:
    """Add each point's nearest ``neighbours`` within its cell, and their ``distances``."""

    def search_cell(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("id").combine_chunks()
        members = as_matrix(cell, axes)
        query_idx, neighbour_idx, distances = _find_k_nearest(
            members, members, k, np.full(len(members), np.inf), True
        )
        offsets = pa.array(
            np.searchsorted(query_idx, np.arange(len(members) + 1)), pa.int32()
        )
        neighbours = pa.ListArray.from_arrays(
            offsets, cell["id"].chunk(0).take(neighbour_idx)
        )
        cell = cell.append_column("neighbours", neighbours)
        return cell.append_column(
            "distances", pa.ListArray.from_arrays(offsets, distances)
        )

    assigned_df = assigned_df.drop("nudge")
    id_type = assigned_df.schema["id"].dataType.simpleString()
    schema = f"{assigned_df.schema.toDDL()}, neighbours ARRAY<{id_type}>, distances ARRAY<DOUBLE>"
    return group_by_partition_id(assigned_df, "cell", cells).applyInArrow(
        search_cell, schema
    )


def _compute_bounding_boxes(
    members: DataFrame, axes: list[str], splits: _SplitTree, depth: int
) -> _KDTree:
    """Compute bounding boxes at the deepest level that fits ``_BOX_BYTES``, then merge upwards."""
    levels = min(depth, int(math.log2(max(_BOX_BYTES / (32 * len(axes)), 1))))
    # Negate the upper bounds so that both bounds can be aggregated with min.
    bound_exprs = {f"low_{axis}": f"min({axis})" for axis in axes}
    bound_exprs |= {f"high_{axis}": f"min(-{axis})" for axis in axes}
    node = shiftright("cell", depth - levels).alias("node")
    node_bounds = members.groupBy(node).agg(*named_sql_exprs(**bound_exprs)).toArrow()
    boxes = np.full((2 << levels, len(bound_exprs)), np.inf)
    boxes[node_bounds["node"].to_numpy()] = as_matrix(node_bounds, list(bound_exprs))
    for level in reversed(range(levels)):
        parents = np.arange(1 << level, 2 << level)
        boxes[parents] = np.minimum(boxes[2 * parents], boxes[2 * parents + 1])
    return _KDTree(splits, depth, boxes[:, : len(axes)], -boxes[:, len(axes) :])


def _search_other_cells(
    queries: DataFrame,
    members: DataFrame,
    axes: list[str],
    k: int,
    cells: _KDTree,
    cell_ranks: range,
    reach: float,
) -> DataFrame:
    """Find up to k members per cell that are closer than each query's ``bound``, if it has one."""

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (pa.table(batch).to_batches(_QUERIES_PER_BATCH) for batch in batches)
        for batch in chain.from_iterable(slices):
            radii = batch["bound"].to_numpy() * reach - len(axes) * _JITTER
            own_cells = batch["cell"].to_numpy()
            rows, target_cells = cells.near(
                as_matrix(batch, axes), own_cells, radii, cell_ranks
            )
            yield batch.take(rows).set_column(0, "cell", pa.array(target_cells))

    def search_cell(cell_queries: pa.Table, cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("id")
        bounds = cell_queries["bound"].to_numpy()
        query_idx, neighbour_idx, distances = _find_k_nearest(
            as_matrix(cell_queries, axes), as_matrix(cell, axes), k, bounds, False
        )
        pairs = {
            "id": cell_queries["id"].take(query_idx),
            "neighbour": cell["id"].take(neighbour_idx),
        }
        return pa.table({**pairs, "distance": distances})

    bounded_queries = queries.selectExpr(
        *members.columns, "coalesce(bound, double('Infinity')) AS bound"
    )
    grouped_queries, grouped_members = (
        group_by_partition_id(df, "cell", 2**cells.depth)
        for df in (
            bounded_queries.mapInArrow(
                route_queries, bounded_queries.schema.toNullable()
            ),
            members,
        )
    )
    id_type = members.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, neighbour {id_type}, distance double"
    return grouped_queries.cogroup(grouped_members).applyInArrow(search_cell, schema)


def _find_k_nearest(
    points: np.ndarray, members: np.ndarray, k: int, bounds: np.ndarray, skip_self: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find each point's k nearest members within its distance bound.

    Return arrays of point indices, member indices and distances, sorted by point index.
    """
    query_idx = [np.empty(0, dtype=np.intp)]
    neighbour_idx = [np.empty(0, dtype=np.intp)]
    if len(members) > 0:
        # Centre on the cell's median to keep the squared terms small and limit precision loss.
        origin = np.median(members, axis=0)
        centred_points = points - origin
        centred_members = members - origin
        member_matrix = np.vstack(
            [-2 * centred_members.T, (centred_members**2).sum(axis=1)]
        )
        query_matrix = np.column_stack([centred_points, np.ones(len(centred_points))])
        score_limits = bounds**2 - (centred_points**2).sum(axis=1)
        batch_size = max(_DISTANCES_PER_BATCH // len(members), 1)
        for start in range(0, len(points), batch_size):
            scores = query_matrix[start : start + batch_size] @ member_matrix
            local_idx = np.arange(len(scores))
            if skip_self:
                scores[local_idx, start + local_idx] = np.inf
            for _ in range(k):
                nearest = scores.argmin(axis=1)
                in_bound = (
                    scores[np.arange(len(scores)), nearest]
                    < score_limits[start + local_idx]
                )
                if not in_bound.all():
                    scores = scores[in_bound]
                    local_idx = local_idx[in_bound]
                    nearest = nearest[in_bound]
                scores[np.arange(len(scores)), nearest] = np.inf
                query_idx.append(start + local_idx)
                neighbour_idx.append(nearest)
    query_idx = np.concatenate(query_idx)
    neighbour_idx = np.concatenate(neighbour_idx)
    order = query_idx.argsort(kind="stable")
    query_idx = query_idx[order]
    neighbour_idx = neighbour_idx[order]
    return (
        query_idx,
        neighbour_idx,
        np.linalg.norm(points[query_idx] - members[neighbour_idx], axis=1),
    )
