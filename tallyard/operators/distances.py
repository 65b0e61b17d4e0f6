"""Linear-time estimates of pairwise distance statistics, without the full distance matrix."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, xxhash64

from tallyard.functions.names import column, columns, named_sql_exprs
from tallyard.operators.arrays import (
    as_matrix,
    group_by_partition_id,
    squared_distances,
    sum_over_batches,
)
from tallyard.operators.sampling import seeded_uniform
from tallyard.runtime.sizing import repartition_if_needed

CDF_ERROR = 0.01
CDF_FAILURE_PROBABILITY = 0.001
MAX_EXACT_CLUSTER_SIZE = 1000

# Smaller blocks would save no time.
_MIN_BLOCK_SIZE = 1000
_DISTANCES_PER_BATCH = 1 << 18
# A shell is a radial bin of points whose squared distances to the centre are within a factor of 2.
_SHELL_RANGE = (2.0**-40, 2.0**40)


def distance_distribution(
    points: DataFrame,
    key: str,
    features: Sequence[str],
    step_size: float,
    num_steps: int,
    seed: int,
    error: float = CDF_ERROR,
    failure_probability: float = CDF_FAILURE_PROBABILITY,
) -> DataFrame:
    """Estimate the fraction of point pairs within each ``radius``, a multiple of ``step_size``.

    Points are randomly assigned to blocks and compared within each block. Blocks are sized using
    Chebyshev's inequality so that the chance of an estimate being off by more than ``error`` is
    below ``failure_probability``. Raises an error if the number of pairs overflows ``pair_count``.
    """

    def count_pairs_by_radius(table: pa.Table) -> pa.Table:
        matrix = as_matrix(table, features)
        counts = np.zeros(num_steps + 2)
        for chunk in _split_block(matrix, len(matrix)):
            distances = np.sqrt(squared_distances(chunk, matrix))
            bin_indices = np.minimum(
                np.ceil(distances / step_size), num_steps + 1
            ).astype(np.intp)
            counts += np.bincount(bin_indices.ravel(), minlength=num_steps + 2)
        # Exclude self-pairs, which are counted once per point within the first radius.
        cumulative_counts = np.cumsum(counts)[1:-1] - len(matrix)
        total_pairs = np.full(num_steps, float(len(matrix) * (len(matrix) - 1)))
        return pa.table(
            {
                "place": np.arange(num_steps),
                "within": cumulative_counts,
                "pairs": total_pairs,
            }
        )

    n = points.count()
    required_pairs = 1 / (4 * failure_probability * error**2)
    num_blocks = max(int(min(n / _MIN_BLOCK_SIZE, n * (n - 1) / 2 / required_pairs)), 1)
    block_id = floor(seeded_uniform(key, seed) * num_blocks).cast("int").alias("_block")
    grouped = group_by_partition_id(
        points.select(block_id, *columns(features)), "_block", num_blocks
    )
    counts_df = grouped.applyInArrow(
        count_pairs_by_radius, "place long, within double, pairs double"
    )
    cdf_df = counts_df.groupBy("place").agg(
        *named_sql_exprs(share="try_divide(sum(within), sum(pairs))")
    )
    radii_df = points.sparkSession.range(num_steps, numPartitions=1).toDF("place")
    return radii_df.join(cdf_df, "place", "left").selectExpr(
        "int(place + 1) AS step_no",
        f"(place + 1) * double({step_size}) AS radius",
        f"{n * (n - 1) // 2}L AS pair_count",
        "share AS share_within",
    )


def mean_silhouettes(
    points: DataFrame,
    key: str,
    features: Sequence[str],
    centre_sets: Sequence[np.ndarray],
    max_exact_size: int = MAX_EXACT_CLUSTER_SIZE,
) -> list[float]:
    """Return the mean Euclidean silhouette score for each set of centres.

    Every point is compared with every cluster, using true cluster sizes. Each cluster is summarized
    as micro-clusters: all its points are grouped by radial shell and direction from the centre, then
    reduced to a count, mean and variance. Clusters with at most ``max_exact_size`` points use one
    micro-cluster per point, so distances to them are exact.
    """
    if not centre_sets:
        return []
    features_df = repartition_if_needed(
        points.select(xxhash64(column(key)).alias("_member"), *columns(features))
    )
    micro_clusters_bc = points.sparkSession.sparkContext.broadcast(
        _build_micro_clusters(features_df, features, centre_sets, max_exact_size)
    )

    def sum_batch_scores(batch: pa.RecordBatch) -> np.ndarray:
        matrix = as_matrix(batch, features)
        sums = [
            _silhouette_scores(matrix, *fit).sum()
            for fit in zip(centre_sets, micro_clusters_bc.value)
        ]
        return np.array([*sums, len(matrix)])

    *sums, n = sum_over_batches(
        features_df, sum_batch_scores, (len(centre_sets) + 1,)
    ).tolist()
    return [round(total / n, 9) for total in sums]


def _split_block(matrix: np.ndarray, distances_per_row: int) -> list[np.ndarray]:
    chunk_size = max(_DISTANCES_PER_BATCH // distances_per_row, 1)
    return np.split(matrix, range(chunk_size, len(matrix), chunk_size))


def _nearest(matrix: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return squared_distances(matrix, centres).argmin(axis=1)


def _build_micro_clusters(
    features_df: DataFrame,
    features: Sequence[str],
    centre_sets: Sequence[np.ndarray],
    max_exact_size: int,
) -> list[tuple[np.ndarray, ...]]:
    """Return the cluster label, size, mean and variance of each micro-cluster, per fit.

    Micro-clusters per cluster are bounded by ``max_exact_size``, or by shells times directions.
    """
    max_k = max(map(len, centre_sets))
    offset_cols = [f"offset_{i}" for i in range(len(features))]

    def count_cluster_members(batch: pa.RecordBatch) -> np.ndarray:
        matrix = as_matrix(batch, features)
        return np.array(
            [
                np.bincount(_nearest(matrix, centres), minlength=max_k)
                for centres in centre_sets
            ]
        )

    def assign_micro_clusters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = as_matrix(batch, features)
            for fit_id, centres in enumerate(centre_sets):
                labels = _nearest(matrix, centres)
                offsets = matrix - centres[labels]
                sq_dists = np.einsum("ij,ij->i", offsets, offsets)
                shell = np.floor(np.log2(sq_dists.clip(*_SHELL_RANGE))).astype(np.int64)
                direction = np.hstack([offsets, -offsets]).argmax(axis=1)
                is_exact = sizes[fit_id, labels] <= max_exact_size
                cell_ids = np.where(
                    is_exact, batch["_member"], 2 * len(offset_cols) * shell + direction
                )
                keys = {
                    "fit": np.full(len(matrix), fit_id),
                    "cluster": labels,
                    "cell": cell_ids,
                }
                yield pa.record_batch(
                    {**keys, "square": sq_dists, **dict(zip(offset_cols, offsets.T))}
                )

    sizes = sum_over_batches(
        features_df, count_cluster_members, (len(centre_sets), max_k)
    )
    value_cols = ["square", *offset_cols]
    schema = "fit long, cluster long, cell long, " + ", ".join(
        f"{name} double" for name in value_cols
    )
    cell_stats = (
        features_df.mapInArrow(assign_micro_clusters, schema)
        .groupBy("fit", "cluster", "cell")
        .agg(
            *named_sql_exprs(
                n="count(*)", **{name: f"avg({name})" for name in value_cols}
            )
        )
        .toArrow()
    )
    summaries = []
    for fit_id, centres in enumerate(centre_sets):
        fit_stats = cell_stats.filter(cell_stats["fit"].to_numpy() == fit_id)
        labels, offsets = fit_stats["cluster"].to_numpy(), as_matrix(
            fit_stats, offset_cols
        )
        variances = np.maximum(
            fit_stats["square"].to_numpy() - np.einsum("ij,ij->i", offsets, offsets), 0
        )
        summaries.append(
            (labels, fit_stats["n"].to_numpy(), centres[labels] + offsets, variances)
        )
    return summaries


def _silhouette_scores(
    matrix: np.ndarray, centres: np.ndarray, micro_clusters: tuple[np.ndarray, ...]
) -> np.ndarray:
    """Return each point's silhouette score, or 0 for points in singleton clusters."""
    labels, counts, means, variances = micro_clusters
    weights = np.eye(len(centres))[labels] * counts[:, None]
    nonzero_var_idx = np.flatnonzero(variances)

    def sum_distances(chunk: np.ndarray) -> np.ndarray:
        sq_dists = squared_distances(chunk, means)
        # The RMS distance is exact but overestimates the mean, so apply a second-order correction.
        mean_sq_dists = sq_dists[:, nonzero_var_idx] + variances[nonzero_var_idx]
        correction = (
            sq_dists[:, nonzero_var_idx]
            * variances[nonzero_var_idx]
            / (matrix.shape[1] * mean_sq_dists)
        )
        sq_dists[:, nonzero_var_idx] = mean_sq_dists - correction
        return np.sqrt(sq_dists, out=sq_dists) @ weights

    totals = np.vstack(
        [sum_distances(chunk) for chunk in _split_block(matrix, len(means))]
    )
    membership = np.eye(len(centres))[_nearest(matrix, centres)]
    sizes = weights.sum(axis=0)
    num_other_members = membership @ sizes - 1
    intra_dist = (totals * membership).sum(axis=1) / np.maximum(num_other_members, 1)
    is_other_cluster = (membership == 0) & (sizes > 0)
    inter_dist = np.where(is_other_cluster, totals / np.maximum(sizes, 1), np.inf).min(
        axis=1
    )
    max_dist = np.maximum(intra_dist, inter_dist)
    is_defined = (num_other_members > 0) & np.isfinite(inter_dist) & (max_dist > 0)
    return np.divide(
        inter_dist - intra_dist, max_dist, out=np.zeros(len(matrix)), where=is_defined
    )
