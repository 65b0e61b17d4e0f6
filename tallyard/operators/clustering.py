"""Batched k-means over multiple initializations and values of k.

Restarts and a sweep over k require dozens of fits, and MLlib would scan the data for every
iteration of each. Here all fits share each scan, and both k-means++ initialization and Lloyd's
algorithm use the full dataset. Random draws are derived from the keys, so the result is
independent of row order and partitioning.
"""

import logging
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit, sequence, struct, transform

from tallyard.functions.names import column, columns, named_sql_exprs, quote
from tallyard.operators.arrays import as_matrix, squared_distances, sum_over_batches
from tallyard.operators.features import standardize
from tallyard.operators.joins import lookup_join
from tallyard.operators.reshape import pivot_longer
from tallyard.operators.sampling import seeded_uniform

_log = logging.getLogger(__name__)

MAX_ITERATIONS = 300
# Restarts are compared once the relative improvement of each falls below this tolerance.
COMPARISON_TOLERANCE = 1e-3
# Round centres to this many decimals to mask floating-point differences from summation order.
_DIGITS = 9


@dataclass(frozen=True)
class KMeansFit:
    """Fitted cluster centres and their within-cluster sum of squares (WSS)."""

    centres: np.ndarray
    wss: float


def fit_kmeans(
    points: DataFrame,
    key: str,
    features: Sequence[str],
    k_values: Iterable[int],
    *,
    starts: int,
    seed: int,
    tolerance: float,
) -> dict[int, KMeansFit]:
    """Return the best of ``starts`` fits for each k, capping k at the number of distinct points.

    A fit has converged when updating its centres would give a relative WSS improvement below
    ``tolerance``. ``points`` is scanned repeatedly, so stage it first.
    """
    k_values = sorted(k_values)
    seed_centres = _init_centres(points, key, features, k_values[-1], starts, seed)
    feasible_ks = sorted({min(k, seed_centres.shape[1]) for k in k_values} - {0})
    initial_centres = [centres[:k] for k in feasible_ks for centres in seed_centres]
    steps = (
        _run_lloyd_iteration(points, features, initial_centres)
        if initial_centres
        else []
    )
    steps = _iterate_until_converged(
        points, features, steps, max(tolerance, COMPARISON_TOLERANCE)
    )
    best_by_k = {
        len(step.centres): step
        for step in sorted(steps, key=lambda step: -step.outlook)
    }
    final_steps = _iterate_until_converged(
        points, features, [best_by_k[k] for k in feasible_ks], tolerance
    )
    return {
        k: KMeansFit(step.centres, step.wss)
        for k, step in zip(feasible_ks, final_steps)
    }


def assign_clusters(
    points: DataFrame, key: str, features: Sequence[str], centres: np.ndarray
) -> DataFrame:
    """Add each point's ``cluster`` and its ``distance`` to the mean of that cluster.

    Clusters are numbered from 1 by descending size, with ties broken by smallest key.
    """
    if len(centres) == 0:
        return points.selectExpr(
            "*", "int(NULL) AS cluster", "double(NULL) AS distance"
        )

    @arrow_udf("long")
    def find_nearest_centre(coordinates: pa.Array) -> pa.Array:
        matrix = as_matrix(pa.RecordBatch.from_struct_array(coordinates), features)
        return pa.array(squared_distances(matrix, centres).argmin(axis=1))

    labelled_df = points.withColumn(
        "_nearest", find_nearest_centre(struct(*columns(features)))
    )
    means_sql = ", ".join(f"round(avg({quote(name)}), 12)" for name in features)
    summary_df = labelled_df.groupBy("_nearest").agg(
        *named_sql_exprs(
            _size="count(*)", _first=f"min({quote(key)})", _mean=f"array({means_sql})"
        )
    )
    # Safe to collect to the driver: one row per centre.
    clusters = summary_df.toArrow().sort_by(
        [("_size", "descending"), ("_first", "ascending")]
    )
    cluster_ids = pa.array(range(1, len(clusters) + 1), pa.int32())
    cluster_lookup = clusters.select(["_nearest", "_mean"]).append_column(
        "cluster", cluster_ids
    )
    joined_df = lookup_join(
        labelled_df, points.sparkSession.createDataFrame(cluster_lookup), "_nearest"
    )
    sq_dist_sql = " + ".join(
        f"pow({quote(name)} - _mean[{i}], 2)" for i, name in enumerate(features)
    )
    return joined_df.selectExpr("*", f"sqrt({sq_dist_sql}) AS distance").drop(
        "_nearest", "_mean"
    )


def kmeans(
    points: DataFrame,
    key: str,
    features: Sequence[str],
    k: int,
    *,
    starts: int,
    seed: int,
    tolerance: float = 2e-6,
) -> DataFrame:
    """Fit k clusters and label the points using ``assign_clusters``."""
    fits = fit_kmeans(
        points, key, features, [k], starts=starts, seed=seed, tolerance=tolerance
    )
    centres = fits[max(fits)].centres if fits else np.empty((0, len(features)))
    return assign_clusters(points, key, features, centres)


def cluster_profile(df: DataFrame, cluster_col: str, names: Sequence[str]) -> DataFrame:
    """Return ``size``, ``mean`` and cross-cluster z-score ``z`` per cluster and ``variable``."""
    long_df = pivot_longer(df, names, "variable", "_value", keep=[cluster_col])
    means_df = long_df.groupBy(column(cluster_col), "variable").agg(
        *named_sql_exprs(size="count(*)", mean="avg(_value)")
    )
    return standardize(means_df, {"z": "mean"}, ["variable"], constant=None)


def _init_centres(
    points: DataFrame, key: str, features: Sequence[str], k: int, starts: int, seed: int
) -> np.ndarray:
    """Select up to ``k`` distinct centres per start with k-means++, adding one to each per scan.

    Points are sampled in proportion to their squared distance from the nearest existing centre:
    each distance is divided by an exponential variate derived from the key, and the largest is taken.
    """
    seed_centres = np.empty((starts, 0, len(features)))

    def sample_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = as_matrix(batch, features).round(_DIGITS) + 0.0
            scores = -1 / np.log(
                np.maximum(batch["_draws"].flatten().to_numpy(), 1e-300)
            )
            scores = scores.reshape(len(matrix), starts)
            for start, centres in enumerate(seed_centres if seed_centres.size else []):
                offsets = (
                    matrix - centres[squared_distances(matrix, centres).argmin(axis=1)]
                )
                scores[:, start] *= np.einsum("ij,ij->i", offsets, offsets)
            best_candidates = {
                "odds": scores.max(axis=0),
                "point": list(matrix[scores.argmax(axis=0)]),
            }
            yield pa.record_batch({"start": np.arange(starts), **best_candidates})

    for centre_idx in range(k):
        draws = transform(
            sequence(lit(centre_idx * starts), lit((centre_idx + 1) * starts - 1)),
            lambda draw_idx: seeded_uniform(struct(draw_idx, column(key)), seed),
        )
        draws_df = points.select(*columns(features), draws.alias("_draws"))
        candidates_df = draws_df.mapInArrow(
            sample_candidates, "start long, odds double, point array<double>"
        )
        best_per_start_df = candidates_df.groupBy("start").agg(
            F.max(struct("odds", "point"))
        )
        best_candidates = [
            candidate for _, candidate in sorted(best_per_start_df.collect())
        ]
        if (
            not best_candidates
            or min(candidate.odds for candidate in best_candidates) == 0
        ):
            break
        seed_centres = np.concatenate(
            [seed_centres, [[candidate.point] for candidate in best_candidates]], axis=1
        )
    return seed_centres


def _compute_cluster_sums(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the point count, sum of squared distances and sum of offsets for each centre."""
    labels = squared_distances(points, centres).argmin(axis=1)
    offsets = points - centres[labels]
    membership = np.zeros((len(centres), len(points)))
    membership[labels, np.arange(len(points))] = 1
    sq_dists = np.einsum("ij,ij->i", offsets, offsets)
    return np.column_stack(
        [membership.sum(axis=1), membership @ sq_dists, membership @ offsets]
    )


class _LloydStep:
    """One Lloyd iteration: the WSS of ``centres`` and its reduction from updating to ``means``."""

    def __init__(self, centres: np.ndarray, totals: np.ndarray):
        sizes = totals[:, :1]
        self.centres = centres
        self.filled = bool((sizes > 0).all())
        self.wss = float(f"{totals[:, 1].sum():.10g}")
        self.means = (centres + totals[:, 2:] / np.where(sizes > 0, sizes, 1)).round(
            _DIGITS
        ) + 0.0
        self.gain = float((sizes * (self.means - centres) ** 2).sum())
        self.outlook = self.wss - self.gain


def _iterate_until_converged(
    points: DataFrame,
    features: Sequence[str],
    steps: list[_LloydStep],
    tolerance: float,
) -> list[_LloydStep]:
    """Iterate each fit until it converges within ``tolerance`` or would leave a cluster empty."""

    def is_improving(step: _LloydStep) -> bool:
        return step.gain > (tolerance * step.wss if len(step.centres) > 1 else 0)

    latest_steps = dict(enumerate(steps))
    active_ids = [fit_id for fit_id, step in latest_steps.items() if is_improving(step)]
    for _ in range(MAX_ITERATIONS):
        if not active_ids:
            break
        next_steps = _run_lloyd_iteration(
            points, features, [latest_steps[fit_id].means for fit_id in active_ids]
        )
        valid_steps = {
            fit_id: step for fit_id, step in zip(active_ids, next_steps) if step.filled
        }
        latest_steps |= valid_steps
        active_ids = [
            fit_id for fit_id, step in valid_steps.items() if is_improving(step)
        ]
    if active_ids:
        _log.warning(
            "%d k-means fits still moved after %d iterations",
            len(active_ids),
            MAX_ITERATIONS,
        )
    return list(latest_steps.values())


def _run_lloyd_iteration(
    points: DataFrame, features: Sequence[str], centre_sets: list[np.ndarray]
) -> list[_LloydStep]:
    """Run one Lloyd iteration for every set of centres in a single scan of the points."""

    def compute_batch_sums(batch: pa.RecordBatch) -> np.ndarray:
        matrix = as_matrix(batch, features)
        return np.vstack(
            [_compute_cluster_sums(matrix, centres) for centres in centre_sets]
        )

    end_indices = np.cumsum([len(centres) for centres in centre_sets])
    features_df = points.selectExpr(*map(quote, features))
    totals = sum_over_batches(
        features_df, compute_batch_sums, (int(end_indices[-1]), len(features) + 2)
    )
    return [
        _LloydStep(centres, sums)
        for centres, sums in zip(centre_sets, np.split(totals, end_indices[:-1]))
    ]
