"""Exact top-k maximum inner product search, based on FEXIPRO (Li et al., 2017).

Candidates are range-partitioned into bands by descending L2 norm, and queries are partitioned into
blocks. Each task scans one band for one block and prunes candidates that cannot reach a query's
threshold (its current k-th best score), using two upper bounds:

- the product of the two norms, which terminates the scan early for that query;
- the partial inner product over the leading dimensions, after rotating onto the candidates'
  singular vectors, plus the product of the two residual norms (Cauchy-Schwarz).

The remaining pairs are scored from the original vectors, so rounding error in the rotation does not
affect the results. The band with the largest norms is searched first, and its scores are used to
prune queries and candidates from the remaining tasks before the shuffle.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    from_json,
    lit,
    row_number,
    sequence,
    size,
    spark_partition_id,
    when,
)
from pyspark.sql.types import IntegralType

from tallyard.functions.names import column
from tallyard.llm.corpus import hint_shuffle_join
from tallyard.llm.ragged import is_run_start, concat_ranges
from tallyard.operators.arrays import group_by_partition_id, sum_over_batches
from tallyard.runtime.staging import stage

BLOCK_COMPONENTS = 1 << 20

# Fraction of the candidates' spectral energy covered by the partial inner product's dimensions.
_LEADING_ENERGY = 0.75
# Slack added to upper bounds, relative to the product of the norms. Far exceeds any rounding error.
_TOLERANCE = 1e-9
_TILE_ROWS = 1024
_COMPONENTS_PER_STEP = 1 << 19


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    exclude_self: bool = True,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return each query's top ``k`` matches: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    If both inputs have integer vectors, the score is an exact long, clamped on overflow; otherwise
    it is a double. Ties are broken by the smaller id. Rows with a null id, a null vector, or a null
    or non-finite component are dropped. Shorter and empty vectors are zero-padded. Duplicate ids
    count once, with their highest score. Other columns are ignored, and the result is empty if
    either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    element_types = (
        df.schema[vector_column].dataType.elementType for df in (queries, candidates)
    )
    numeric_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    queries, candidates = (
        stage(_select_valid_vectors(df, id_column, vector_column, numeric_type))
        for df in (queries, candidates)
    )
    n_dims = queries.union(candidates).agg(F.max(size("vector"))).first()[0] or 1
    rotation, leading_dims = _singular_vectors(candidates, n_dims)
    rows_per_block = max(block_components // n_dims, 1)

    def search(task: pa.Table) -> pa.Table:
        return _search_block(task, rotation, leading_dims, k, exclude_self)

    def score_blocks(
        query_df: DataFrame, candidate_df: DataFrame, n_bands: int, n_blocks: int
    ) -> DataFrame:
        combined = query_df.unionByName(candidate_df, allowMissingColumns=True)
        tasks = combined.withColumn("task", expr(f"band * {n_blocks} + block")).drop(
            "band", "block"
        )
        schema = f"query_id long, vec_id long, score {numeric_type}"
        return group_by_partition_id(tasks, "task", n_bands * n_blocks).applyInArrow(
            search, schema
        )

    banded, neg_max_norms = _assign_blocks(
        candidates, -col("length"), rows_per_block, "band"
    )
    n_blocks = max(math.ceil(queries.count() / rows_per_block), 1)
    first_pass_queries = queries.selectExpr(
        "*",
        "0 AS band",
        f"int(pmod(xxhash64(id), {n_blocks})) AS block",
        "double('-inf') AS floor",
    )
    matches = stage(
        score_blocks(
            first_pass_queries,
            banded.where("band = 0").withColumn("block", _explode_range(0, n_blocks)),
            1,
            n_blocks,
        )
    )

    if len(neg_max_norms) > 1:
        thresholds = (
            _rank_top_k(matches, k)
            .where(f"rank = {k}")
            .selectExpr("query_id AS id", "double(score) AS floor")
        )
        query_df = queries.join(hint_shuffle_join(thresholds), "id", "left").fillna(
            -math.inf, "floor"
        )
        # The minimum norm a candidate needs to reach the query's threshold.
        required_norm = expr(
            f"greatest(try_divide(floor, length) * (1 - {_TOLERANCE}), 0)"
        )
        query_df, min_required_norms = _assign_blocks(
            query_df, required_norm, rows_per_block, "block"
        )
        query_df = query_df.withColumn(
            "band", _explode_range(1, _count_up_to(neg_max_norms, -required_norm))
        )
        n_eligible_blocks = _count_up_to(min_required_norms, col("length"))
        candidate_df = banded.where("band > 0").withColumn(
            "block", _explode_range(0, n_eligible_blocks)
        )
        matches = matches.union(
            score_blocks(
                query_df,
                candidate_df,
                len(neg_max_norms),
                max(len(min_required_norms), 1),
            )
        )
    return _rank_top_k(matches, k)


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str, number: str
) -> DataFrame:
    typed = df.select(
        column(id_column).cast("long").alias("id"),
        column(vector_column).cast(f"array<{number}>").alias("vector"),
    )
    # Null, infinite and NaN components propagate to the norm, so one filter drops them all.
    norm = expr(
        "sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * double(x)))"
    )
    return typed.withColumn("length", norm).where(
        "id IS NOT NULL AND length < double('inf')"
    )


def _singular_vectors(candidates: DataFrame, n_dims: int) -> tuple[np.ndarray, int]:
    """Return the right singular vectors and the number of leading dimensions.

    The vectors are the columns of the matrix, ordered by descending singular value.
    """

    def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
        vectors = _to_matrix(batch["vector"], n_dims).astype(np.float64)
        return vectors.T @ vectors

    rotation, energy, _ = np.linalg.svd(
        sum_over_batches(
            candidates.select("vector"), compute_gram_matrix, (n_dims, n_dims)
        )
    )
    return (
        rotation,
        int(np.searchsorted(np.cumsum(energy), _LEADING_ENERGY * energy.sum())) + 1,
    )


def _assign_blocks(
    df: DataFrame, key: Column, rows: int, name: str
) -> tuple[DataFrame, list[float]]:
    """Range-partition by ascending ``key`` into blocks of about ``rows`` rows.

    Return the DataFrame with the block id in column ``name``, and each block's minimum key.
    """
    n_blocks = max(math.ceil(df.count() / rows), 1)
    partitioned = stage(
        df.repartitionByRange(n_blocks, key, "id").withColumn(
            name, spark_partition_id()
        )
    )
    min_keys = dict(partitioned.groupBy(name).agg(F.min(key)).collect())
    lower_bounds = [
        min_keys.get(block, math.inf) for block in range(max(min_keys, default=-1) + 1)
    ]
    return partitioned, np.minimum.accumulate(lower_bounds[::-1])[::-1].tolist()


def _count_up_to(ascending: list[float], limit: Column) -> Column:
    values = from_json(lit(str(ascending)), "array<double>")
    return size(F.filter(values, lambda value: value <= limit))


def _explode_range(start: int, end: Column | int) -> Column:
    """Generate one row per integer from ``start`` (inclusive) to ``end`` (exclusive)."""
    return explode(when(lit(end) > start, sequence(lit(start), lit(end) - 1)))


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    deduplicated = matches.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    ranked = deduplicated.withColumn("rank", row_number().over(rank_window)).where(
        f"rank <= {k}"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, n_dims: int) -> np.ndarray:
    values = pc.list_flatten(vectors).to_numpy()
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), n_dims), values.dtype)
    matrix[np.arange(n_dims) < lengths[:, None]] = values
    return matrix


class _Side(NamedTuple):
    """The query or candidate vectors of one task, sorted by descending norm."""

    ids: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray
    # Each row holds the leading rotated coordinates, the residual norm and a tolerance term. The
    # inner product of two rows is an upper bound on the inner product of the original vectors.
    outlines: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, rotation: np.ndarray, leading_dims: int) -> "_Side":
        vectors = _to_matrix(rows["vector"], len(rotation))
        norms = rows["length"].to_numpy()
        rotated = vectors.astype(np.float64) @ rotation
        residual_norms = np.linalg.norm(rotated[:, leading_dims:], axis=1)
        bound_vectors = np.column_stack(
            [rotated[:, :leading_dims], residual_norms, math.sqrt(_TOLERANCE) * norms]
        )
        return cls(rows["id"].to_numpy(), vectors, norms, bound_vectors)


def _search_block(
    task: pa.Table, rotation: np.ndarray, leading_dims: int, k: int, exclude_self: bool
) -> pa.Table:
    task = task.sort_by([("length", "descending")])
    query_rows = task.filter(task["floor"].is_valid())
    band = _Side.of(task.filter(task["floor"].is_null()), rotation, leading_dims)
    tile_results = []
    for start in range(0, max(len(query_rows), 1), _TILE_ROWS):
        tile = query_rows[start : start + _TILE_ROWS]
        queries = _Side.of(tile, rotation, leading_dims)
        query_idx, ids, scores = _scan(
            queries, tile["floor"].to_numpy().copy(), band, k, exclude_self
        )
        tile_results.append(
            pa.table(
                {"query_id": queries.ids[query_idx], "vec_id": ids, "score": scores}
            )
        )
    return pa.concat_tables(tile_results)


def _scan(
    queries: _Side, thresholds: np.ndarray, band: _Side, k: int, exclude_self: bool
) -> list[np.ndarray]:
    """Return each query's top matches in the band as query indices, candidate ids and scores."""
    top_k = [
        np.empty(0, np.int64),
        np.empty(0, np.int64),
        np.empty(0, band.vectors.dtype),
    ]
    start = 0
    while start < len(band.ids):
        active_queries = np.flatnonzero(
            queries.lengths * band.lengths[start] * (1 + _TOLERANCE) >= thresholds
        )
        if not len(active_queries):
            break
        # Start with small steps so that the thresholds rise before many pairs are evaluated.
        end = start + min(max(start, 2 * k), _TILE_ROWS)
        upper_bounds = queries.outlines[active_queries] @ band.outlines[start:end].T
        query_idx, candidate_idx = np.nonzero(
            upper_bounds >= thresholds[active_queries, None]
        )
        query_idx, candidate_idx = active_queries[query_idx], candidate_idx + start
        scores = _exact_scores(queries, band, query_idx, candidate_idx)
        ids = band.ids[candidate_idx]
        is_match = (scores >= thresholds[query_idx]) & ~(
            exclude_self & (ids == queries.ids[query_idx])
        )
        merged = (
            np.append(old, new[is_match])
            for old, new in zip(top_k, (query_idx, ids, scores))
        )
        *top_k, ranks = _top_k_per_query(*merged, k)
        thresholds[top_k[0][ranks == k - 1]] = top_k[2][ranks == k - 1]
        start = end
    return top_k


def _exact_scores(
    queries: _Side, band: _Side, query: np.ndarray, candidate: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(query), band.vectors.dtype)
    step = max(_COMPONENTS_PER_STEP // band.vectors.shape[1], 1)
    for start in range(0, len(query), step):
        pairs = slice(start, start + step)
        scores[pairs] = np.einsum(
            "ij,ij->i", queries.vectors[query[pairs]], band.vectors[candidate[pairs]]
        )
    if scores.dtype == np.int64:
        for pair in np.flatnonzero(
            queries.lengths[query] * band.lengths[candidate] >= 2.0**62
        ):
            exact_score = math.sumprod(
                queries.vectors[query[pair]].tolist(),
                band.vectors[candidate[pair]].tolist(),
            )
            scores[pair] = min(max(exact_score, -(2**63)), 2**63 - 1)
    return scores


def _top_k_per_query(
    query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the top ``k`` distinct ids for each query, with their scores and 0-based ranks."""
    pair_order = np.lexsort((scores, ids, query))[::-1]
    unique_idx = pair_order[is_run_start(query[pair_order], ids[pair_order])]
    # ``unique_idx`` is in descending id order, so a stable sort, reversed, breaks ties by lower id.
    order = unique_idx[np.lexsort((scores[unique_idx], -query[unique_idx]))][::-1]
    ranks = concat_ranges(0, np.bincount(query[order]))
    top_idx = order[ranks < k]
    return query[top_idx], ids[top_idx], scores[top_idx], ranks[ranks < k]
