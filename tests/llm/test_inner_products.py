import math

import numpy as np
import pyarrow as pa
import pytest

from tallyard.llm import inner_products
from tallyard.llm.inner_products import top_inner_products
from tallyard.llm.queries import nearest_embeddings
from tallyard.plans.definitions import sql_definition
from tests.compare import assert_same_rows, records


def brute_force_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    def clamped_dot(left: list, right: list):
        return min(max(sum(a * b for a, b in zip(left, right)), -(2**63)), 2**63 - 1)

    result = []
    for query_id, query in queries:
        ranked = sorted(
            (-clamped_dot(query, vec), vec_id)
            for vec_id, vec in candidates
            if vec_id != query_id
        )
        result += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return result


@pytest.mark.parametrize("kind", ["long", "double"])
def test_matches_brute_force_across_multiple_bands_and_blocks(table, kind):
    rng = np.random.default_rng(1)
    matrix = (
        rng.normal(size=(900, 12))
        * 0.7 ** np.arange(12)
        * rng.lognormal(3, 1, (900, 1))
    )
    matrix[::3] = matrix[0]
    rows = list(
        enumerate(
            (matrix.astype(int) if kind == "long" else matrix.round() / 8).tolist()
        )
    )
    vectors = table(f"vec_id long, embedding array<{kind}>", rows)
    actual = top_inner_products(
        vectors.where("vec_id % 4 = 0"), vectors, 5, block_components=1200
    )
    assert_same_rows(actual, brute_force_top_k(rows[::4], rows, 5))


def test_handles_edge_case_vectors(table):
    valid_rows = [
        (1, [1, 0]),
        (2, [1, 0]),
        (3, [0, 0]),
        (4, []),
        (5, [-3]),
        (6, [2, 1, 9]),
    ]
    valid_rows += [(7, [2**40, 1]), (8, [2**40, 2]), (9, [2**20 + 1, 3])]
    rows = [*valid_rows, valid_rows[0], (10, None), (11, [1, None]), (None, [5, 5])]
    vectors = table(
        "vec_id long, embedding array<long>, score int, id int",
        [(*row, 0, 0) for row in rows],
    )
    for k, block_components in ((20, 1 << 20), (2, 6)):
        actual = top_inner_products(
            vectors, vectors, k, block_components=block_components
        )
        assert_same_rows(actual, brute_force_top_k(valid_rows, valid_rows, k))


def test_skips_non_finite_vectors_and_handles_empty_inputs(table):
    rows = [(1, [1.0]), (2, [math.nan]), (3, [math.inf]), (4, [-2.0])]
    vectors = table("vec_id long, embedding array<float>", rows)
    assert_same_rows(
        top_inner_products(vectors, vectors), [(1, 1, 4, -2.0), (4, 1, 1, -2.0)]
    )
    assert records(top_inner_products(vectors, vectors.limit(0))) == []
    assert (
        records(top_inner_products(vectors.limit(0), vectors, block_components=1)) == []
    )


def test_bounds_prune_most_exact_score_computations(monkeypatch):
    rng = np.random.default_rng(2)
    matrix = (
        rng.normal(size=(5050, 16))
        * 0.6 ** np.arange(16)
        * rng.lognormal(0, 0.5, (5050, 1))
    )
    lower_bounds = [-math.inf] * 50 + [None] * 5000
    norms = np.linalg.norm(matrix, axis=1)
    block = pa.table(
        {
            "id": np.arange(5050),
            "vector": list(matrix),
            "length": norms,
            "floor": lower_bounds,
        }
    )
    scored_counts = []
    original_scorer = inner_products._exact_scores
    monkeypatch.setattr(
        inner_products,
        "_exact_scores",
        lambda *args: scored_counts.append(len(args[2])) or original_scorer(*args),
    )
    assert len(inner_products._search_block(block, np.eye(16), 4, 10, True)) == 500
    assert sum(scored_counts) < 0.02 * 50 * 5000


def test_query_matches_reference_sql(spark, tiny_dir, corpus_db):
    expected = corpus_db.sql(sql_definition("nearest_embeddings"))
    assert_same_rows(nearest_embeddings(spark, tiny_dir), expected)
