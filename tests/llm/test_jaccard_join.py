import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tallyard.llm.components import connected_components
from tallyard.llm.jaccard_join import drop_near_duplicates, jaccard_components
from tallyard.llm.part_enum import PartEnum
from tallyard.llm.queries import near_duplicate_groups
from tallyard.llm.ragged import Ragged, lengths_to_offsets
from tests.compare import simulate_large_tables, assert_same_rows, records
from tests.llm.samples import EDGE_CASE_TEXTS, generate_random_words, split_words


def find_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_jaccard_clusters(
    rows: list[tuple], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = [word.encode().lower() for word in split_words(text)]
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }

    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        )

    roots = find_connected_components(
        shingles,
        [
            (a, b)
            for a, b in combinations(shingles, 2)
            if is_similar(shingles[a], shingles[b])
        ],
    )
    return [(doc_id, len(shingles[doc_id]), roots[doc_id]) for doc_id, _ in rows]


def apply_random_edits(words: list[str], n_edits: int, rng: random.Random) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = generate_random_words(1, rng.random())
    return words


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(9, 10), Fraction(1)]
)
def test_sets_at_threshold_share_guaranteed_number_of_signatures(threshold):
    rng = np.random.default_rng(0)
    for union_size in [*range(1, 150), 500, 3001]:
        overlap = -(-union_size * threshold.numerator // threshold.denominator)
        for n_left_only in {0, (union_size - overlap) // 2}:
            elements = rng.integers(0, 2**64, union_size, np.uint64)
            left = elements[: n_left_only + overlap]
            right = elements[n_left_only:]
            sets = Ragged(
                np.concatenate([left, right]),
                lengths_to_offsets([len(left), len(right)]),
            )
            signatures = PartEnum(threshold).signatures(sets)
            a, b = np.flatnonzero(signatures.bands == signatures.bands[1])
            n_shared = len(
                np.intersect1d(signatures.keys.row(a), signatures.keys.row(b))
            )
            assert (
                n_shared >= max(signatures.certain[[a, b]])
                and min(signatures.certain) >= 1
            )


@pytest.mark.parametrize("links_per_shard", [300, 10_000])
def test_connected_components_of_chains_stars_and_cycles(table, links_per_shard):
    rng = random.Random(3)
    chain = rng.sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((3000, n) for n in range(100, 2000)),
        (7, 7),
        (None, 3),
    ]
    edges += [(rng.randrange(5000, 5060), rng.randrange(5000, 5060)) for _ in range(50)]
    valid_edges = [edge for edge in edges if None not in edge]
    roots = find_connected_components(
        {node for edge in valid_edges for node in edge}, valid_edges
    )
    actual = connected_components(
        table("x long, y long", edges).repartition(9), links_per_shard
    )
    assert_same_rows(
        actual, [(node, root) for node, root in roots.items() if node != root]
    )


@pytest.mark.parametrize(("width", "percent", "block_sets"), [(3, 90, 256), (5, 80, 3)])
def test_handles_edge_cases_and_clusters_near_threshold(
    spark, documents, width, percent, block_sets
):
    rng = random.Random(width)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One Two",
        "one\ntwo",
        "two one",
        "É",
        "é",
    ]
    boundary_words = generate_random_words(9 + width, 0)
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[: -(100 - percent) // 10]),
    ]
    for group_index, (size, n_variants, max_edits) in enumerate(
        [(100, 90, 3), (40, 20, 2), (900, 12, 25), (60_000, 2, 99)]
    ):
        base_words = generate_random_words(size, group_index + 1)
        texts += [
            " ".join(apply_random_edits(base_words, rng.randint(1, max_edits), rng))
            for _ in range(n_variants)
        ]
    shared_prefix = generate_random_words(80, 9)
    texts += [
        " ".join(shared_prefix + generate_random_words(size, size + 10))
        for size in range(3, 40)
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *list(enumerate(texts))[:20]]
    with simulate_large_tables(spark):
        actual = jaccard_components(
            documents([*rows, (None, "x")]), width, percent / 100, block_sets
        )
    assert_same_rows(actual, brute_force_jaccard_clusters(rows, width, percent))


def test_drop_near_duplicates_preserves_columns_and_keeps_min_id_of_large_cluster(
    documents,
):
    base_text = " ".join(generate_random_words(60, 1))
    rows = [(n, f"{base_text} tail{n // 2}") for n in range(1500)] + [
        (0, f"{base_text} tail0"),
        (-1, None),
        (-2, None),
    ]
    assert_same_rows(drop_near_duplicates(documents(rows)), documents(rows[-3:]))


def test_empty_input_returns_no_rows(documents):
    assert records(jaccard_components(documents([]))) == []


def test_query_matches_brute_force(spark, tiny_dir, stored_texts):
    assert_same_rows(
        near_duplicate_groups(spark, tiny_dir),
        brute_force_jaccard_clusters(list(stored_texts.items()), 3, 90),
    )
