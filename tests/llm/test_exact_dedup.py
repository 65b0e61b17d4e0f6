import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import substring

from tallyard.llm import exact_dedup
from tallyard.llm.exact_dedup import (
    Snapshot,
    add_snapshot,
    drop_exact_duplicates,
    duplicate_groups,
    find_exact_duplicates,
    prefilter_digests,
)
from tallyard.llm.fuse_filter import FuseFilter
from tallyard.llm.queries import exact_duplicate_groups
from tallyard.plans.definitions import sql_definition
from tests.compare import (
    simulate_large_tables,
    assert_same_rows,
    get_executed_plan,
    records,
)
from tests.llm.samples import EDGE_CASE_TEXTS, split_words


def brute_force_exact_dedup(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups["".join(split_words(text))].append((-len(text or ""), doc_id))
    return [
        (
            doc_id,
            min(group)[1],
            len(group),
            doc_id == min(group)[1],
            hashlib.sha256(key.encode()).hexdigest(),
        )
        for key, group in groups.items()
        for _, doc_id in group
    ]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 10, 1000, 200_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    keys, absent_keys = np.split(np.arange(size + 100_000, dtype=np.uint64), [size])
    fuse_filter = FuseFilter.of(np.tile(keys, 2))
    assert fuse_filter.may_contain(keys).all()
    assert fuse_filter.may_contain(absent_keys).mean() < 1.3 / 256
    assert len(fuse_filter.fingerprints) <= 1.2 * size + 400


def test_handles_edge_cases_ties_and_skew(spark, documents):
    texts = [
        *EDGE_CASE_TEXTS,
        "ab c",
        "a bc",
        "a bc",
        "😀 😀",
        "😀😀  ",
        "long " * 10**6,
        "long" * 10**6,
    ]
    rows = [*enumerate(texts + ["the same"] * 3000 + texts), (4, "x")]
    with simulate_large_tables(spark):
        actual = find_exact_duplicates(documents([*rows, (None, "x")]), batches=3)
    assert_same_rows(actual, brute_force_exact_dedup(rows))


def test_new_snapshot_is_prefiltered_and_can_replace_canonical_doc(
    spark, documents, tmp_path
):
    old_rows = [(i, f"text {i}") for i in range(300)]
    new_rows = [(1000 + i, f"text  {i}") for i in range(280, 2000)]
    add_snapshot(documents(old_rows), str(tmp_path / "0"), keys_per_filter=128)
    first = Snapshot.open(spark, str(tmp_path / "0"))
    second = add_snapshot(
        documents(new_rows), str(tmp_path / "1"), [first], keys_per_filter=128
    )
    assert (first.n_filters, second.number) == (3, 1)
    assert 20 <= prefilter_digests(second, first).count() < 45
    assert_same_rows(
        duplicate_groups([first, second]), brute_force_exact_dedup(old_rows + new_rows)
    )
    with simulate_large_tables(spark):
        plan = get_executed_plan(exact_dedup._find_snapshot_matches(first, second))
    assert (
        plan.count("Bucketed: true") == 2 and plan.count("hashpartitioning(digest") == 1
    )


def test_hash_collisions_across_snapshots_are_not_duplicates(documents, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "_digest", lambda content: substring(content, 1, 1).cast("binary")
    )
    actual = find_exact_duplicates(
        documents([(1, "apple"), (2, "bean"), (3, "app"), (4, "be an")])
    )
    assert {row.doc_id: row.keep_id for row in actual.collect()} == {
        1: 1,
        2: 4,
        3: 3,
        4: 4,
    }


def test_drop_exact_duplicates_preserves_columns_and_keeps_one_copy(documents):
    docs = documents(
        [(1, "a b"), (2, "a  b"), (2, "a  b"), (3, None), (4, ""), (None, "z")]
    )
    assert_same_rows(
        drop_exact_duplicates(docs, 1), documents([(2, "a  b"), (3, None)])
    )


def test_empty_input_returns_no_groups(documents):
    assert records(find_exact_duplicates(documents([]))) == []


def test_query_matches_reference_sql(spark, tiny_dir, corpus_db):
    expected = corpus_db.sql(sql_definition("exact_duplicate_groups"))
    assert_same_rows(exact_duplicate_groups(spark, tiny_dir), expected)
