import random

import pytest

from tallyard.llm.queries import repeated_passage_report
from tallyard.llm.substring_dedup import greedy_factors, remove_repeated_passages
from tallyard.plans.definitions import sql_definition
from tests.compare import simulate_large_tables, assert_same_rows, records
from tests.llm.samples import EDGE_CASE_TEXTS, generate_random_words, split_words


def brute_force_substring_dedup(rows: list[tuple], window_size: int) -> list[tuple]:
    def enumerate_windows(words: list[str]):
        return enumerate(zip(*(words[shift:] for shift in range(window_size))))

    first_doc_by_passage, result = {}, []
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        words, removed_positions = split_words(text), set()
        for start, passage in enumerate_windows(words):
            if first_doc_by_passage.setdefault(passage, doc_id) < doc_id:
                removed_positions.update(range(start, start + window_size))
        starts = sorted(
            pos for pos in removed_positions if pos - 1 not in removed_positions
        )
        ends = sorted(
            pos + 1 for pos in removed_positions if pos + 1 not in removed_positions
        )
        spans = [{"start": start, "end": end} for start, end in zip(starts, ends)]
        deduped_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        result.append((doc_id, len(words), len(removed_positions), spans, deduped_text))
    return result


def test_greedy_factors_finds_window_spanning_factor_boundary():
    assert list(greedy_factors("abcdefxg", "abcde-def-fx", list(range(6)), 3)) == [
        (0, 5),
        (3, 6),
    ]


def test_greedy_factors_returns_longest_match_and_skips_false_positives():
    assert list(greedy_factors("zabcde", "abc-abcde", [0, 1, 2, 3], 3)) == [(1, 6)]


@pytest.mark.parametrize(("window", "block_windows"), [(13, 512), (4, 5)])
def test_matches_brute_force_on_edge_cases_and_skewed_passages(
    spark, documents, window, block_windows
):
    rng = random.Random(window)
    source_words = generate_random_words(400 * block_windows, 1)
    hot_passage = generate_random_words(60, 2)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        " ".join(source_words),
        "\n".join(source_words[7:]),
        "la " * 3000,
        "la " * 20,
    ]
    texts += [
        " ".join(generate_random_words(150, seed, vocabulary=2 + 12 // window))
        for seed in range(40)
    ]
    texts += [
        " ".join(generate_random_words(20, 99) * 3),
        " ".join(hot_passage).upper(),
    ]
    for seed in range(300):
        start = rng.randrange(len(source_words))
        size = rng.randrange(window - 2, 3 * window)
        texts.append(
            "  ".join(
                source_words[start : start + size]
                + generate_random_words(seed % 5, seed + 100)
                + hot_passage
            )
        )
    rng.shuffle(texts)
    rows = [
        *enumerate(texts, -5),
        *list(enumerate(texts, -5))[:30],
        (400, "a b c"),
        (400, texts[9]),
    ]
    with simulate_large_tables(spark):
        deduped_df = remove_repeated_passages(
            documents([*rows, (None, "x")]), window, block_windows
        )
        assert_same_rows(deduped_df, brute_force_substring_dedup(rows, window))


def test_empty_input_returns_no_rows(documents):
    assert records(remove_repeated_passages(documents([]))) == []


def test_query_matches_sql_definition(spark, tiny_dir, corpus_db):
    expected = corpus_db.sql(sql_definition("repeated_passage_report"))
    assert_same_rows(repeated_passage_report(spark, tiny_dir), expected)
