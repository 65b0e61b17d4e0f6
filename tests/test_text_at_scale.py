"""Task count grows with review volume while task size stays bounded. Limits are scaled down here."""

import math
import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from tallyard.operators import terms, tokens, topics
from tallyard.operators.word_lists import WordLists
from tallyard.plans.reviews import corpus, extracts, jobs, queries
from tallyard.runtime.staging import stage
from tallyard.sources.tables import SCHEMAS
from tests.compare import simulate_large_tables, assert_same_rows, get_executed_plan

NUM_REVIEWS = 600
WORDS_PER_REVIEW = 5
REVIEWS_PER_TASK = 50
# Hash partitioning is only approximately uniform, so allow for some skew.
MAX_REVIEWS_PER_TASK = 2 * REVIEWS_PER_TASK
MAX_CELLS_PER_TASK = MAX_REVIEWS_PER_TASK * WORDS_PER_REVIEW
# Synthetic review texts.
TEXTS_BY_SCORE = {
    "5.0": "find green tea tea very good",
    "1.0": "stale black tea very bad bad",
}
WORD_LIST_ENTRIES = [
    ("lemma", "stale", "bad", None),
    ("stop_basic", "very", None, None),
]
ANY_KEY_PATTERN = r"\w+"


@pytest.fixture(scope="module")
def reviews_dir(data_dir_of) -> str:
    scored_texts = list(TEXTS_BY_SCORE.items()) * (NUM_REVIEWS // len(TEXTS_BY_SCORE))
    return data_dir_of(
        food_reviews=[
            {"review_id": review_id, "score": score, "review_text": text}
            for review_id, (score, text) in enumerate(scored_texts)
        ]
    )


@pytest.fixture
def reviews(spark, reviews_dir) -> corpus.Corpus:
    return corpus.Corpus.read(spark, reviews_dir)


@pytest.fixture(autouse=True)
def small_loads(monkeypatch) -> None:
    monkeypatch.setattr(corpus, "_TEXT_BYTES_PER_TASK", 36 * REVIEWS_PER_TASK)
    monkeypatch.setattr(terms, "_CELLS_PER_TASK", WORDS_PER_REVIEW * REVIEWS_PER_TASK)
    monkeypatch.setattr(topics, "_BLOCK_WORDS", (1, 6 * REVIEWS_PER_TASK))


def get_max_partition_rows(df: DataFrame) -> int:
    partition_ids = df.withColumn("task", spark_partition_id()).toPandas().task
    return partition_ids.value_counts().max()


def get_min_shuffle_partitions(df: DataFrame, key: str) -> int:
    """Return the smallest partition count among the plan's hash shuffles on ``key``."""
    return min(
        map(
            int,
            re.findall(
                rf"hashpartitioning\({key}#[^)]*, (\d+)\)", get_executed_plan(df)
            ),
        )
    )


def test_topic_model_steps_use_bounded_partitions(reviews):
    assert get_max_partition_rows(reviews.token_counts()) <= MAX_CELLS_PER_TASK
    counts_df = stage(reviews.token_counts())
    vocabulary_df = stage(terms.build_vocabulary(counts_df, "token"))
    matrix_df = terms.build_document_term_matrix(
        counts_df, vocabulary_df, "review_id", "token"
    )
    assert get_max_partition_rows(matrix_df) <= MAX_REVIEWS_PER_TASK
    model = topics.TopicModel(
        stage(matrix_df), vocabulary_df, "review_id", 2, seed=1, max_scans=1
    )
    assert get_max_partition_rows(model.mixes()) <= MAX_REVIEWS_PER_TASK


def test_associations_sort_computed_and_staged_counts_in_bounded_partitions(
    spark, reviews, reviews_dir
):
    word_lists = corpus.read_word_lists(spark, reviews_dir)
    staged_df = stage(reviews.word_counts(word_lists, ["band"]))
    associated_words = ("green", "tea", "good")
    for actual_df in (
        queries.review_term_associations(spark, reviews_dir),
        jobs._build_report_tables(reviews, staged_df, word_lists)["associations"](),
    ):
        assert_same_rows(
            actual_df,
            [("all", word, 1.0, NUM_REVIEWS // 2) for word in associated_words],
        )
    for counts_df in (
        reviews.word_counts(word_lists),
        terms.repartition_by_document(staged_df, "review_id"),
    ):
        sums_df = terms.compute_association_sums(counts_df, "review_id", "word", "find")
        assert (
            get_min_shuffle_partitions(sums_df, "review_id")
            >= NUM_REVIEWS / REVIEWS_PER_TASK
        )


def test_tf_idf_joins_large_vocabulary_in_bounded_partitions(spark, table):
    term_counts = [
        (doc_id, str((doc_id + offset) % NUM_REVIEWS), 1)
        for doc_id in range(NUM_REVIEWS)
        for offset in range(WORDS_PER_REVIEW)
    ]
    tf = 1 / WORDS_PER_REVIEW
    idf = math.log(NUM_REVIEWS / WORDS_PER_REVIEW)
    with simulate_large_tables(spark):
        tf_idf_df = terms.tf_idf(
            table("doc int, term string, uses bigint", term_counts), "doc", "term"
        )
        assert get_max_partition_rows(tf_idf_df) <= MAX_CELLS_PER_TASK
        assert_same_rows(tf_idf_df, [(*row, tf, idf, tf * idf) for row in term_counts])


def test_topic_mixtures_join_reviews_in_bounded_partitions(spark, reviews_dir):
    mixtures_df = queries.review_topic_mix(spark, reviews_dir)
    assert (
        get_min_shuffle_partitions(mixtures_df, "review_id")
        >= NUM_REVIEWS / REVIEWS_PER_TASK
    )
    assert_same_rows(
        mixtures_df.select("review_id", "word_uses"),
        [(n, 6) for n in range(NUM_REVIEWS)],
    )


def test_frequent_words_are_counted_in_bounded_partitions(spark, reviews, reviews_dir):
    counts_df = reviews.word_counts(
        corpus.read_word_lists(spark, reviews_dir), ["band"]
    )
    assert get_max_partition_rows(counts_df) <= MAX_CELLS_PER_TASK
    once_per_review = [
        ("low", word, 300, 300) for word in ("stale", "black", "tea", "very")
    ]
    twice_per_review = [("high", "tea", 600, 300), ("low", "bad", 600, 300)]
    assert_same_rows(
        queries.review_frequent_terms(spark, reviews_dir),
        [*once_per_review, *twice_per_review],
    )


@pytest.mark.parametrize("others", [0, tokens.MAX_INLINE_CONTRACTIONS])
def test_word_counts_join_large_word_lists_in_bounded_partitions(
    spark, table, reviews, others
):
    unused_entries = [("contraction", f"unused{n}", "x", None) for n in range(others)]
    word_lists = WordLists(
        table(SCHEMAS["word_lists"], [*WORD_LIST_ENTRIES, *unused_entries])
    )
    expected_counts = [
        {"find": 1, "green": 1, "tea": 2, "good": 1},
        {"black": 1, "tea": 1, "bad": 3},
    ]
    with simulate_large_tables(spark):
        counts_df = reviews.word_counts(word_lists)
        assert (
            get_min_shuffle_partitions(counts_df, ANY_KEY_PATTERN)
            >= NUM_REVIEWS / REVIEWS_PER_TASK
        )
        assert get_max_partition_rows(counts_df) <= MAX_CELLS_PER_TASK
        assert_same_rows(
            counts_df,
            [
                (n, *item)
                for n in range(NUM_REVIEWS)
                for item in expected_counts[n % 2].items()
            ],
        )


def test_small_word_list_joins_do_not_shuffle_words(table, reviews):
    counts_df = reviews.word_counts(
        WordLists(table(SCHEMAS["word_lists"], WORD_LIST_ENTRIES))
    )
    post_explode_plan, pre_explode_plan = get_executed_plan(counts_df).split(
        "Generate posexplode"
    )
    assert "hashpartitioning" not in post_explode_plan
    assert pre_explode_plan.count("hashpartitioning") == 1


def test_unaggregated_words_join_large_word_lists_in_bounded_partitions(
    spark, table, reviews, reviews_dir
):
    word_lists = WordLists(table(SCHEMAS["word_lists"], WORD_LIST_ENTRIES))
    with simulate_large_tables(spark):
        for cleaned_df in (
            reviews.words(word_lists),
            reviews.bigrams(word_lists),
            extracts.tokens_past_wide_stop_list(spark, reviews_dir),
        ):
            assert (
                get_min_shuffle_partitions(cleaned_df, ANY_KEY_PATTERN)
                >= NUM_REVIEWS / REVIEWS_PER_TASK
            )


def test_document_term_matrix_joins_large_vocabulary_in_bounded_partitions(
    spark, reviews
):
    counts_df = stage(reviews.token_counts())
    vocabulary_df = stage(terms.build_vocabulary(counts_df, "token"))
    expected_vectors = [
        ([0, 2, 4, 5, 6], [2, 1, 1, 1, 1]),
        ([0, 1, 2, 3, 7], [1, 2, 1, 1, 1]),
    ]
    with simulate_large_tables(spark):
        matrix_df = terms.build_document_term_matrix(
            counts_df, vocabulary_df, "review_id", "token"
        )
        assert (
            get_min_shuffle_partitions(matrix_df, "token")
            >= NUM_REVIEWS / REVIEWS_PER_TASK
        )
        assert_same_rows(
            matrix_df, [(n, *expected_vectors[n % 2]) for n in range(NUM_REVIEWS)]
        )


def test_report_computes_polarity_from_staged_counts(table, reviews):
    # Synthetic polarity weights.
    entries = [("polarity", "bad", None, -2.0), ("polarity", "stale", None, -0.5)]
    word_lists = WordLists(table(SCHEMAS["word_lists"], entries))
    counts_df = stage(reviews.word_counts(word_lists))
    sentiment_df = jobs._build_report_tables(reviews, counts_df, word_lists)[
        "sentiment"
    ]()
    assert set(counts_df.inputFiles()) <= set(sentiment_df.inputFiles())
    expected = [(n, -1.5 if n % 2 else None) for n in range(NUM_REVIEWS)]
    assert_same_rows(sentiment_df.select("review_id", "mean_polarity"), expected)
