import math
from collections import Counter

import numpy as np
import pytest

from tallyard.operators import sentiment, terms, tokens
from tallyard.operators.word_lists import WordLists
from tallyard.plans.definitions import sql_definition
from tallyard.plans.reviews import queries
from tallyard.sources.tables import SCHEMAS
from tallyard.sources.tables import SCHEMAS
from tests.compare import assert_same_rows, index_by_key

# The word lists and their weights are synthetic test data.
WORD_LIST_ENTRIES = [
    *[("stop_basic", word, None, None) for word in ("the", "not", "be")],
    ("contraction", "don't", "do not", None),
    ("lemma", "is", "be", None),
    ("lemma", "cats", "cat", None),
    ("lemma", "cat", "feline", None),
    ("lemma", "dogs", None, None),
    ("valence", "good", None, 2.0),
    ("valence", "bad", None, -2.0),
    ("valence", "no", None, -1.0),
    ("booster", "very", None, 0.293),
    *[("negator", word, None, None) for word in ("not", "never", "without")],
]
CORE_VALENCE_SUMS = {
    "good": 2,
    "very good": 2.293,
    "very x bad.": -2 - 0.293 * 0.95,
    "not very good": 2.293 * -0.74,
    "not x x x good": 2,
    "good but bad": 1 - 3,
    "good!!!!!! ??": 2 + 4 * 0.292 + 0.36,
    "bad????": -2.96,
    "good bad!": 0,
    "": 0,
}
PHRASES = [
    ("idiom", "bad ass", 1.5),
    ("idiom", "to die for", 3.0),
    ("hedge", "kind of", -0.293),
    ("emoticon", ":(", -1.9),
    ("emoticon", ":)", 2.0),
    ("emoticon", "<3", 1.9),
]
FULL_VALENCE_SUMS = {
    "GOOD food": 2.733,
    "GOOD FOOD": 2,
    "VERY bad": -2 - 0.293 - 0.733,
    "kind of good": 2 - 0.293,
    "To die for!": 3.292,
    "a bad ass snack": 1.5,
    "a bad assortment": -2,
    "ok :) <3 a:(": 2 + 1.9,
    "shouldn’t be good": -1.48,
    "never so good": 2.5,
    "without doubt good": 2,
    "least good": -1.48,
    "at least good": 2,
    "no good": -1.48,
    "no x or good": -1 - 1.48,
    "no x y good": -1 + 2,
}


@pytest.fixture(scope="module")
def lists(table) -> WordLists:
    return WordLists(table(SCHEMAS["word_lists"], WORD_LIST_ENTRIES))


@pytest.fixture
def docs(table):
    return lambda *texts: table("id int, text string", list(enumerate(texts)))


def test_ngrams_do_not_cross_document_boundaries(docs):
    actual = tokens.ngrams(docs("a b. c d", "e f", "", None), "text", 3, ["id"])
    assert_same_rows(actual, [(0, "a", "b", "c"), (0, "b", "c", "d")])


def test_word_positions_are_assigned_before_stop_word_removal(docs, lists):
    actual = tokens.extract_content_words(
        docs("cats don't is sugar-free dogs don’t"), "id", "text", lists
    )
    expected = [(1, "cat"), (2, "do"), (5, "sugarfree"), (6, "dogs"), (7, "dont")]
    assert_same_rows(actual.select("word_no", "word"), expected)


def test_bigrams_do_not_span_stop_words(docs, lists):
    actual = tokens.content_bigrams(docs("cats is the best cat"), "text", lists)
    assert_same_rows(actual, [("cat be",), ("best feline",)])


@pytest.mark.parametrize("others", [0, 1, tokens.MAX_INLINE_CONTRACTIONS])
def test_contractions_match_whole_tokens_for_any_lookup_size(docs, table, others):
    entries = [("don't", "do not"), *[(f"unused{n}", "x") for n in range(others)]]
    contractions = table("word string, replacement string", entries)
    texts = docs("don't,don't 'don't édon't 𝒜don't 😀don't2", "", None)
    expected = [(0, "do not,do not 'don't édon't 𝒜don't 😀do not2"), (1, ""), (2, None)]
    assert_same_rows(
        tokens.expand_contractions(texts, "id", "text", contractions), expected
    )


def test_term_associations_include_implicit_zero_counts(table):
    dense = np.random.default_rng(0).poisson(0.6, (40, 5))
    dense[:, 4] = 2
    entries = [
        (doc, str(term), int(n)) for (doc, term), n in np.ndenumerate(dense) if n
    ]
    counts = table("doc int, term string, uses bigint", entries)
    r = np.corrcoef(dense[:, :4].T)[0]
    cooccurrences = (dense[dense[:, 0] > 0] > 0).sum(axis=0)
    expected = [(str(term), r[term], cooccurrences[term]) for term in (1, 2, 3)]
    for target, rows in [("0", expected), ("4", [])]:
        sums = terms.compute_association_sums(counts, "doc", "term", target)
        assert_same_rows(
            terms.compute_term_associations(sums, "term", target, -1), rows
        )


def test_approx_frequent_terms_finds_heavy_hitters_in_long_tailed_data(spark):
    terms_df = spark.range(0, 200_000, 1, 3).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 50 = 1 THEN 'warm' ELSE string(id) END AS term"
    )
    exact = Counter(terms_df.toArrow()["term"].to_pylist())
    actual = index_by_key(
        terms.approx_frequent_terms(terms_df, "term", 0.01, 0.002), "term"
    )
    assert actual.keys() == {"hot", "warm"}
    for term, row in actual.items():
        assert row["total_uses"] == 200_000
        assert 0 <= exact[term] - row["uses"] <= 400


def test_approx_review_bigrams_are_within_error_bounds(spark, odd_dir, odd_db):
    exact = odd_db.sql(sql_definition("content_bigrams")).df().bigram.value_counts()
    total = exact.sum()
    actual = index_by_key(queries.approx_frequent_bigrams(spark, odd_dir), "bigram")
    assert set() < set(exact[exact >= 0.002 * total].index) <= actual.keys()
    for bigram, row in actual.items():
        assert row["total_uses"] == total
        assert exact[bigram] >= 0.001 * total
        assert abs(row["uses"] - exact[bigram]) <= 0.0005 * total


@pytest.mark.parametrize(
    "score, sums",
    [
        (sentiment.rule_sentiment, CORE_VALENCE_SUMS),
        (sentiment.full_rule_sentiment, CORE_VALENCE_SUMS | FULL_VALENCE_SUMS),
    ],
)
def test_rule_sentiment_matches_hand_computed_scores(table, docs, lists, score, sums):
    lists = WordLists(lists.table, phrases=table(SCHEMAS["phrase_lists"], PHRASES))
    actual = index_by_key(
        score(docs(*sums, None), ["id", "text"], "text", lists), "text"
    )
    expected = {
        text: pytest.approx(s / math.sqrt(s * s + 15)) for text, s in sums.items()
    }
    assert {text: row["compound"] for text, row in actual.items()} == expected | {
        None: None
    }


def test_punctuation_emphasis_boosts_dominant_polarity(docs, lists):
    scores = sentiment.rule_sentiment(
        docs("good x!", "good bad!", "...", None), ["id"], "text", lists
    )
    shares = sentiment.unpivot_sentiment_scores(scores, ["id"]).drop("sentiment")
    positive_doc_shares = [(0, 1, 0), (0, 2, 1 / 4.292), (0, 3, 3.292 / 4.292)]
    assert_same_rows(
        shares, [*positive_doc_shares, (1, 1, 0.5), (1, 2, 0), (1, 3, 0.5)]
    )


def test_full_rule_sentiment_increases_with_star_rating(spark, odd_dir, odd_db):
    scores = queries.review_rule_sentiment_full(spark, odd_dir).toPandas()
    reviews = (
        odd_db.table("food_reviews").df().merge(scores, on="review_id", validate="1:1")
    )
    assert len(reviews) == len(scores) == len(odd_db.table("food_reviews"))
    assert reviews.compound.isna().equals(reviews.review_text.isna())
    np.testing.assert_allclose(
        scores[list(sentiment.SENTIMENTS)].dropna().sum(axis=1), 1
    )
    means = reviews.groupby("score").compound.mean()
    assert means["1.0"] < means["3.0"] < means["5.0"]


def test_sentiment_uses_longest_match_among_caller_supplied_phrases(table, docs, lists):
    rows = [
        ("idiom", "tastes like", 0.0),
        ("idiom", "tastes like paper", -1.0),
        ("emoticon", "👍", 1.0),
    ]
    texts = docs("Tastes like paper.", "tastes like tea 👍", "in the red box")
    for phrases, expected in (
        (table(SCHEMAS["phrase_lists"], rows), [-0.25, 0.25, 0]),
        (None, [0] * 3),
    ):
        scores = sentiment.full_rule_sentiment(
            texts, ["id"], "text", WordLists(lists.table, phrases=phrases)
        )
        assert_same_rows(scores.select("id", "compound"), list(enumerate(expected)))


def test_every_short_review_is_scored(spark, odd_dir, odd_db):
    scores = queries.short_review_sentiment(spark, odd_dir).selectExpr(
        "review_id", "compound IS NULL AS missing"
    )
    assert_same_rows(
        scores,
        odd_db.sql(
            "SELECT review_id, review_text IS NULL AS missing FROM short_reviews"
        ),
    )
