"""Rule-based and lexicon-based review sentiment, and its relation to star score and length."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.operators.columns import column_names, map_columns
from tallyard.operators.distributions import box_stats, histogram
from tallyard.operators.filters import drop_nulls
from tallyard.operators.reshape import pivot_longer, union_with_label
from tallyard.operators.sentiment import (
    match_lexicon_words,
    score_lexicon_sentiment,
    rule_sentiment,
)
from tallyard.operators.smoothing import fit_loess
from tallyard.operators.terms import explode_term_counts
from tallyard.operators.word_lists import WordLists
from tallyard.plans.reviews.corpus import Corpus
from tallyard.plans.reviews.overview import drop_length_outliers

SENTIMENT_DIGITS = 9


def compute_rule_scores(
    corpus: Corpus, word_lists: WordLists, keep: Sequence[str] = ()
) -> DataFrame:
    """Compute rule-based sentiment scores for each review.

    Uses the lightly cleaned text because the rules depend on context.
    """
    return rule_sentiment(corpus.texts, ["review_id", *keep], "clean_text", word_lists)


def compute_lexicon_scores(
    corpus: Corpus, word_lists: WordLists, keep: Sequence[str] = ()
) -> DataFrame:
    """Compute the mean polarity of each review with at least one cleaned word in the lexicon."""
    return score_lexicon_sentiment(
        corpus.words(word_lists, keep), ["review_id", *keep], word_lists.polarity
    )


def compute_sentiment_scores(
    corpus: Corpus,
    word_lists: WordLists,
    keep: Sequence[str],
    word_counts: DataFrame | None = None,
) -> DataFrame:
    """Return one row per review with ``compound`` and ``mean_polarity``; either may be null.

    Pass precomputed ``word_counts`` to avoid extracting the corpus's words again.
    """
    rule_scores = compute_rule_scores(corpus, word_lists, keep).selectExpr(
        "review_id", *keep, "compound"
    )
    words = (
        corpus.words(word_lists)
        if word_counts is None
        else explode_term_counts(word_counts)
    )
    lexicon_scores = score_lexicon_sentiment(words, ["review_id"], word_lists.polarity)
    return rule_scores.join(
        lexicon_scores.select("review_id", "mean_polarity"), "review_id", "left"
    )


def unpivot_by_method(scores: DataFrame) -> DataFrame:
    """Unpivot the output of ``compute_sentiment_scores`` into ``method`` and ``sentiment``."""
    renamed_scores = scores.withColumnsRenamed(
        {"compound": "rule", "mean_polarity": "lexicon"}
    )
    return pivot_longer(renamed_scores, ["rule", "lexicon"], "method", "sentiment")


def compute_method_histograms(corpus: Corpus, word_lists: WordLists) -> DataFrame:
    """Compute histograms of rule-based review scores and of matched word polarities."""
    matches = match_lexicon_words(corpus.words(word_lists), word_lists.polarity)
    sentiment_by_method = {
        "rule": compute_rule_scores(corpus, word_lists).selectExpr(
            "compound AS sentiment"
        ),
        "lexicon": matches.selectExpr("weight AS sentiment"),
    }
    bins = histogram(
        union_with_label("method", sentiment_by_method), "sentiment", by=["method"]
    )
    return _round_scores(bins, ["bin_low", "bin_high"])


def compute_sentiment_box_stats(scores: DataFrame) -> DataFrame:
    """Compute box-plot statistics of sentiment per method and star score."""
    stats = box_stats(
        unpivot_by_method(drop_nulls(scores, "score")), "sentiment", ["method", "score"]
    )
    return _round_scores(
        stats, column_names(stats, kind="numeric", exclude=["n", "outliers"])
    )


def fit_length_curves(scores: DataFrame) -> DataFrame:
    """Fit LOESS curves of sentiment by ``word_count`` per method, excluding length outliers."""
    return fit_loess(
        unpivot_by_method(drop_length_outliers(scores)),
        "word_count",
        "sentiment",
        ["method"],
    )


def _round_scores(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return map_columns(df, columns, lambda value: F.round(value, SENTIMENT_DIGITS))
