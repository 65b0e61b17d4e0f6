"""Individual steps of the review analysis, for inspecting intermediate results."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tallyard.functions.categories import level_index
from tallyard.functions.strings import decode_text, split_key_value, trim_space
from tallyard.functions.text import remove_punctuation
from tallyard.operators.aggregates import count_by
from tallyard.operators.columns import cast_columns
from tallyard.operators.distributions import density
from tallyard.operators.filters import drop_nulls
from tallyard.operators.reshape import split_to_columns, split_to_rows
from tallyard.operators.sentiment import match_lexicon_words
from tallyard.operators.summaries import describe, summarize_numeric
from tallyard.operators.tokens import (
    expand_contractions,
    ngrams,
    remove_stopwords,
    replace_tokens,
)
from tallyard.operators.windows import with_group_count
from tallyard.plans.reviews import overview, tone, wording
from tallyard.plans.reviews.corpus import EXPORT_KEY_PATTERN, Corpus, read_word_lists
from tallyard.sources.tables import read_table

PARAGRAPH_BREAK_PATTERN = r"(?i)<br ?/?>|\n"


def export_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw export lines by field key, grouping lines without a key under null."""
    raw_lines = read_table(spark, data_dir, "review_dump")
    lines = raw_lines.select(trim_space(decode_text("raw_line")).alias("line"))
    key, _ = split_key_value("line", EXPORT_KEY_PATTERN)
    return count_by(lines.select(key.alias("key")), ["key"], "lines")


def numeric_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each review's score to a double (null if not numeric) and its time to a date."""
    reviews = read_table(spark, data_dir, "food_reviews")
    typed_reviews = cast_columns(reviews, {"score": "double", "review_time": "date"})
    return typed_reviews.selectExpr("review_id", "score", "review_time")


def score_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews by raw score value, including null."""
    return count_by(read_table(spark, data_dir, "food_reviews"), ["score"], "reviews")


def review_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's score band: high for five stars, low for one or two, otherwise null."""
    return Corpus.read(spark, data_dir).texts.selectExpr("review_id", "score", "band")


def reviews_with_product_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review with its product's total review count."""
    reviews = read_table(spark, data_dir, "food_reviews").select(
        "review_id", "product_id", "score"
    )
    return with_group_count(reviews, ["product_id"], "product_reviews")


def stars_by_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute descriptive statistics of star scores for highly reviewed and other products."""
    reviews = read_table(spark, data_dir, "food_reviews")
    stars = reviews.select(
        "product_id", level_index("score", overview.STAR_SCORES).alias("stars")
    )
    labelled = overview.with_popularity(stars.selectExpr("*", "1 AS reviews"))
    return describe(labelled, "stars", ["popularity"])


def length_violins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density of review length per star score, excluding length outliers."""
    lengths = overview.ordinary_lengths(Corpus.read(spark, data_dir).texts)
    return density(lengths, "word_count", ["score"])


def review_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split raw reviews into one row per paragraph, on the line breaks that cleaning removes."""
    texts = read_table(spark, data_dir, "food_reviews").select(
        "review_id", "review_text"
    )
    return split_to_rows(texts, "review_text", PARAGRAPH_BREAK_PATTERN, "paragraph_no")


def texts_in_long_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand contractions in the lightly cleaned texts."""
    corpus = Corpus.read(spark, data_dir)
    texts = corpus.texts.selectExpr("review_id", "clean_text AS text")
    contractions = read_word_lists(spark, data_dir).contractions
    return expand_contractions(texts, "review_id", "text", contractions, corpus.tasks)


def texts_without_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare texts for word extraction by expanding contractions and removing punctuation."""
    return texts_in_long_form(spark, data_dir).withColumn(
        "text", remove_punctuation("text")
    )


def token_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the token bigrams of each review."""
    return ngrams(Corpus.read(spark, data_dir).texts, "clean_text", 2, ["review_id"])


def base_form_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count token occurrences after lemmatization, including stop words."""
    corpus = Corpus.read(spark, data_dir)
    lemmas = read_word_lists(spark, data_dir).lemmas
    lemmatized_tokens = replace_tokens(corpus.tokens(), "token", lemmas, corpus.tasks)
    return count_by(lemmatized_tokens, ["token"], "uses")


def tokens_past_wide_stop_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens that are not in the extended stop word list."""
    word_lists = replace(read_word_lists(spark, data_dir), stop_list="stop_wide")
    corpus = Corpus.read(spark, data_dir)
    return remove_stopwords(
        corpus.tokens(), "token", word_lists.stop_words, corpus.tasks
    )


def uncleaned_leaders_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent words and phrases per score band, with no word list applied."""
    return wording.get_top_raw_terms_by_band(Corpus.read(spark, data_dir))


def leading_bigram_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent bigrams per score band, split into one column per word."""
    top_bigrams = wording.top_bigrams(
        Corpus.read(spark, data_dir), read_word_lists(spark, data_dir)
    )
    return split_to_columns(top_bigrams, "bigram", ["first_word", "second_word"], " ")


def polar_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's words that match the polarity lexicon, with their weights."""
    word_lists = read_word_lists(spark, data_dir)
    return match_lexicon_words(
        Corpus.read(spark, data_dir).words(word_lists), word_lists.polarity
    )


def _load_sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    word_lists = read_word_lists(spark, data_dir)
    return tone.unpivot_by_method(
        tone.compute_sentiment_scores(
            Corpus.read(spark, data_dir), word_lists, ["score"]
        )
    )


def sentiment_skim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the review coverage and score distribution of each sentiment method."""
    return summarize_numeric(
        _load_sentiment_scores(spark, data_dir), "sentiment", ["method"]
    )


def sentiment_violins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density of sentiment per method and star score."""
    scored_reviews = drop_nulls(_load_sentiment_scores(spark, data_dir), "score")
    return density(scored_reviews, "sentiment", ["method", "score"])
