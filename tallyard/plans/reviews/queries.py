"""Analytical queries over the reviews in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.functions.names import named_sql_exprs
from tallyard.functions.text import strip_markup
from tallyard.operators.profiles import summarize_table, summarize_text_columns
from tallyard.operators.sampling import sample_n
from tallyard.operators.sentiment import full_rule_sentiment, unpivot_sentiment_scores
from tallyard.operators.terms import (
    approx_frequent_terms,
    repartition_by_document,
    tf_idf,
)
from tallyard.plans.reviews import overview, tone, wording
from tallyard.plans.reviews.corpus import (
    SEED,
    Corpus,
    expand_score_bands,
    read_lists_with_phrases,
    read_word_lists,
    with_pseudonyms,
)
from tallyard.runtime.sizing import repartition_if_needed
from tallyard.runtime.staging import stage
from tallyard.sources.tables import read_table

SAMPLE_SIZE = 10_000
TEXT_COLUMNS = ("product_id", "user_id", "score", "review_text")
COMMON_BIGRAM_SHARE = 0.002
COMMON_BIGRAM_ERROR = 0.0001


def review_pseudonymize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the reviews' product and user IDs with randomly assigned sequential codes."""
    return with_pseudonyms(read_table(spark, data_dir, "food_reviews"))


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of exactly 10,000 reviews."""
    reviews = read_table(spark, data_dir, "food_reviews").selectExpr(
        "review_id", *TEXT_COLUMNS
    )
    return sample_n(reviews, SAMPLE_SIZE, "review_id", SEED)


def review_table_skim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the text columns: completeness, lengths, and distinct and most common values."""
    reviews = read_table(spark, data_dir, "food_reviews")
    return summarize_text_columns(reviews, TEXT_COLUMNS, free_text=["review_text"])


def review_scored_table_skim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the reviews' text and numeric columns, overall and per score band."""
    corpus = Corpus.read(spark, data_dir)
    scores = tone.compute_rule_scores(corpus, read_word_lists(spark, data_dir))
    reviews = overview.with_popularity(corpus.texts.selectExpr("*", "1 AS reviews"))
    measure_cols = ("popularity", "product_reviews", "word_count", "compound")
    scored_reviews = reviews.join(scores, "review_id").select(
        "band", *TEXT_COLUMNS, *measure_cols
    )
    return summarize_table(
        expand_score_bands(stage(scored_reviews)), ["band"], free_text=["review_text"]
    )


def review_scores_by_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the star score distributions of highly reviewed and other products."""
    return overview.scores_by_popularity(read_table(spark, data_dir, "food_reviews"))


def review_measures_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute descriptive statistics of score, length, and reviews per product and per user."""
    return overview.measure_statistics(Corpus.read(spark, data_dir).texts)


def review_count_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of reviews per product, reviews per user and review length."""
    return overview.count_histograms(Corpus.read(spark, data_dir).texts)


def review_length_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics of review length per star score."""
    return overview.compute_length_box_stats(Corpus.read(spark, data_dir).texts)


def review_clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's word count and its lowercased text with numbers and tags removed."""
    return Corpus.read(spark, data_dir).texts.selectExpr(
        "review_id", "word_count", "clean_text"
    )


def review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the lightly cleaned reviews into one row per token."""
    tokens = Corpus.read(spark, data_dir).tokens(["score"])
    return tokens.selectExpr("review_id", "token_no", "token", "score")


def review_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per lemma, expanding contractions and removing punctuation and stop words."""
    words = Corpus.read(spark, data_dir).words(
        read_word_lists(spark, data_dir), ["score"]
    )
    return words.selectExpr("review_id", "word_no", "word", "score")


def review_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent words, overall and per score band."""
    return wording.top_words(
        Corpus.read(spark, data_dir), read_word_lists(spark, data_dir)
    )


def review_top_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent bigrams, overall and per score band."""
    return wording.top_bigrams(
        Corpus.read(spark, data_dir), read_word_lists(spark, data_dir)
    )


def approx_frequent_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bigrams with a relative frequency of at least 0.2%; counts may be slightly low."""
    bigrams = Corpus.read(spark, data_dir).bigrams(read_word_lists(spark, data_dir))
    return approx_frequent_terms(
        bigrams, "bigram", COMMON_BIGRAM_SHARE, COMMON_BIGRAM_ERROR
    )


def review_top_terms_uncleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent words and phrases without stop word removal or lemmatization."""
    return wording.top_uncleaned_terms(Corpus.read(spark, data_dir))


def review_cloud_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terms and weights for a word cloud of all reviews."""
    return wording.word_cloud(
        Corpus.read(spark, data_dir), read_word_lists(spark, data_dir)
    )


def _load_word_counts(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    return Corpus.read(spark, data_dir).word_counts(
        read_word_lists(spark, data_dir), keep
    )


def review_tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF for each word in each review."""
    return tf_idf(_load_word_counts(spark, data_dir), "review_id", "word")


def review_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words that pass a fixed frequency threshold, overall and per score band."""
    return wording.frequent_words(_load_word_counts(spark, data_dir, "band"))


def review_term_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words correlated with "find", overall and per score band."""
    return wording.find_correlated_words(_load_word_counts(spark, data_dir, "band"))


def review_topic_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's distribution over the 15 fitted topics and its dominant topic."""
    word_counts = stage(_load_word_counts(spark, data_dir, "score"))
    grouped_by_review = repartition_by_document(word_counts, "review_id").groupBy(
        "review_id", "score"
    )
    review_lengths = grouped_by_review.agg(*named_sql_exprs(word_uses="sum(uses)"))
    return review_lengths.join(
        wording.fit_topic_model(word_counts, "word").mixes(), "review_id"
    )


def review_rule_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score review sentiment from -1 to 1 using booster, negation, "but" and punctuation rules."""
    scores = tone.compute_rule_scores(
        Corpus.read(spark, data_dir), read_word_lists(spark, data_dir)
    )
    return scores.selectExpr("review_id", "compound")


def review_rule_sentiment_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute review sentiment and proportions with the full rule set, on case-preserved text."""
    texts = Corpus.read(spark, data_dir).texts
    word_lists = read_lists_with_phrases(spark, data_dir)
    return full_rule_sentiment(
        texts, ["review_id"], strip_markup("review_text"), word_lists
    )


def short_review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score sentiment of short, informal reviews that often use capitals, idioms and emoticons."""
    texts = repartition_if_needed(
        read_table(spark, data_dir, "short_reviews"), "review_id"
    )
    word_lists = read_lists_with_phrases(spark, data_dir)
    return full_rule_sentiment(
        texts, ["review_id"], strip_markup("review_text"), word_lists
    )


def review_sentiment_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's negative, neutral and positive sentiment proportions."""
    scores = tone.compute_rule_scores(
        Corpus.read(spark, data_dir), read_word_lists(spark, data_dir)
    )
    return unpivot_sentiment_scores(scores, ["review_id"])


def review_lexicon_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each review's mean word polarity and classify it as positive or negative."""
    word_lists = read_word_lists(spark, data_dir)
    return tone.compute_lexicon_scores(
        Corpus.read(spark, data_dir), word_lists, ["score"]
    )


def sentiment_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of rule-based and lexicon-based sentiment."""
    return tone.compute_method_histograms(
        Corpus.read(spark, data_dir), read_word_lists(spark, data_dir)
    )


def sentiment_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics of sentiment per method and star score."""
    word_lists = read_word_lists(spark, data_dir)
    return tone.compute_sentiment_box_stats(
        tone.compute_sentiment_scores(
            Corpus.read(spark, data_dir), word_lists, ["score"]
        )
    )


def sentiment_length_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit LOESS curves of sentiment against review length per method, with confidence bands."""
    word_lists = read_word_lists(spark, data_dir)
    return tone.fit_length_curves(
        tone.compute_sentiment_scores(
            Corpus.read(spark, data_dir), word_lists, ["word_count"]
        )
    )
