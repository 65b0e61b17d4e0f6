"""Review jobs that write tables. Rerunning a job overwrites its previous output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyard.functions.names import named_sql_exprs
from tallyard.operators import terms
from tallyard.operators.filters import drop_nulls
from tallyard.operators.topics import get_top_topic_terms
from tallyard.operators.word_lists import WordLists
from tallyard.plans.reviews import overview, tone, wording
from tallyard.plans.reviews.corpus import (
    Corpus,
    parse_export,
    read_word_lists,
    with_pseudonyms,
)
from tallyard.runtime.staging import releases_stages, stage
from tallyard.sources.outputs import Outputs
from tallyard.sources.tables import read_table

DENSE_TERMS = 20
TERMS_PER_TOPIC = 15
CHART_TERMS_PER_TOPIC = 5


@releases_stages
def review_dump_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the raw key-value export and write a table with one row per review."""
    reviews = parse_export(read_table(spark, data_dir, "review_dump"))
    return Outputs.at(spark, output_dir, "review-ingest").write(
        "parsed_reviews", reviews
    )


@releases_stages
def review_term_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the vocabulary and sparse document-term matrix, with dense top-20 term counts."""
    word_counts = stage(
        Corpus.read(spark, data_dir).word_counts(read_word_lists(spark, data_dir))
    )
    outputs = Outputs.at(spark, output_dir, "review-matrix")
    vocabulary = outputs.write(
        "vocabulary", terms.build_vocabulary(word_counts, "word")
    )
    sparse_matrix = terms.build_document_term_matrix(
        word_counts, vocabulary, "review_id", "word"
    )
    matrix = sparse_matrix.withColumn(
        "leading_counts", terms.leading_counts(DENSE_TERMS)
    )
    return outputs.write("term_matrix", matrix)


@releases_stages
def review_topics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a 15-topic model to the cleaned words, write it, and return each topic's top terms."""
    word_counts = stage(
        Corpus.read(spark, data_dir).word_counts(read_word_lists(spark, data_dir))
    )
    outputs = Outputs.at(spark, output_dir, "review-topics")
    betas = outputs.write("topic_betas", wording.topic_betas(word_counts, "word"))
    outputs.write(
        "topic_chart_terms",
        get_top_topic_terms(betas, CHART_TERMS_PER_TOPIC, keep_ties=True),
    )
    return get_top_topic_terms(betas, TERMS_PER_TOPIC)


@releases_stages
def review_topics_uncleaned(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a baseline 15-topic model without stop word removal or lemmatization."""
    token_counts = stage(Corpus.read(spark, data_dir).token_counts())
    outputs = Outputs.at(spark, output_dir, "review-topics")
    betas = outputs.write(
        "uncleaned_topic_betas", wording.topic_betas(token_counts, "token")
    )
    return get_top_topic_terms(betas, TERMS_PER_TOPIC)


@releases_stages
def review_text_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reuse_parsed: bool = False,
) -> DataFrame:
    """Write the full analysis of the raw export and return a summary per star score.

    The pseudonymized reviews are written first. With ``reuse_parsed``, the job skips the export
    and reads the reviews that a previous run wrote to the same output directory.
    """
    outputs = Outputs.at(spark, output_dir, "review-report")
    if reuse_parsed:
        saved_reviews = spark.read.parquet(outputs.path("reviews"))
    else:
        parsed_reviews = stage(parse_export(read_table(spark, data_dir, "review_dump")))
        saved_reviews = outputs.write("reviews", with_pseudonyms(parsed_reviews))
    reviews = saved_reviews.withColumnsRenamed(
        {"product_code": "product_id", "user_code": "user_id"}
    )
    corpus = Corpus(reviews).staged()
    word_lists = read_word_lists(spark, data_dir)
    word_counts = outputs.write(
        "word_counts", corpus.word_counts(word_lists, ["score", "band"])
    )
    report_tables = outputs.write_all(
        _build_report_tables(corpus, word_counts, word_lists)
    )
    return _build_score_summary(reviews, word_counts, report_tables["sentiment"])


def _build_report_tables(
    corpus: Corpus, word_counts: DataFrame, word_lists: WordLists
) -> dict[str, Callable[[], DataFrame]]:
    texts = corpus.texts

    def build_uncleaned_topics() -> DataFrame:
        token_counts = stage(corpus.token_counts())
        return get_top_topic_terms(
            wording.topic_betas(token_counts, "token"), TERMS_PER_TOPIC
        )

    return {
        "topics": lambda: get_top_topic_terms(
            wording.topic_betas(word_counts, "word"), TERMS_PER_TOPIC
        ),
        "uncleaned_topics": build_uncleaned_topics,
        "sentiment": lambda: tone.compute_sentiment_scores(
            corpus, word_lists, ["score", "word_count"], word_counts
        ),
        "top_uncleaned_terms": lambda: wording.get_top_raw_terms_by_band(corpus),
        "top_bigrams": lambda: wording.top_bigrams(corpus, word_lists),
        "top_words": lambda: wording.get_top_terms_by_band(word_counts, "word"),
        "frequent_words": lambda: wording.frequent_words(word_counts),
        "associations": lambda: wording.find_correlated_words(
            terms.repartition_by_document(word_counts, "review_id")
        ),
        "scores_by_popularity": lambda: overview.scores_by_popularity(texts),
        "measure_statistics": lambda: overview.measure_statistics(texts),
        "count_histograms": lambda: overview.count_histograms(texts),
        "length_by_score": lambda: overview.compute_length_box_stats(texts),
    }


def _build_score_summary(
    reviews: DataFrame, word_counts: DataFrame, sentiment: DataFrame
) -> DataFrame:
    def aggregate_by_score(df: DataFrame, **agg_exprs: str) -> DataFrame:
        return (
            drop_nulls(df, "score").groupBy("score").agg(*named_sql_exprs(**agg_exprs))
        )

    review_stats = aggregate_by_score(
        reviews,
        reviews="count(*)",
        products="count(DISTINCT product_id)",
        reviewers="count(DISTINCT user_id)",
    )
    vocabulary_stats = aggregate_by_score(
        word_counts.groupBy("score", "word").agg(*named_sql_exprs(uses="sum(uses)")),
        word_uses="sum(uses)",
        distinct_words="count(*)",
        top_word="min_by(word, struct(-uses, word))",
    )
    means = aggregate_by_score(
        sentiment,
        mean_word_count="avg(word_count)",
        mean_compound="avg(compound)",
        mean_polarity="avg(mean_polarity)",
    )
    joined = review_stats.join(vocabulary_stats, "score", "left").join(
        means, "score", "left"
    )
    return joined.selectExpr(
        *review_stats.columns,
        "mean_word_count",
        "coalesce(word_uses, 0) AS word_uses",
        "coalesce(distinct_words, 0) AS distinct_words",
        "top_word",
        "mean_compound",
        "mean_polarity",
    )
