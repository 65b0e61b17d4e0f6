"""Distributions of review scores, review lengths, and review counts per product and user."""

from pyspark.sql import DataFrame

from tallyard.functions.categories import label_cases, level_index
from tallyard.functions.names import column, named_sql_exprs
from tallyard.operators.aggregates import count_by
from tallyard.operators.distributions import box_stats, histogram, histogram_by_width
from tallyard.operators.filters import drop_nulls, trim_outliers
from tallyard.operators.reshape import union_with_label
from tallyard.operators.summaries import describe
from tallyard.operators.windows import share_within, with_group_stats
from tallyard.runtime.staging import stage

STAR_SCORES = ("1.0", "2.0", "3.0", "4.0", "5.0")
LENGTH_BINS = 100
PRODUCT_BIN_WIDTH = 5
USER_BIN_WIDTH = 1
# Reviews more than this many standard deviations above the mean length are outliers.
MAX_LENGTH_STDDEVS = 3


def count_reviews_by(reviews: DataFrame, key: str) -> DataFrame:
    """Count reviews per ``key`` as ``value``, treating null as its own group."""
    return count_by(reviews, [key], "value").select("value")


def drop_length_outliers(df: DataFrame) -> DataFrame:
    """Drop reviews whose ``word_count`` is null or an upper outlier."""
    return trim_outliers(stage(df), "word_count", MAX_LENGTH_STDDEVS, side="upper")


def with_popularity(df: DataFrame) -> DataFrame:
    """Label each row by whether its product's total ``reviews`` exceeds the per-product mean."""
    product_counts = df.groupBy("product_id").agg(
        *named_sql_exprs(reviews="sum(reviews)")
    )
    is_popular = (
        column("product_reviews") > product_counts.selectExpr("avg(reviews)").scalar()
    )
    popularity = label_cases({"highly-reviewed": is_popular}, "not highly-reviewed")
    with_product_totals = with_group_stats(
        df, ["product_id"], product_reviews="sum(reviews)"
    )
    return with_product_totals.withColumn("popularity", popularity)


def scores_by_popularity(reviews: DataFrame) -> DataFrame:
    """Compute score counts and shares for highly reviewed products, other products and overall."""
    product_score_counts = stage(count_by(reviews, ["product_id", "score"], "reviews"))
    counts = (
        drop_nulls(with_popularity(product_score_counts), "score")
        .selectExpr(
            "explode(array(popularity, 'all')) AS popularity", "score", "reviews"
        )
        .groupBy("popularity", "score")
        .agg(*named_sql_exprs(reviews="sum(reviews)"))
    )
    return share_within(stage(counts), ["popularity"], "reviews")


def measure_statistics(texts: DataFrame) -> DataFrame:
    """Compute descriptive statistics of score, length, and reviews per product and per user."""
    measures = {
        "score": texts.select(level_index("score", STAR_SCORES).alias("value")),
        "word_count": texts.selectExpr("word_count AS value"),
        "reviews_per_product": count_reviews_by(texts, "product_id"),
        "reviews_per_user": count_reviews_by(texts, "user_id"),
    }
    return describe(union_with_label("measure", measures), "value", ["measure"])


def count_histograms(texts: DataFrame) -> DataFrame:
    """Compute histograms of reviews per product, reviews per user and review length.

    Bins are numbered from 0, and empty bins are omitted.
    """
    product_counts = count_reviews_by(texts, "product_id")
    user_counts = count_reviews_by(texts, "user_id")
    length_bins = histogram(texts, "word_count", LENGTH_BINS, keep_empty=False)
    histograms = {
        "reviews_per_product": histogram_by_width(
            product_counts, "value", PRODUCT_BIN_WIDTH
        ),
        "reviews_per_user": histogram_by_width(user_counts, "value", USER_BIN_WIDTH),
        "word_count": length_bins.withColumn("bin_no", column("bin_no") - 1),
    }
    return union_with_label("measure", histograms)


def ordinary_lengths(texts: DataFrame) -> DataFrame:
    """Return each review's score and length, excluding length outliers and null scores."""
    return drop_nulls(
        drop_length_outliers(texts.select("score", "word_count")), "score"
    )


def compute_length_box_stats(texts: DataFrame) -> DataFrame:
    """Compute box-plot statistics of review length per score, excluding length outliers."""
    return box_stats(ordinary_lengths(texts), "word_count", ["score"]).drop("mean")
