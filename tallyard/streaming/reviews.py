"""Streaming aggregation of review sentiment."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.functions.dates import month_start
from tallyard.functions.names import named_sql_exprs
from tallyard.functions.numbers import EXACT_SUM_TYPE, exact_sum
from tallyard.operators.filters import drop_nulls
from tallyard.operators.word_lists import WordLists
from tallyard.plans.reviews.corpus import Corpus, read_word_lists, score_band
from tallyard.plans.reviews.tone import SENTIMENT_DIGITS, compute_lexicon_scores
from tallyard.sources.current_table import CurrentTable
from tallyard.sources.outputs import Outputs
from tallyard.sources.tables import read_table_stream
from tallyard.streaming.live_table import MERGE_INTERVAL, LiveTable, make_additive_merge


def live_review_sentiment(
    reviews: DataFrame,
    word_lists: WordLists,
    table_dir: str,
    merge_every: int = MERGE_INTERVAL,
) -> LiveTable:
    """Maintain running review and low-score counts and lexicon sentiment per product and month."""
    keys = ["product_id", "month_start"]
    schema = f"""product_id string, month_start date, reviews bigint, low_reviews bigint,
        scored_reviews bigint, positive_reviews bigint, polarity_sum {EXACT_SUM_TYPE},
        batch_id bigint"""

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        review_bands = batch.select(*keys, score_band().alias("band"))
        scores = compute_lexicon_scores(Corpus(batch), word_lists, keys)
        agg_exprs = named_sql_exprs(
            reviews="count_if(direction IS NULL)",
            low_reviews="count_if(band = 'low')",
            scored_reviews="count(direction)",
            positive_reviews="count_if(direction = 'positive')",
            polarity_sum=exact_sum("mean_polarity"),
        )
        return (
            review_bands.unionByName(scores, allowMissingColumns=True)
            .groupBy(*keys)
            .agg(*agg_exprs)
        )

    def with_mean_polarity(stored: DataFrame) -> DataFrame:
        mean_expr = f"round(try_divide(double(polarity_sum), scored_reviews), {SENTIMENT_DIGITS})"
        return stored.selectExpr("*", f"{mean_expr} AS mean_polarity").drop(
            "polarity_sum", "batch_id"
        )

    month = month_start("review_time").alias("month_start")
    valid_reviews = drop_nulls(reviews, "product_id", "review_time")
    stream = valid_reviews.select(
        "review_id", "product_id", month, "score", "review_text"
    )
    table = CurrentTable(
        reviews.sparkSession, table_dir, schema, "month_start", buckets=16
    )
    return LiveTable(
        stream,
        table,
        make_additive_merge(keys),
        aggregate_batch,
        with_mean_polarity,
        merge_every=merge_every,
    )


def stream_review_sentiment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score new reviews and update each product's monthly sentiment and low-score counts."""
    table_dir = Outputs.at(spark, output_dir, "live-sentiment").path(
        "live_review_sentiment"
    )
    reviews = read_table_stream(spark, data_dir, "food_reviews")
    return live_review_sentiment(
        reviews, read_word_lists(spark, data_dir), table_dir
    ).catch_up()
