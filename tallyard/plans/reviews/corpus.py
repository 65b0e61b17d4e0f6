"""Review preprocessing, from parsing the raw export to text cleaning and tokenization."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyard.functions.categories import label_cases
from tallyard.functions.names import column
from tallyard.functions.text import clean_text, word_count
from tallyard.operators.columns import nullify
from tallyard.operators.sampling import pseudonymize
from tallyard.operators.terms import term_counts
from tallyard.operators.tokens import content_bigrams, extract_content_words, tokenize
from tallyard.operators.word_lists import WordLists
from tallyard.runtime.files import SharedPath
from tallyard.runtime.sizing import (
    compute_task_count,
    decoded_bytes,
    repartition_if_needed,
)
from tallyard.runtime.staging import stage
from tallyard.sources.records import parse_records
from tallyard.sources.tables import read_table, get_table_path

SEED = 22
HIGH_SCORES = ("5.0",)
LOW_SCORES = ("1.0", "2.0")

# Maps export keys to columns. Profile names, timestamps and summaries are dropped.
EXPORT_FIELDS = {
    "product/productId": "product_id",
    "review/userId": "user_id",
    "review/score": "score",
    "review/text": "review_text",
}
EXPORT_START_KEY = "product/productId"
EXPORT_KEY_PATTERN = r"(?:product|review)/\w++"

# Limit the input per task, since each task holds a counter for every (review, word) pair.
_TEXT_BYTES_PER_TASK = 8 << 20


def parse_export(lines: DataFrame) -> DataFrame:
    """Parse a raw export into one row per review, numbered in file order."""
    records = parse_records(lines, EXPORT_KEY_PATTERN, EXPORT_START_KEY, EXPORT_FIELDS)
    return nullify(records, ["NULL"]).withColumnRenamed("record_no", "review_id")


def with_pseudonyms(reviews: DataFrame, seed: int = SEED) -> DataFrame:
    """Replace product and user IDs with randomly assigned sequential codes."""
    pseudonymized = pseudonymize(
        reviews, {"product_id": "product_code", "user_id": "user_code"}, seed
    )
    return pseudonymized.selectExpr(
        "review_id", "product_code", "user_code", "score", "review_text"
    )


def score_band() -> Column:
    """Map ``score`` to ``high`` for five stars, ``low`` for one or two, and null otherwise."""
    score = column("score")
    return label_cases(
        {"high": score.isin(*HIGH_SCORES), "low": score.isin(*LOW_SCORES)}
    )


def expand_score_bands(rows: DataFrame) -> DataFrame:
    """Explode each row into the ``all`` band and, if not null, its own ``band``."""
    bands_sql = "if(band IS NULL, array('all'), array('all', band))"
    return rows.withColumn("band", expr(f"explode({bands_sql})"))


def read_word_lists(spark: SparkSession, data_dir: str) -> WordLists:
    """Read the word lists from ``data_dir``."""
    return WordLists(read_table(spark, data_dir, "word_lists"))


def read_lists_with_phrases(spark: SparkSession, data_dir: str) -> WordLists:
    """Read the word lists from ``data_dir``, including the phrase lists if present."""
    has_phrases = SharedPath(spark, get_table_path(data_dir, "phrase_lists")).exists()
    phrases = read_table(spark, data_dir, "phrase_lists") if has_phrases else None
    return WordLists(read_table(spark, data_dir, "word_lists"), phrases=phrases)


@dataclass(frozen=True)
class Corpus:
    """Reviews with a unique ``review_id``, a ``score`` and a ``review_text``."""

    reviews: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Corpus":
        return cls(read_table(spark, data_dir, "food_reviews"))

    @cached_property
    def texts(self) -> DataFrame:
        """The reviews with their ``band``, ``word_count`` and lightly cleaned ``clean_text``."""
        return _with_text_columns(repartition_if_needed(self.reviews, "review_id"))

    @cached_property
    def tasks(self) -> int:
        """The number of tasks to use when sorting or counting all words in the corpus."""
        text_col = (
            "clean_text" if "clean_text" in self.reviews.columns else "review_text"
        )
        text_bytes = decoded_bytes(self.reviews.select(text_col))
        return compute_task_count(
            self.reviews.sparkSession, text_bytes, _TEXT_BYTES_PER_TASK
        )

    @cached_property
    def _texts_for_counting(self) -> DataFrame:
        """The texts repartitioned by ``review_id``.

        Shuffling before tokenization moves far fewer bytes than shuffling individual words.
        """
        return _with_text_columns(self.reviews.repartition(self.tasks, "review_id"))

    def staged(self) -> "Corpus":
        """Materialize the cleaned texts and their word counts for repeated reads."""
        return Corpus(stage(self.texts.drop("review_text")))

    def tokens(self, keep: Sequence[str] = ()) -> DataFrame:
        """Tokenize the lightly cleaned texts into one row per ``token``."""
        return tokenize(self.texts, "clean_text", ["review_id", *keep])

    def words(self, word_lists: WordLists, keep: Sequence[str] = ()) -> DataFrame:
        """Return one row per lemmatized ``word``, excluding stop words."""
        return extract_content_words(
            self.texts, "review_id", "clean_text", word_lists, keep, self.tasks
        )

    def bigrams(self, word_lists: WordLists, keep: Sequence[str] = ()) -> DataFrame:
        """Return one row per lemmatized ``bigram`` that contains no stop word."""
        return content_bigrams(self.texts, "clean_text", word_lists, keep, self.tasks)

    def token_counts(self) -> DataFrame:
        """Count the occurrences of each token per review, as ``uses``."""
        tokens = tokenize(self._texts_for_counting, "clean_text", ["review_id"])
        return term_counts(tokens, "review_id", "token")

    def word_counts(self, word_lists: WordLists, keep: Sequence[str] = ()) -> DataFrame:
        """Count the occurrences of each content word per review, as ``uses``."""
        texts = self._texts_for_counting
        words = extract_content_words(
            texts, "review_id", "clean_text", word_lists, keep, self.tasks
        )
        # Spark skips this shuffle if the word lists were broadcast, as partitioning is preserved.
        return term_counts(
            words.repartition(self.tasks, "review_id"), "review_id", "word", keep
        )


def _with_text_columns(reviews: DataFrame) -> DataFrame:
    if "clean_text" in reviews.columns:
        return reviews
    text = column("review_text")
    return reviews.withColumns(
        {
            "band": score_band(),
            "word_count": word_count(text),
            "clean_text": clean_text(text),
        }
    )
