"""Term frequency, word association and topic analysis for reviews."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, when

from tallyard.functions.names import column, named_sql_exprs
from tallyard.functions.text import WORD, remove_punctuation
from tallyard.operators import terms
from tallyard.operators.aggregates import count_by
from tallyard.operators.ranking import desc_key, top_k, top_k_with_ties
from tallyard.operators.reshape import unpivot_expressions, union_with_label
from tallyard.operators.tokens import ngrams, remove_stopwords, tokenize
from tallyard.operators.topics import TopicModel
from tallyard.operators.windows import with_row_number
from tallyard.operators.word_lists import WordLists
from tallyard.plans.reviews.corpus import Corpus, expand_score_bands
from tallyard.runtime.staging import stage

TOP_TERMS = 25
CLOUD_MIN_COUNT = 500
CLOUD_MIN_LENGTH = 3
MIN_TERM_COUNT_BY_BAND = {"all": 1000, "high": 500, "low": 300}
ASSOCIATION_WORD = "find"
MIN_ASSOCIATION = 0.15
NUM_TOPICS = 15
TOPIC_SEED = 2025


def get_top_terms_by_band(
    counts_df: DataFrame, term_col: str, top_n: int = TOP_TERMS
) -> DataFrame:
    """Return the most frequent terms per band, given ``band``, ``term_col`` and ``uses`` columns.

    Score bands keep all ties at the cutoff; the ``all`` band is limited to ``top_n`` rows.
    """
    totals_df = (
        expand_score_bands(counts_df)
        .groupBy("band", term_col)
        .agg(*named_sql_exprs(uses="sum(uses)"))
    )
    top_terms_df = top_k_with_ties(totals_df, top_n, "uses", ["band"])
    ranked_df = with_row_number(
        top_terms_df, [desc_key("uses"), term_col], ["band"], "place"
    )
    return ranked_df.where(f"band <> 'all' OR place <= {top_n}").drop("place")


def top_words(corpus: Corpus, word_lists: WordLists) -> DataFrame:
    """Return the most frequent fully cleaned words per band."""
    counts_df = count_by(corpus.words(word_lists, ["band"]), ["band", "word"], "uses")
    return get_top_terms_by_band(counts_df, "word")


def top_bigrams(corpus: Corpus, word_lists: WordLists) -> DataFrame:
    """Return the most frequent lemmatized bigrams per band."""
    counts_df = count_by(
        corpus.bigrams(word_lists, ["band"]), ["band", "bigram"], "uses"
    )
    return get_top_terms_by_band(counts_df, "bigram")


def extract_raw_terms(corpus: Corpus) -> DataFrame:
    """Return each token and bigram as a ``term`` with its ``kind``, without applying word lists."""
    bigrams_df = ngrams(corpus.texts, "clean_text", 2, ["band"], padded=True)
    exprs_by_kind = {"word": ["token_1"], "bigram": ["concat(token_1, ' ', token_2)"]}
    return unpivot_expressions(
        bigrams_df, exprs_by_kind, ["kind", "term"], keep=["band"]
    ).where("term IS NOT NULL")


def top_uncleaned_terms(corpus: Corpus, top_n: int = TOP_TERMS) -> DataFrame:
    """Return the most frequent words and bigrams without stop word removal or lemmatization."""
    totals_df = count_by(extract_raw_terms(corpus), ["kind", "term"], "uses")
    return top_k(totals_df, top_n, [desc_key("uses"), "term"], ["kind"])


def get_top_raw_terms_by_band(corpus: Corpus) -> DataFrame:
    """Return the most frequent terms from ``extract_raw_terms`` per kind and band."""
    counts_df = stage(
        count_by(extract_raw_terms(corpus), ["kind", "band", "term"], "uses")
    )
    top_terms_by_kind = {
        kind: get_top_terms_by_band(counts_df.where(column("kind") == kind), "term")
        for kind in ("word", "bigram")
    }
    return union_with_label("kind", top_terms_by_kind)


def word_cloud(
    corpus: Corpus, word_lists: WordLists, min_count: int = CLOUD_MIN_COUNT
) -> DataFrame:
    """Return unlemmatized word cloud terms, excluding punctuation, stop words and short words."""
    tokens_df = tokenize(
        corpus.texts, remove_punctuation("clean_text"), pattern=WORD, name="term"
    )
    long_tokens_df = tokens_df.where(f"length(term) >= {CLOUD_MIN_LENGTH}")
    filtered_df = remove_stopwords(
        long_tokens_df, "term", word_lists.stop_words, corpus.tasks
    )
    return terms.get_word_cloud_terms(filtered_df, "term", min_count)


def frequent_words(
    counts_df: DataFrame, min_counts: Mapping[str, int] = MIN_TERM_COUNT_BY_BAND
) -> DataFrame:
    """Return words that meet their band's threshold, given word counts per review and ``band``."""
    threshold = coalesce(
        *[when(column("band") == band, count) for band, count in min_counts.items()]
    )
    totals_df = expand_score_bands(
        terms.aggregate_term_totals(counts_df, "word", ["band"])
    )
    frequent_df = terms.filter_frequent_terms(totals_df, "word", threshold, ["band"])
    return frequent_df.withColumnRenamed("documents", "reviews")


def find_correlated_words(
    counts_df: DataFrame,
    target_word: str = ASSOCIATION_WORD,
    min_correlation: float = MIN_ASSOCIATION,
) -> DataFrame:
    """Return the words in each band whose counts correlate with those of ``target_word``."""
    sums_df = expand_score_bands(
        terms.compute_association_sums(
            counts_df, "review_id", "word", target_word, ["band"]
        )
    )
    associations_df = terms.compute_term_associations(
        sums_df, "word", target_word, min_correlation, ["band"]
    )
    return associations_df.withColumnRenamed("shared_documents", "shared_reviews")


def fit_topic_model(
    counts_df: DataFrame,
    term_col: str,
    num_topics: int = NUM_TOPICS,
    seed: int = TOPIC_SEED,
) -> TopicModel:
    """Fit a topic model to staged per-review term counts."""
    vocabulary_df = stage(terms.build_vocabulary(counts_df, term_col))
    matrix_df = stage(
        terms.build_document_term_matrix(
            counts_df, vocabulary_df, "review_id", term_col
        )
    )
    return TopicModel(matrix_df, vocabulary_df, "review_id", num_topics, seed)


def topic_betas(counts_df: DataFrame, term_col: str) -> DataFrame:
    """Return the per-topic term probabilities from ``fit_topic_model``."""
    return fit_topic_model(counts_df, term_col).betas(term_col)
