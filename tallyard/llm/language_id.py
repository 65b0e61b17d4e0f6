"""Word-based language identification with character n-gram backoff (Jauhiainen, 2016).

A word is a lowercased run of letters. An in-vocabulary word is scored by its log frequency in each
language, with a penalty for languages in which it was never seen. An out-of-vocabulary (OOV) word
gets the mean score of its known n-grams, using the highest order that has any. The predicted
language is the one with the highest mean score over all words in the text.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, length

from tallyard.functions.names import named_sql_exprs
from tallyard.llm.corpus import (
    SLICE_BYTES,
    WorkerSingleton,
    wrap_rows,
    slice_batches,
    limit_arrow_batch_size,
    map_texts,
    select_texts,
)
from tallyard.llm.ragged import (
    Ragged,
    bounded_slices,
    lengths_to_offsets,
    concat_ranges,
)
from tallyard.llm.words import Words, code_points
from tallyard.operators.joins import lookup_join
from tallyard.operators.sampling import seeded_uniform
from tallyard.runtime.staging import stage

UNDETERMINED = "und"
SAMPLE_CHARS = 8_000_000
MAX_NGRAM_LENGTH = 5
MIN_SCORE = 0.4

# Feature order reserved for whole words. Character n-grams have order n.
_WORD_ORDER = 0
# Log10 penalty for a feature unseen in a language, relative to a single occurrence.
_PENALTY = 0.5
# Use smaller slices because scoring needs at least four bytes per character.
_SCORING_BYTES = SLICE_BYTES // 2


@dataclass(frozen=True)
class LanguageModel:
    """A table of counts (``uses``) for each UTF-32 ``feature``, by ``lang`` and ``order``."""

    counts: pa.Table

    @property
    def languages(self) -> list[str]:
        return sorted(self.counts["lang"].unique().to_pylist())


def fit_language_model(
    labelled_docs: DataFrame,
    sample_chars: int = SAMPLE_CHARS,
    max_ngram_length: int = MAX_NGRAM_LENGTH,
) -> LanguageModel:
    """Fit a model on a sample of the rows that have both ``text`` and ``lang``.

    ``sample_chars`` limits the sample size, and therefore the size of the broadcast model. Each
    language gets an equal quota, filled with distinct, untruncated texts in hash order; only the
    last text may exceed the quota. If there are no labelled texts, the model has no languages.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", limit=_SCORING_BYTES):
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for order, features, counts in _feature_counts(
                    tokenizer.get().words(texts), max_ngram_length
                ):
                    key_columns = [
                        pa.repeat(value, len(features)) for value in (lang, order)
                    ]
                    yield pa.record_batch(
                        [*key_columns, features, counts],
                        ["lang", "order", "feature", "uses"],
                    )

    tokenizer = WorkerSingleton(labelled_docs.sparkSession, _WordTokenizer)
    schema = "lang string, order long, feature binary, uses long"
    partial_counts = _sample_training_texts(labelled_docs, sample_chars).mapInArrow(
        count_features, schema
    )
    total_counts = partial_counts.groupBy("lang", "order", "feature").agg(
        F.sum("uses").alias("uses")
    )
    return LanguageModel(total_counts.toArrow().combine_chunks())


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score``, using only each document's full text.

    The score is the predicted language's per-word likelihood, normalized across languages. It is
    near 1 for ordinary monolingual text, and 1 / (number of languages) if the text has no known
    features. Ties are broken alphabetically. Null texts and texts without letters get ``und`` with
    score 0, as does every text if the model has no languages. Duplicate rows are preserved. Rows
    with a null id and all other columns are dropped, and an empty input returns no rows.
    """
    scorer = WorkerSingleton(docs.sparkSession, _Scorer, model.counts, model.languages)

    def predict_batch(batch: pa.RecordBatch) -> dict:
        languages, scores = scorer.get().identify(batch["text"])
        return {"doc_id": batch["doc_id"], "lang_pred": languages, "score": scores}

    return map_texts(
        select_texts(docs), predict_batch, "doc_id long, lang_pred string, score double"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    languages: list[str] | None = None,
) -> DataFrame:
    """Keep the full rows that ``identify_languages`` classifies as one of ``languages``.

    ``languages`` defaults to all languages in the model. Rows are dropped if they have a null id,
    are ``und`` or score below ``min_score``. Duplicate rows are all kept or all dropped. The filter
    is applied to the scan and needs no shuffle.
    """
    scorer = WorkerSingleton(docs.sparkSession, _Scorer, model.counts, model.languages)
    allowed_languages = pa.array(
        model.languages if languages is None else languages, pa.string()
    )

    @arrow_udf("boolean")
    def passes_filter(texts: pa.Array) -> pa.Array:
        mask = np.zeros(len(texts), bool)
        for rows in bounded_slices(pc.binary_length(texts).to_numpy(), _SCORING_BYTES):
            predictions, scores = scorer.get().identify(texts[rows])
            is_allowed = pc.is_in(predictions, allowed_languages).to_numpy(
                zero_copy_only=False
            )
            mask[rows] = is_allowed & (scores >= min_score) & (scores > 0)
        return pa.array(mask)

    limit_arrow_batch_size(docs.sparkSession)
    return wrap_rows(docs).where(passes_filter("text")).select("row.*")


def _sample_training_texts(labelled_docs: DataFrame, sample_chars: int) -> DataFrame:
    rows = labelled_docs.selectExpr(
        "string(lang) AS lang", "make_valid_utf8(string(text)) AS text"
    )
    rows = rows.where("lang IS NOT NULL AND text != ''")
    keyed_rows = rows.withColumns(
        {"draw": seeded_uniform("text", 0), "chars": length("text")}
    )
    # Compute each language's sampling cutoff from lengths alone, so only sampled text is shuffled.
    sample_keys = stage(keyed_rows.drop("text").distinct())
    language_stats = stage(
        sample_keys.groupBy("lang").agg(
            *named_sql_exprs(total="sum(chars)", texts="count(*)", lowest="min(draw)")
        )
    )
    char_quota = sample_chars / max(language_stats.count(), 1)
    candidates = lookup_join(
        sample_keys, language_stats, "lang", key_rows="texts"
    ).where(f"draw <= lowest + 2 * {char_quota}D / total")
    cumulative_chars = F.sum("chars").over(Window.partitionBy("lang").orderBy("draw"))
    within_quota = candidates.withColumn("so_far", cumulative_chars).where(
        f"so_far - chars < {char_quota}D"
    )
    cutoffs = stage(
        within_quota.groupBy("lang", "texts").agg(F.max("draw").alias("reach"))
    )
    sampled = lookup_join(keyed_rows, cutoffs, "lang", "inner", key_rows="texts").where(
        "draw <= reach"
    )
    return sampled.select("lang", "text").distinct()


class _WordTokenizer:
    """Tokenizes texts into lowercase alphabetic words, encoded as UTF-32."""

    def __init__(self):
        all_codepoints = np.arange(sys.maxunicode + 1, dtype="<u4")
        letters = all_codepoints[np.char.isalpha(all_codepoints.view("<U1"))]
        self._folded = np.zeros(len(all_codepoints), "<u4")
        self._folded[letters] = [
            ord(chr(letter).lower()[0]) for letter in letters.tolist()
        ]

    def words(self, texts: pa.Array) -> Words:
        chars, offsets = code_points(texts)
        lowercased = self._folded.take(chars)
        return Words.marked(Ragged(lowercased, offsets), lowercased != 0)


def _ngrams(words: pa.Array, order: int) -> tuple[pa.Array, np.ndarray]:
    """Return the n-grams of the words, space-padded at both ends, and each n-gram's word index."""
    chars, offsets = Ragged.of(words, "<u4")
    padded = np.insert(chars, offsets, ord(" "))
    counts = np.maximum(np.diff(offsets) + 3 - order, 0)
    starts = concat_ranges(offsets[:-1] + np.arange(len(words)), counts)
    word_idx = np.repeat(np.arange(len(words)), counts)
    if order == 1:
        is_letter = padded[starts] != ord(" ")
        starts, word_idx = starts[is_letter], word_idx[is_letter]
    ngrams = np.column_stack([padded[starts + position] for position in range(order)])
    return Ragged(ngrams.ravel(), order * np.arange(len(starts) + 1)).binary(), word_idx


def _feature_counts(
    words: Words, max_ngram_length: int
) -> Iterator[tuple[int, pa.Array, np.ndarray]]:
    encoded = words.spellings.dictionary_encode()
    word_counts = np.bincount(encoded.indices.to_numpy())
    yield _WORD_ORDER, encoded.dictionary, word_counts
    for order in range(1, max_ngram_length + 1):
        ngrams, word_idx = _ngrams(encoded.dictionary, order)
        ngrams = ngrams.dictionary_encode()
        yield order, ngrams.dictionary, np.bincount(
            ngrams.indices.to_numpy(), word_counts[word_idx]
        ).astype(np.int64)


class _Features:
    """Sparse per-language gains for the features of one order.

    A gain is the feature's log frequency minus the score given to an unseen feature.
    """

    def __init__(self, counts: pa.Table, languages: pa.Array):
        counts = counts.sort_by("feature")
        encoded = counts["feature"].combine_chunks().dictionary_encode()
        self._features = encoded.dictionary
        self._offsets = lengths_to_offsets(np.bincount(encoded.indices.to_numpy()))
        self._languages = pc.index_in(counts["lang"], languages).to_numpy()
        self._n_languages = len(languages)
        frequencies = counts["uses"].to_numpy()
        language_totals = np.bincount(self._languages, frequencies)
        self._gains = (
            np.log10(
                frequencies / language_totals[self._languages] * language_totals.max()
            )
            + _PENALTY
        )

    def mean_gains(
        self, features: pa.Array, word_idx: np.ndarray, n_words: int
    ) -> np.ndarray:
        """Return the mean gain of known features per language and word, or 0 if none are known."""
        vocab_idx = pc.index_in(features, self._features)
        rows = vocab_idx.drop_null().to_numpy()
        word_idx = word_idx[vocab_idx.is_valid().to_numpy(zero_copy_only=False)]
        languages_per_feature = self._offsets[rows + 1] - self._offsets[rows]
        entries = concat_ranges(self._offsets[rows], languages_per_feature)
        flat_idx = self._languages[entries].astype(np.int64) * n_words + np.repeat(
            word_idx, languages_per_feature
        )
        sums = np.bincount(flat_idx, self._gains[entries], self._n_languages * n_words)
        known_counts = np.maximum(np.bincount(word_idx, minlength=n_words), 1)
        return sums.reshape(self._n_languages, n_words) / known_counts


class _Scorer:
    def __init__(self, counts: pa.Table, languages: list[str]):
        self._letters = _WordTokenizer()
        self._names = pa.array([*languages, UNDETERMINED])
        self._features = {
            order: _Features(
                counts.filter(pc.field("order") == order), self._names[:-1]
            )
            for order in counts["order"].unique().to_pylist()
        }

    def identify(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the predicted language and score for each text."""
        best_idx = np.full(len(texts), len(self._names) - 1)
        scores = np.zeros(len(texts))
        words = self._letters.words(texts)
        nonempty_rows = np.flatnonzero(np.diff(words.offsets))
        if self._features and len(nonempty_rows):
            encoded = words.spellings.dictionary_encode()
            word_idx = encoded.indices.to_numpy()
            starts = words.offsets[nonempty_rows]
            sums = [
                np.add.reduceat(gains.take(word_idx), starts)
                for gains in self._gains(encoded.dictionary)
            ]
            means = np.array(sums) / np.diff(words.offsets)[nonempty_rows]
            best_idx[nonempty_rows] = means.argmax(axis=0)
            scores[nonempty_rows] = 1 / (10 ** (means - means.max(axis=0))).sum(axis=0)
        return self._names.take(best_idx), scores

    def _gains(self, words: pa.Array) -> np.ndarray:
        """Return a language-by-word matrix of gains, backing off to n-grams for OOV words.

        A known feature has a positive gain in some language, so an all-zero column means OOV.
        """
        gains = self._features[_WORD_ORDER].mean_gains(
            words, np.arange(len(words)), len(words)
        )
        oov_idx = np.flatnonzero(~gains.any(axis=0))
        for order in sorted(self._features.keys() - {_WORD_ORDER}, reverse=True):
            if not len(oov_idx):
                break
            backoff_gains = self._features[order].mean_gains(
                *_ngrams(words.take(oov_idx), order), len(oov_idx)
            )
            gains[:, oov_idx] = backoff_gains
            oov_idx = oov_idx[~backoff_gains.any(axis=0)]
        return gains
