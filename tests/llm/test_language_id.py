import math
import os
import re
from collections import Counter

import pytest

from tallyard.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from tallyard.llm.queries import document_languages
from tests.compare import assert_same_rows, records
from tests.llm.samples import generate_random_words

LABELLED_DOCS = [
    (1, "The weather is nice, and the children are walking through the town.", "en"),
    (2, "Das Wetter ist schön, und die Kinder gehen durch die Stadt. In die", "de"),
    (3, "Nothing is in the way", "en"),
]


def features(word: str, order: int) -> list[str]:
    padded = f" {word} " if order > 1 else word
    return (
        [padded[n : n + order] for n in range(len(padded) - order + 1)]
        if order
        else [word]
    )


def brute_force_language_id(text: str | None) -> tuple[str, float]:
    def tokenize(text: str) -> list[str]:
        return re.findall(r"[^\W\d_]+", text.lower())

    def score_word(word: str, lang: str) -> float:
        for order in (0, 5, 4, 3, 2, 1):
            ngram_counts = {"de": Counter(), "en": Counter()}
            for _, sample, label in LABELLED_DOCS:
                ngram_counts[label].update(
                    ngram
                    for token in tokenize(sample)
                    for ngram in features(token, order)
                )
            penalty = (
                -math.log10(max(counts.total() for counts in ngram_counts.values()))
                - 0.5
            )
            known_ngrams = [
                ngram
                for ngram in features(word, order)
                if ngram_counts["de"][ngram] or ngram_counts["en"][ngram]
            ]
            probs = [
                ngram_counts[lang][ngram] / ngram_counts[lang].total()
                for ngram in known_ngrams
            ]
            if known_ngrams:
                return sum(
                    math.log10(prob) if prob else penalty for prob in probs
                ) / len(known_ngrams)
        return 0.0

    word_counts = Counter(tokenize(text or ""))
    if not word_counts:
        return "und", 0.0
    mean_scores = {
        lang: sum(n * score_word(word, lang) for word, n in word_counts.items())
        / word_counts.total()
        for lang in ("de", "en")
    }
    best_lang = max(mean_scores, key=mean_scores.get)
    return best_lang, 10 ** mean_scores[best_lang] / sum(
        10**mean for mean in mean_scores.values()
    )


@pytest.fixture(scope="module")
def model(documents):
    return fit_language_model(
        documents(
            [
                *LABELLED_DOCS,
                LABELLED_DOCS[0],
                (4, None, "fr"),
                (5, "sans", None),
                (6, "12", "it"),
            ]
        )
    )


def test_scores_known_unseen_and_edge_case_words(documents, model):
    texts = [
        "the town",
        "DIE Stadt",
        "talking",
        "schönheit",
        "q",
        "語",
        "in",
        "the Kinder x",
        "123 !",
        "",
        None,
    ]
    rows = [
        *enumerate([*texts, "the " * 10**6 + "die " * (10**6 + 500_000)]),
        (0, texts[0]),
    ]
    actual = identify_languages(
        documents([(*row, "fr") for row in rows] + [(None, "the")]), model
    )
    assert model.languages == ["de", "en"]
    assert_same_rows(
        actual, [(doc_id, *brute_force_language_id(text)) for doc_id, text in rows]
    )


def test_filter_by_language_returns_matching_rows_unchanged(documents, model):
    expected_rows = [(1, "the town"), (1, "the town"), (2, "die Stadt")]
    docs = documents([*expected_rows, (3, "語"), (4, "42"), (5, None), (None, "the")])
    assert_same_rows(
        filter_by_language(docs, model, min_score=0.6), documents(expected_rows)
    )
    assert_same_rows(
        filter_by_language(docs, model, 0.6, ["de"]), documents(expected_rows[2:])
    )


def test_handles_empty_input_and_empty_training_set(documents, model):
    assert records(identify_languages(documents([]), model)) == []
    empty_model = fit_language_model(documents([]))
    assert_same_rows(
        identify_languages(documents([(1, "the")]), empty_model), [(1, "und", 0.0)]
    )


def test_training_sample_is_bounded_and_covers_every_language(documents):
    majority_rows = [
        (n, " ".join(generate_random_words(20, n, 15)).replace("w", "é"), "xx")
        for n in range(3000)
    ]
    feature_counts = fit_language_model(
        documents([*majority_rows, (-1, "rare", "yy")]), sample_chars=6000
    ).counts.to_pylist()
    words_per_lang = Counter()
    for row in feature_counts:
        words_per_lang[row["lang"]] += row["uses"] * (row["order"] == 0)
    assert words_per_lang == {"xx": 20 * math.ceil(3000 / 59), "yy": 1}


def test_accuracy_on_held_out_documents(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = dict(
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "lang")
        .collect()
    )
    rows = records(document_languages(spark, data_dir))
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]] for row in rows if row["held_out"]
    ]
    assert len(rows) == len(labels) and 0.2 < len(is_correct) / len(rows) < 0.3
    assert sum(is_correct) >= 0.98 * len(is_correct)
    assert all(0 <= row["score"] <= 1 for row in rows)
