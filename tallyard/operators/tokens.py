"""Tokenize text into one row per token, word or n-gram. Word lists are applied as lookup joins.

If a list cannot be broadcast, its join sorts every token. Set ``tasks`` in proportion to the text
volume; otherwise all tokens are sorted using the session's shuffle partition count.
"""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    expr,
    from_json,
    lit,
    posexplode,
    transform,
    when,
)

from tallyard.functions.names import (
    ColumnOrName,
    column,
    columns,
    named_sql_exprs,
    quote,
)
from tallyard.functions.text import TOKEN, WORD, find_all, remove_punctuation
from tallyard.operators.joins import lookup_join
from tallyard.operators.word_lists import WordLists

# Maximum number of contractions to inline in the query plan as a map instead of using a join.
MAX_INLINE_CONTRACTIONS = 512

# Both patterns split the entire text into segments. The first isolates every run of letters and
# apostrophes; the second is several times faster and isolates only runs containing an apostrophe.
_ALL_RUNS_PATTERN = r"[\p{L}']++|[^\p{L}']++"
_APOSTROPHE_RUNS_PATTERN = r"[^']*[^\p{L}']|[\p{L}']++"


def tokenize(
    docs: DataFrame,
    text: ColumnOrName,
    keep: Sequence[str] = (),
    *,
    pattern: str = TOKEN,
    name: str = "token",
) -> DataFrame:
    """Return one row per token, with its 1-based position in ``<name>_no`` and ``keep`` columns."""
    tokens = posexplode(find_all(text, pattern)).alias("_place", name)
    position_sql = f"_place + 1 AS {quote(name + '_no')}"
    return docs.select(*columns(keep), tokens).selectExpr(
        *map(quote, keep), position_sql, quote(name)
    )


def ngrams(
    docs: DataFrame,
    text: ColumnOrName,
    n: int,
    keep: Sequence[str] = (),
    padded: bool = False,
) -> DataFrame:
    """Return one row per n-gram, with its tokens in ``token_1`` to ``token_<n>``.

    If ``padded``, every token starts an n-gram, and positions past the end of the text are null.
    """
    if n < 1:
        raise ValueError("An n-gram has at least one token.")
    # posexplode_outer stops Spark from adding a non-empty filter that would tokenize the text again.
    exploded = docs.select(
        *columns(keep), find_all(text, TOKEN).alias("_tokens")
    ).selectExpr("*", "posexplode_outer(_tokens) AS (_place, token_1)")
    next_token_exprs = [
        f"get(_tokens, _place + {offset}) AS token_{offset + 1}"
        for offset in range(1, n)
    ]
    ngram_starts = exploded.where(f"_place + {1 if padded else n} <= size(_tokens)")
    return ngram_starts.selectExpr(*map(quote, keep), "token_1", *next_token_exprs)


def remove_stopwords(
    tokens: DataFrame, name: str, stop_words: DataFrame, tasks: int | None = None
) -> DataFrame:
    """Drop rows whose token appears in the ``word`` column of ``stop_words``."""
    lookup = stop_words.selectExpr(f"word AS {quote(name)}")
    return lookup_join(tokens, lookup, name, "left_anti", tasks=tasks)


def replace_tokens(
    tokens: DataFrame, name: str, replacements: DataFrame, tasks: int | None = None
) -> DataFrame:
    """Replace each token that matches a ``word`` with its ``replacement``, non-recursively."""
    lookup = replacements.selectExpr(
        f"word AS {quote(name)}", "replacement AS _replacement"
    )
    replaced_token = expr(f"coalesce(_replacement, {quote(name)})")
    joined = lookup_join(tokens, lookup, name, tasks=tasks)
    return joined.withColumn(name, replaced_token).drop("_replacement")


def expand_contractions(
    docs: DataFrame,
    key: str,
    text: str,
    contractions: DataFrame,
    tasks: int | None = None,
) -> DataFrame:
    """Expand the listed contractions, matching whole runs of letters and straight apostrophes."""
    entries = contractions.select("word", "replacement").take(
        MAX_INLINE_CONTRACTIONS + 1
    )
    if len(entries) > MAX_INLINE_CONTRACTIONS:
        return _expand_by_join(docs, key, text, contractions, tasks)
    expansions = from_json(lit(json.dumps(dict(entries))), "map<string, string>")
    all_have_apostrophe = all("'" in word for word, _ in entries)
    segments = find_all(
        text, _APOSTROPHE_RUNS_PATTERN if all_have_apostrophe else _ALL_RUNS_PATTERN
    )
    expanded = array_join(
        transform(segments, lambda segment: coalesce(expansions[segment], segment)), ""
    )
    if all_have_apostrophe:
        expanded = when(column(text).contains("'"), expanded).otherwise(column(text))
    return docs.withColumn(text, expanded)


def _expand_by_join(
    docs: DataFrame, key: str, text: str, contractions: DataFrame, tasks: int | None
) -> DataFrame:
    segments = tokenize(docs, text, [key], pattern=_ALL_RUNS_PATTERN, name="_piece")
    sorted_segments_sql = "sort_array(collect_list(struct(_piece_no, _piece)))._piece"
    replaced = replace_tokens(segments, "_piece", contractions, tasks)
    if tasks:
        replaced = replaced.repartition(tasks, column(key))
    texts = replaced.groupBy(column(key)).agg(
        *named_sql_exprs(_expanded=f"array_join({sorted_segments_sql}, '')")
    )
    expanded = coalesce("_expanded", column(text))
    return (
        docs.join(texts, key, "left")
        .withColumn(text, expanded)
        .select(*columns(docs.columns))
    )


def extract_content_words(
    docs: DataFrame,
    key: str,
    text: str,
    lists: WordLists,
    keep: Sequence[str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Return one row per normalized content ``word``.

    Expands contractions, strips punctuation, lemmatizes and removes stop words. ``word_no`` is
    assigned before stop word removal, so it has gaps.
    """
    expanded = expand_contractions(docs, key, text, lists.contractions, tasks)
    words = tokenize(
        expanded, remove_punctuation(text), [key, *keep], pattern=WORD, name="word"
    )
    lemmatized = replace_tokens(words, "word", lists.lemmas, tasks)
    return remove_stopwords(lemmatized, "word", lists.stop_words, tasks)


def content_bigrams(
    docs: DataFrame,
    text: str,
    lists: WordLists,
    keep: Sequence[str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Return one row per lemmatized ``bigram``.

    Bigrams containing a stop word are dropped, and words separated by one are never paired.
    """
    bigrams = ngrams(docs, text, 2, keep)
    for token_col in ("token_1", "token_2"):
        bigrams = remove_stopwords(bigrams, token_col, lists.stop_words, tasks)
        bigrams = replace_tokens(bigrams, token_col, lists.lemmas, tasks)
    return bigrams.selectExpr(
        *map(quote, keep), "concat(token_1, ' ', token_2) AS bigram"
    )
