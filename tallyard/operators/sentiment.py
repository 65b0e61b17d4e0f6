"""Lexicon-based and rule-based sentiment scoring for documents.

The rules follow Hutto and Gilbert 2014, "VADER: A Parsimonious Rule-based Model for Sentiment
Analysis of Social Media Text". Each token row includes the three preceding tokens and word lists
are applied as lookup joins, so only a few partial sums per document are shuffled.
"""

import re
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, array_remove, expr, lit, replace, split

from tallyard.functions.names import (
    ColumnOrName,
    column,
    columns,
    named_sql_exprs,
    quote,
)
from tallyard.functions.text import BARE_TOKEN, ASCII_PUNCTUATION, find_all, lower_case
from tallyard.operators.columns import ordered_category
from tallyard.operators.joins import anti_join, lookup_join
from tallyard.operators.reshape import pivot_longer
from tallyard.operators.word_lists import WordLists

# Published VADER constants.
BOOST_BY_DISTANCE = {1: 1.0, 2: 0.95, 3: 0.9}
NEGATION_FACTOR = -0.74
BEFORE_BUT, AFTER_BUT = 0.5, 1.5
PER_EXCLAMATION, MAX_EXCLAMATIONS = 0.292, 4
PER_QUESTION, MANY_QUESTIONS = 0.18, 0.96
ALL_CAPS_BOOST = 0.733
NEVER_SO_FACTOR = 1.25
NORMALIZATION_ALPHA = 15

SENTIMENTS = ("negative", "neutral", "positive")
_TIE_TOLERANCE = "1e-9"


def match_lexicon_words(words: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return the rows whose ``word`` is in the lexicon, adding its ``weight``."""
    return lookup_join(words, lexicon, "word", "inner")


def score_lexicon_sentiment(
    words: DataFrame, keys: Sequence[str], lexicon: DataFrame
) -> DataFrame:
    """Average the weights of each document's matched words. A mean of exactly 0 is negative."""
    return (
        match_lexicon_words(words, lexicon)
        .groupBy(*columns(keys))
        .agg(
            *named_sql_exprs(
                matched_words="count(*)",
                mean_polarity="avg(weight)",
                direction="if(avg(weight) > 0, 'positive', 'negative')",
            )
        )
    )


def rule_sentiment(
    docs: DataFrame, keys: Sequence[str], text: ColumnOrName, lists: WordLists
) -> DataFrame:
    """Score lowercase text with the core rules: boosters, negation, "but" and punctuation.

    ``keys`` must uniquely identify a document. Each document gets a ``compound`` score from -1 to 1
    (null for null text) and ``negative``, ``neutral`` and ``positive`` proportions (null if it has
    no tokens).
    """
    texts = _with_emphasis(docs, keys, text)
    roles = _build_word_roles(lists.valence, lists.boosters, lists.negators)
    tokens = _score_tokens(
        texts.withColumn("_tokens", find_all("_text", BARE_TOKEN)), keys, roles
    )
    adjusted = _apply_context_rules(
        tokens,
        boost=lambda back: f"_role_{back}.boost",
        factor=lambda back: f"if(_role_{back}.negates, {NEGATION_FACTOR}d, 1)",
    )
    return _aggregate_document_scores(adjusted, keys)


def full_rule_sentiment(
    docs: DataFrame, keys: Sequence[str], text: ColumnOrName, lists: WordLists
) -> DataFrame:
    """Score original-case text with all rules, returning the same columns as ``rule_sentiment``.

    Extends the core rules with all-caps emphasis in mixed-case text, idioms, hedges, emoticons,
    words ending in "n't", and the special cases "no", "least", "never so" and "without doubt".
    Idioms, hedges and emoticons come from ``lists``. Overlaps resolve to the leftmost match, then
    the longest.
    """
    lexicons = [lists.idioms.union(lists.hedges), lists.emoticons]
    phrases, emoticons = (
        [row.word for row in lexicon.collect()] for lexicon in lexicons
    )
    normalized_text = replace("_text", lit("’"), lit("'"))
    # Tokens never contain a newline, so they can be joined and lowercased in a single call.
    lowercase_tokens = split(lower_case(array_join("_written", "\n")), "\n")
    tokenized = (
        _with_emphasis(docs, keys, text)
        .withColumn(
            "_written",
            find_all(normalized_text, _build_phrase_pattern(phrases, emoticons)),
        )
        .withColumn("_tokens", array_remove(lowercase_tokens, ""))
        .withColumn(
            "_mixed", expr(f"exists(_written, form -> NOT {_is_all_caps_sql('form')})")
        )
    )
    roles = _build_word_roles(
        _with_defaults(lists.valence, lists.idioms.union(lists.emoticons)),
        _with_defaults(lists.boosters, lists.hedges),
        lists.negators,
    )
    surface_forms = [
        f"get(_written, _place - {back}) AS _form_{back}"
        for back in (0, *BOOST_BY_DISTANCE)
    ]
    next_token_sql = "get(_tokens, _place + 1) AS _next"
    tokens = _score_tokens(
        tokenized, keys, roles, "_mixed", next_token_sql, *surface_forms
    )
    tokens = lookup_join(tokens, roles.toDF("_next", "_next_role"), "_next")
    is_negator_only = "_token = 'no' AND _next_role.valence IS NOT NULL"
    base_valence = expr(
        f"if({is_negator_only}, NULL, _value + signum(_value) * {_all_caps_boost_sql(0)})"
    )
    adjusted = _apply_context_rules(
        tokens.withColumn("_value", base_valence),
        boost=lambda back: f"(_role_{back}.boost + {_all_caps_boost_sql(back)})",
        factor=_negation_factor_sql,
    )
    return _aggregate_document_scores(adjusted, keys)


def unpivot_sentiment_scores(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot scores to one row per document and ``sentiment``, skipping those with no tokens."""
    proportions = pivot_longer(scores, SENTIMENTS, "sentiment", "proportion", keep=keys)
    numbered = ordered_category(proportions, "sentiment", SENTIMENTS, "sentiment_no")
    valid = numbered.where("proportion BETWEEN 0 AND 1")
    return valid.select(*columns([*keys, "sentiment", "sentiment_no", "proportion"]))


def _is_all_caps_sql(token_sql: str) -> str:
    return rf"({token_sql} RLIKE r'^[^\p{{Ll}}\p{{Lu}}]*+\p{{Lu}}\P{{Ll}}*+\z')"


def _all_caps_boost_sql(back: int) -> str:
    """Build SQL for the all-caps boost of the token ``back`` positions earlier."""
    return f"if(_mixed AND {_is_all_caps_sql(f'_form_{back}')}, {ALL_CAPS_BOOST}d, 0)"


def _build_phrase_pattern(phrases: Collection[str], emoticons: Collection[str]) -> str:
    """Extend ``BARE_TOKEN`` to match a phrase or standalone emoticon as a single token."""

    def build_alternation(literals: Collection[str]) -> str:
        """Build a regex alternation with a first-character lookahead so most tokens skip it."""
        first_chars = "".join(sorted({literal[:1] for literal in literals}))
        longest_first = "|".join(
            map(re.escape, sorted(literals, key=len, reverse=True))
        )
        return (
            f"(?=[{re.escape(first_chars)}])(?:{longest_first})"
            if first_chars
            else "(?!)"
        )

    emoticon_pattern = rf"(?<!\S){build_alternation(emoticons)}(?!\S)"
    phrase_pattern = rf"{build_alternation(phrases)}(?=[{ASCII_PUNCTUATION}]*+(?!\S))"
    return f"(?i:{emoticon_pattern}|{phrase_pattern})|{BARE_TOKEN}"


def _with_defaults(entries: DataFrame, defaults: DataFrame) -> DataFrame:
    return entries.unionByName(anti_join(defaults, entries, "word"))


def _negation_factor_sql(back: int) -> str:
    """Build SQL for the multiplier from the token ``back`` positions earlier, using all rules."""
    word_col = f"_back_{back}"
    intervening = ", ".join(["''", *(f"_back_{offset}" for offset in range(1, back))])
    in_scope_of_no = "_back_1 IN ('or', 'nor')" if back == 3 else "true"
    in_scope_of_least = (
        "coalesce(_back_2, '') NOT IN ('at', 'very')" if back == 1 else "false"
    )
    return f"""CASE
        WHEN {word_col} = 'no' THEN if({in_scope_of_no}, {NEGATION_FACTOR}d, 1)
        WHEN _role_{back}.valence IS NOT NULL THEN 1
        WHEN {word_col} = 'least' THEN if({in_scope_of_least}, {NEGATION_FACTOR}d, 1)
        WHEN {word_col} = 'never' AND ('so' IN ({intervening}) OR 'this' IN ({intervening})) THEN {NEVER_SO_FACTOR}d
        WHEN {word_col} = 'without' AND 'doubt' IN ({intervening}) THEN 1
        WHEN _role_{back}.negates OR endswith({word_col}, 'n\\'t') THEN {NEGATION_FACTOR}d
        ELSE 1 END"""


def _with_emphasis(
    docs: DataFrame, keys: Sequence[str], text: ColumnOrName
) -> DataFrame:
    def char_count_sql(char: str) -> str:
        return f"(octet_length(_text) - octet_length(replace(_text, '{char}')))"

    question_boosts_sql = (
        f"array(0d, 0d, {2 * PER_QUESTION}d, {3 * PER_QUESTION}d, {MANY_QUESTIONS}d)"
    )
    emphasis_sql = f"""{PER_EXCLAMATION}d * least({char_count_sql("!")}, {MAX_EXCLAMATIONS})
        + {question_boosts_sql}[least({char_count_sql("?")}, 4)]"""
    texts = docs.select(*columns(keys), column(text).alias("_text"))
    return texts.selectExpr("*", f"{emphasis_sql} AS _emphasis")


def _build_word_roles(
    valence: DataFrame, boosters: DataFrame, negators: DataFrame
) -> DataFrame:
    """Build one ``role`` struct per listed word. Words with a valence never boost or negate."""
    entries = (
        valence.selectExpr(
            "word", "weight AS valence", "double(NULL) AS boost", "false AS negates"
        )
        .union(boosters.selectExpr("word", "NULL", "weight", "false"))
        .union(negators.selectExpr("word", "NULL", "NULL", "true"))
    )
    role_sql = """struct(max(valence) AS valence, if(count(valence) = 0, max(boost), NULL) AS boost,
        count(valence) = 0 AND max(negates) AS negates)"""
    return entries.groupBy("word").agg(*named_sql_exprs(role=role_sql))


def _score_tokens(
    docs: DataFrame, keys: Sequence[str], roles: DataFrame, *extra_exprs: str
) -> DataFrame:
    """Return tokens that have a valence (``_value``), with the preceding words and their roles.

    The first row of each document is always kept, so documents with no scored tokens are retained.
    """
    first_but_sql = "array_position(_tokens, 'but') - 1 AS _but"
    tokens = (
        docs.selectExpr("*", "array_size(_tokens) AS _length", first_but_sql)
        .selectExpr("*", "posexplode_outer(_tokens) AS (_place, _token)")
        .selectExpr(
            *map(quote, [*keys, "_emphasis", "_length", "_but", "_place", "_token"]),
            *[
                f"get(_tokens, _place - {back}) AS _back_{back}"
                for back in BOOST_BY_DISTANCE
            ],
            *extra_exprs,
        )
    )
    joined = lookup_join(tokens, roles.toDF("_token", "_role"), "_token")
    scored = joined.where("_role.valence IS NOT NULL OR coalesce(_place, 0) = 0")
    for back in BOOST_BY_DISTANCE:
        scored = lookup_join(
            scored, roles.toDF(f"_back_{back}", f"_role_{back}"), f"_back_{back}"
        )
    return scored.selectExpr("*", "_role.valence AS _value")


def _apply_context_rules(
    tokens: DataFrame, boost: Callable[[int], str], factor: Callable[[int], str]
) -> DataFrame:
    """Boost then scale ``_value`` for each preceding token, nearest first, then weight by "but"."""
    for back, decay in BOOST_BY_DISTANCE.items():
        boosted_sql = (
            f"_value + if(_value < 0, -1, 1) * coalesce({boost(back)} * {decay}d, 0)"
        )
        tokens = tokens.withColumn("_value", expr(f"({boosted_sql}) * {factor(back)}"))
    but_weight_sql = f"""CASE WHEN _but < 0 OR _place = _but THEN 1
        WHEN _place < _but THEN {BEFORE_BUT}d ELSE {AFTER_BUT}d END"""
    return tokens.withColumn("_value", expr(f"coalesce(_value * {but_weight_sql}, 0)"))


def _aggregate_document_scores(tokens: DataFrame, keys: Sequence[str]) -> DataFrame:
    sums = tokens.groupBy(*columns(keys)).agg(
        *named_sql_exprs(
            _emphasis="max(_emphasis)",
            _total="if(max(_length) IS NULL, NULL, sum(_value))",
            _up="sum(if(_value > 0, _value + 1, 0))",
            _down="sum(if(_value < 0, 1 - _value, 0))",
            _flat="max(_length) - count_if(_value <> 0)",
        )
    )
    emphasized = sums.select(
        *columns([*keys, "_flat"]),
        *named_sql_exprs(
            _total=f"if(abs(_total) <= {_TIE_TOLERANCE}, 0, _total + signum(_total) * _emphasis)",
            _up=f"_up + if(_up - _down > {_TIE_TOLERANCE}, _emphasis, 0)",
            _down=f"_down + if(_down - _up > {_TIE_TOLERANCE}, _emphasis, 0)",
        ),
    )
    return emphasized.select(
        *columns(keys),
        *named_sql_exprs(
            compound=f"_total / sqrt(_total * _total + {NORMALIZATION_ALPHA})",
            negative="try_divide(_down, _up + _down + _flat)",
            neutral="try_divide(_flat, _up + _down + _flat)",
            positive="try_divide(_up, _up + _down + _flat)",
        ),
    )
