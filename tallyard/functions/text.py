"""Cleaning and tokenizing free text. Every regex runs in time linear in the input length."""

import re
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    collate,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
)

from tallyard.functions.names import ColumnOrName, column
from tallyard.functions.strings import ASCII_SPACE, trim_space

# A token may contain single internal apostrophes or periods: don't, a.k.a.
TOKEN = r"[\p{L}\p{M}\p{N}_]+(?:['’.][\p{L}\p{M}\p{N}_]+)*+"
# Matches a word after punctuation has been removed.
WORD = r"[\p{L}\p{M}\p{N}]+"
# A whitespace-delimited token without leading or trailing ASCII punctuation. Java matches explicit
# character lists five times faster than the equivalent named classes.
ASCII_PUNCTUATION = re.escape(string.punctuation)
BARE_TOKEN = f"[^{ASCII_SPACE}{ASCII_PUNCTUATION}]+(?:[{ASCII_PUNCTUATION}]++[^{ASCII_SPACE}{ASCII_PUNCTUATION}]+)*+"

_COUNTED_WORD = r"[\p{L}\p{M}\p{Nd}_]+"
_NUMBER = r"[0-9](?:[.,]?[0-9])*+"
# The second branch captures an unclosed "<" and all that follows, so that it is scanned only once.
_TAG = r"<(?:[^>]*+>|(?<=(<))([^>]*+))"
_HTML_TAG = r"</?[A-Za-z][^<>]*+>"
_PUNCTUATION = r"[\p{P}\p{S}]"


def word_count(text: ColumnOrName) -> Column:
    """Count words, defined as runs of letters, combining marks, digits and underscores."""
    return regexp_count(column(text), lit(_COUNTED_WORD)).cast("bigint")


def lower_case(text: ColumnOrName) -> Column:
    """Lowercase text using Unicode rules, regardless of the system locale."""
    return lower(collate(column(text), "UNICODE")).cast("string collate UTF8_BINARY")


def clean_text(text: ColumnOrName, keep_apart: bool = False) -> Column:
    """Lowercase, trim, remove numbers and remove ``<...>`` tags, in that order.

    Words on either side of a tag are concatenated unless ``keep_apart`` is set.
    """
    trimmed = trim_space(lower_case(text), " \t\r\n")
    without_numbers = regexp_replace(trimmed, _NUMBER, "")
    return regexp_replace(without_numbers, _TAG, "$1$2 " if keep_apart else "$1$2")


def strip_markup(text: ColumnOrName) -> Column:
    """Replace each HTML tag with a space, preserving other text, including emoticons like ``<3``."""
    return regexp_replace(column(text), _HTML_TAG, " ")


def remove_punctuation(text: ColumnOrName) -> Column:
    """Delete punctuation and symbols without adding a space."""
    return regexp_replace(column(text), _PUNCTUATION, "")


def find_all(text: ColumnOrName, pattern: str) -> Column:
    """Return all matches of the pattern, in order."""
    return regexp_extract_all(column(text), lit(pattern), 0)
