"""Decoding, trimming and parsing short strings."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    decode,
    length,
    lit,
    replace,
    substr,
    substring_index,
    try_validate_utf8,
    when,
)

from tallyard.functions.names import ColumnOrName, column

ASCII_SPACE = " \t\n\v\f\r"
NO_BREAK_SPACE = "\u00a0"

_INTEGER = r"^-?[0-9]++\z"
_DECIMAL = r"^-?[0-9]++(?:\.[0-9]++)?\z"


def trim_space(text: ColumnOrName, characters: str = ASCII_SPACE) -> Column:
    """Trim ``characters`` from both ends. Spark's built-in ``trim`` leaves tabs and newlines."""
    return btrim(column(text), lit(characters))


def decode_text(raw: ColumnOrName, fallback: str = "ISO-8859-1") -> Column:
    """Decode bytes as UTF-8, using the ``fallback`` encoding if they are not valid UTF-8."""
    raw = column(raw).cast("binary")
    return coalesce(try_validate_utf8(raw.cast("string")), decode(raw, fallback))


def strip_literals(text: ColumnOrName, literals: Iterable[str]) -> Column:
    """Remove every occurrence of each literal, in the order given, and trim the result."""
    text = column(text)
    for literal in literals:
        text = replace(text, lit(literal))
    return trim_space(text)


def first_field(text: ColumnOrName, separator: str = ",") -> Column:
    """Return the trimmed text before the first separator."""
    return trim_space(
        substring_index(column(text), separator, 1), ASCII_SPACE + NO_BREAK_SPACE
    )


def parse_integer(text: ColumnOrName) -> Column:
    """Parse digits with an optional minus sign as a bigint; return null for anything else."""
    text = column(text)
    return when(text.rlike(_INTEGER), text.try_cast("bigint"))


def parse_number(text: ColumnOrName, thousands: str | None = ",") -> Column:
    """Parse digits with an optional minus sign and fraction as a double; otherwise return null.

    A plain cast would also accept ``1e5``, ``NaN`` and ``12d``.
    """
    text = replace(column(text), lit(thousands)) if thousands else column(text)
    return when(text.rlike(_DECIMAL), text.try_cast("double"))


def split_key_value(line: ColumnOrName, key_pattern: str) -> tuple[Column, Column]:
    """Split a ``key: value`` line. If no key matches, return a null key and the whole line."""
    line = column(line)
    has_key = line.rlike(f"^(?:{key_pattern}):")
    key = substring_index(line, ":", 1)
    return when(has_key, key), when(has_key, substr(line, length(key) + 2)).otherwise(
        line
    )
