"""Helpers for referencing columns whose names may contain spaces, dots, hyphens or newlines."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr

ColumnOrName = Column | str


def quote(name: str) -> str:
    """Quote a name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def column(value: ColumnOrName) -> Column:
    """Return the column with exactly this name. A ``Column`` is returned unchanged."""
    return value if isinstance(value, Column) else expr(quote(value))


def columns(values: Iterable[ColumnOrName]) -> list[Column]:
    """Apply ``column`` to each value."""
    return [column(value) for value in values]


def as_name_list(names: str | Iterable[str]) -> list[str]:
    """Normalise a single name or an iterable of names to a list."""
    return [names] if isinstance(names, str) else list(names)


def named_sql_exprs(**sql_exprs: str) -> list[Column]:
    """Build aliased columns from SQL expressions, for use in ``select`` and ``agg``."""
    return [
        expr(f"{expression} AS {quote(name)}") for name, expression in sql_exprs.items()
    ]


def alias_columns(expressions: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key in the mapping."""
    return [expression.alias(name) for name, expression in expressions.items()]
