"""Bulk column selection, validation and transformation."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    raise_error,
    regexp_replace,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tallyard.functions.categories import level_index, restrict_to_levels
from tallyard.functions.dates import parse_short_date
from tallyard.functions.names import column, columns

_NUMBER = r"^\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
_KINDS = {
    "numeric": (NumericType,),
    "text": (StringType,),
    "date": (DateType, TimestampType, TimestampNTZType),
}


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``ValueError`` if any of the columns are missing."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"No column named {missing}; the table has {df.columns}.")


def is_kind(df: DataFrame, name: str, *kinds: str) -> bool:
    """Return whether the column type matches any of ``kinds`` (``numeric``, ``text``, ``date``)."""
    return any(isinstance(df.schema[name].dataType, _KINDS[kind]) for kind in kinds)


def require_kind(df: DataFrame, name: str, *kinds: str) -> None:
    """Raise an error if the column is missing or its data type matches none of ``kinds``."""
    require_columns(df, [name])
    if not is_kind(df, name, *kinds):
        actual_type = df.schema[name].dataType.simpleString()
        raise TypeError(
            f"Column {name!r} must be {' or '.join(kinds)}, but it is {actual_type}."
        )


def column_names(
    df: DataFrame,
    names: Sequence[str] | None = None,
    *,
    exclude: Sequence[str] = (),
    prefix: str = "",
    positions: Iterable[int] | None = None,
    kind: str | None = None,
) -> list[str]:
    """Return column names matching all filters. Missing names are skipped; positions are 0-based."""
    candidates = (
        df.columns if positions is None else [df.columns[index] for index in positions]
    )
    return [
        name
        for name in (candidates if names is None else names)
        if name in candidates
        and name not in exclude
        and name.startswith(prefix)
        and (kind is None or is_kind(df, name, kind))
    ]


def select_columns(
    df: DataFrame, names: Sequence[str] | None = None, **filters
) -> DataFrame:
    """Select the columns matched by ``column_names``."""
    return df.select(*columns(column_names(df, names, **filters)))


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Apply old-to-new renames simultaneously, allowing swaps. Raise if a column is missing."""
    require_columns(df, mapping)
    return df.toDF(*[mapping.get(name, name) for name in df.columns])


def map_columns(
    df: DataFrame,
    names: Iterable[str],
    transform_fn: Callable[[Column], Column],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Transform each named column. If ``keep`` is given, drop other columns not listed in it."""
    transformed = {name: transform_fn(column(name)) for name in names}
    output_cols = df.columns if keep is None else [*keep, *transformed]
    return df.select(
        *[
            transformed[name].alias(name) if name in transformed else column(name)
            for name in output_cols
        ]
    )


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to SQL types. Values that cannot be cast become null.

    Strings such as ``5.0`` are accepted as integers, since many tools write integers that way.
    Strings such as ``5d`` or ``NaN`` are treated as non-numeric, although Spark's cast accepts them.
    """

    def cast_column(name: str, sql_type: str) -> Column:
        value = column(name)
        target_type = DataType.fromDDL(sql_type)
        if is_kind(df, name, "text") and isinstance(target_type, IntegralType):
            value = regexp_replace(value, r"\.0*+\z", "")
        elif is_kind(df, name, "text") and isinstance(target_type, FractionalType):
            value = when(value.rlike(_NUMBER), value)
        return value.try_cast(sql_type)

    return df.withColumns(
        {name: cast_column(name, sql_type) for name, sql_type in types.items()}
    )


def nullify(
    df: DataFrame, sentinels: Sequence[str], names: Sequence[str] | None = None
) -> DataFrame:
    """Replace sentinel values such as ``NULL`` or ``NA`` with null in string columns."""
    string_cols = column_names(df, names, kind="text")
    return map_columns(
        df, string_cols, lambda value: when(~value.isin(*sentinels), value)
    )


def ordered_category(
    df: DataFrame,
    name: str,
    levels: Sequence[str],
    index_col: str,
    labels: Sequence[str] | None = None,
) -> DataFrame:
    """Restrict a column to ``levels``, relabel them, and add the level index as ``index_col``."""
    return df.withColumns(
        {
            name: restrict_to_levels(name, levels, labels),
            index_col: level_index(name, levels),
        }
    )


def parse_dates(df: DataFrame, names: Iterable[str], strict: bool = False) -> DataFrame:
    """Parse month/day/two-digit-year strings. Invalid dates become null, or raise if ``strict``."""

    def parse_column(name: str) -> Column:
        parsed_date = parse_short_date(name)
        if not strict:
            return parsed_date
        error_message = concat(lit(f"Unreadable date in {name}: "), column(name))
        return when(
            column(name).isNotNull(), coalesce(parsed_date, raise_error(error_message))
        )

    return df.withColumns({name: parse_column(name) for name in names})
