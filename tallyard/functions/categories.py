"""Column expressions for categorical labels and ordered levels."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import array_position, coalesce, get, lit, nullifzero, when

from tallyard.functions.names import ColumnOrName, column


def level_index(value: ColumnOrName, levels: Sequence[str]) -> Column:
    """Return the 1-based index of the value in ``levels``, or null if it is not listed."""
    return nullifzero(array_position(lit(list(levels)), column(value))).cast("int")


def restrict_to_levels(
    value: ColumnOrName, levels: Sequence[str], labels: Sequence[str] | None = None
) -> Column:
    """Return the value (or its label, if given) when it is in ``levels``, otherwise null."""
    if labels is None:
        return when(column(value).isin(*levels), column(value))
    if len(labels) != len(levels):
        raise ValueError("Give exactly one label for each level.")
    return get(lit(list(labels)), level_index(value, levels) - 1)


def label_cases(cases: Mapping[str, Column], default: str | None = None) -> Column:
    """Return the label of the first true condition, or ``default`` if all are false (not null)."""
    labels = [when(condition, label) for label, condition in cases.items()]
    if default is not None:
        labels.append(
            when(reduce(and_, (~condition for condition in cases.values())), default)
        )
    return coalesce(*labels)
