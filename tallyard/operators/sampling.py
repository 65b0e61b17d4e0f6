"""Seeded randomness that depends on keys alone, not on row order, partitioning or retries."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from tallyard.functions.names import ColumnOrName, column
from tallyard.operators.filters import drop_nulls
from tallyard.operators.joins import lookup_join
from tallyard.operators.ranking import head
from tallyard.operators.windows import with_row_number
from tallyard.runtime.staging import stage

_FRACTION_BITS = 53


def seeded_uniform(key: ColumnOrName, seed: int) -> Column:
    """Return a uniformly distributed value in [0, 1) that is deterministic per key and seed."""
    bits = shiftrightunsigned(xxhash64(lit(seed), column(key)), 64 - _FRACTION_BITS)
    return bits / float(2**_FRACTION_BITS)


def sample_n(df: DataFrame, n: int, key: str, seed: int) -> DataFrame:
    """Sample exactly ``n`` rows (or all, if fewer) without replacement. ``key`` must be unique."""
    random_value = seeded_uniform(key, seed)
    return head(
        df.where(random_value < _estimate_sample_threshold(df, n, random_value)),
        n,
        [random_value, key],
    )


def _estimate_sample_threshold(df: DataFrame, n: int, random_value: Column) -> float:
    """Find a threshold that keeps just over ``n`` rows, so tasks do not each send ``n`` rows."""
    fraction = (n + 6 * math.sqrt(n) + 10) / max(df.count(), 1)
    while fraction < 1 and df.where(random_value < fraction).count() < n:
        fraction *= 2
    return fraction


def build_pseudonym_mapping(
    df: DataFrame, id_col: str, pseudonym_col: str, seed: int
) -> DataFrame:
    """Build a random one-to-one mapping of the column's K distinct non-null values onto 1 to K."""
    distinct_ids = drop_nulls(df.select(column(id_col)), id_col).distinct()
    return with_row_number(
        distinct_ids, [seeded_uniform(id_col, seed), id_col], name=pseudonym_col
    )


def pseudonymize(df: DataFrame, pseudonym_cols: dict[str, str], seed: int) -> DataFrame:
    """Replace identifier columns with randomly assigned sequential pseudonyms.

    ``pseudonym_cols`` maps each identifier column to the name of its replacement. Anyone who knows
    the seed and the identifiers can reproduce the mapping, so keep the seed private.
    """
    result_df = df
    for id_col, pseudonym_col in pseudonym_cols.items():
        mapping = stage(build_pseudonym_mapping(df, id_col, pseudonym_col, seed))
        result_df = lookup_join(result_df, mapping, id_col, hot_keys_in=df).drop(id_col)
    return result_df
