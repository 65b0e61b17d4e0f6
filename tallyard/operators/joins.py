"""Equi-joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    desc,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tallyard.functions.names import (
    column,
    columns,
    named_sql_exprs,
    as_name_list,
    quote,
)
from tallyard.runtime.sizing import (
    get_broadcast_threshold,
    decoded_bytes,
    once_per_table,
    get_shuffle_partitions,
    estimate_source_bytes,
)

Keys = str | Sequence[str]

_LOOKUP_KINDS = ("left", "inner", "left_semi", "left_anti")
_MAX_HOT_KEYS = 1000
_MAX_SALTS = 1024
# Salting a key with fewer rows would shuffle more replicated lookup rows than fact rows.
_MIN_HOT_ROWS = _MAX_SALTS


def equi_join(
    left: DataFrame,
    right: DataFrame,
    on: Keys,
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Join on same-named keys, returning the left columns first and each key column once."""
    keys = as_name_list(on)
    right_aliases = {key: f"_right_{index}" for index, key in enumerate(keys)}
    operator = "<=>" if null_safe else "="
    condition = " AND ".join(
        f"{quote(key)} {operator} {alias}" for key, alias in right_aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(right_aliases), expr(condition), how)
    return joined.drop(*right_aliases.values())


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Keys,
    how: str = "left",
    *,
    null_safe: bool = False,
    hot_keys_in: DataFrame | None = None,
    key_rows: str | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join a possibly skewed fact table to a lookup table with few rows per key.

    The lookup table is broadcast if its measured decoded size fits the broadcast threshold.
    Otherwise both sides are shuffled and the hot keys are salted. Hot keys are detected once per
    table by scanning ``facts``, or ``hot_keys_in`` if given as a cheaper source of the same keys.
    The scan is skipped if ``key_rows`` names a lookup column holding the fact row count per key.
    A shuffle join that is not ``null_safe`` uses ``tasks`` partitions if that exceeds the
    session's shuffle partition count.

    Null keys match nothing unless ``null_safe`` is set.
    """
    if how not in _LOOKUP_KINDS:
        raise ValueError(f"A lookup is one of {_LOOKUP_KINDS}, not {how!r}.")
    keys, spark = as_name_list(on), facts.sparkSession
    threshold = get_broadcast_threshold(spark)
    estimate_fits = estimate_source_bytes(lookup) <= threshold
    if estimate_fits and decoded_bytes(lookup) <= threshold:
        return equi_join(facts, broadcast(lookup), keys, how, null_safe)
    if estimate_fits or (
        how == "inner"
        and not facts.isStreaming
        and estimate_source_bytes(facts) <= threshold
    ):
        # Without a hint, Spark would broadcast one side based on its compressed file size.
        lookup = lookup.hint("merge")
    key_types_match = all(
        facts.schema[key].dataType == lookup.schema[key].dataType for key in keys
    )
    if facts.isStreaming or not key_types_match:
        return equi_join(facts, lookup, keys, how, null_safe)

    key_hash = xxhash64(*columns(keys)).alias("hash")
    num_partitions = max(tasks or 0, get_shuffle_partitions(spark))
    max_hot_keys = min(2 * num_partitions, _MAX_HOT_KEYS)
    if key_rows:
        hot_hashes = _top_hashes_by_count(
            lookup.select(key_hash, column(key_rows).alias("rows")), max_hot_keys
        )
    else:
        hot_hashes = _find_frequent_hashes(
            (facts if hot_keys_in is None else hot_keys_in).select(key_hash),
            max_hot_keys,
        )
    is_hot = xxhash64(*columns(keys)).isin(hot_hashes)
    num_salts = min(4 * num_partitions, _MAX_SALTS)
    # A retried task reads the same input partition, so unlike a random salt this is deterministic.
    salt = when(is_hot, spark_partition_id() % num_salts).otherwise(0)
    exploded_salts = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    salted = facts.withColumn("_salt", salt), lookup.withColumn("_salt", exploded_salts)
    if num_partitions > get_shuffle_partitions(spark):
        # Without hot keys the salt is a constant, which Spark drops from the join keys.
        partition_cols = columns([*keys, "_salt"] if hot_hashes else keys)
        salted = [side.repartition(num_partitions, *partition_cols) for side in salted]
    return equi_join(*salted, [*keys, "_salt"], how, null_safe).drop("_salt")


@once_per_table
def _find_frequent_hashes(hashes: DataFrame, most: int) -> list[int]:
    """Estimate the most frequent ``hash`` values using top-k sketches merged in parallel."""
    sketch = expr(f"approx_top_k(hash, {most}, {4 * most})").alias("top")
    partial_top_k = hashes.groupBy(spark_partition_id() % _MAX_SALTS).agg(sketch)
    counts = partial_top_k.selectExpr("inline(top) AS (hash, rows)")
    return _top_hashes_by_count(
        counts.groupBy("hash").agg(F.sum("rows").alias("rows")), most
    )


def _top_hashes_by_count(counts: DataFrame, most: int) -> list[int]:
    hot_counts = counts.where(f"rows >= {_MIN_HOT_ROWS}").orderBy(desc("rows"), "hash")
    return [row.hash for row in hot_counts.take(most)]


def natural_join(left: DataFrame, right: DataFrame, how: str = "left") -> DataFrame:
    """Run a lookup join on all column names that the two sides share."""
    common_cols = [name for name in left.columns if name in right.columns]
    if not common_cols:
        raise ValueError("The tables share no column to join on.")
    return lookup_join(left, right, common_cols, how)


def _distinct_keys(df: DataFrame, on: Keys) -> DataFrame:
    return df.select(*columns(as_name_list(on))).distinct()


def anti_join(left: DataFrame, right: DataFrame, on: Keys) -> DataFrame:
    """Return the rows of ``left`` whose key is not in ``right``."""
    return lookup_join(left, _distinct_keys(right, on), on, "left_anti")


def full_join(facts: DataFrame, lookup: DataFrame, on: Keys) -> DataFrame:
    """Run a lookup join that keeps the unmatched rows of both sides.

    Spark can neither broadcast a full outer join nor split its hot keys, so this unions a left
    join with the unmatched lookup rows.
    """
    unmatched = anti_join(lookup, facts, on)
    return lookup_join(facts, lookup, on).unionByName(
        unmatched, allowMissingColumns=True
    )


def flag_matches(
    left: DataFrame,
    right: DataFrame,
    on: Keys,
    name: str,
    hot_keys_in: DataFrame | None = None,
) -> DataFrame:
    """Add a flag that is 1 if the key is in ``right``, else 0. Duplicate keys add no rows."""
    right_keys = _distinct_keys(right, on).withColumn(name, lit(1))
    flagged = lookup_join(left, right_keys, on, hot_keys_in=hot_keys_in)
    return flagged.withColumn(name, coalesce(column(name), lit(0)))


def key_counts(left: DataFrame, right: DataFrame, on: Keys) -> DataFrame:
    """Return the ``left_rows`` and ``right_rows`` counts for each key in either table."""
    keys = [quote(key) for key in as_name_list(on)]
    combined = left.selectExpr(*keys, "true AS _left").union(
        right.selectExpr(*keys, "false AS _left")
    )
    return combined.groupBy(*keys).agg(
        *named_sql_exprs(left_rows="count_if(_left)", right_rows="count_if(NOT _left)")
    )


def audit_join(left: DataFrame, right: DataFrame, on: Keys) -> DataFrame:
    """Return one row of match and fan-out statistics for a left join, without running it."""
    keys_not_null = " AND ".join(
        f"{quote(key)} IS NOT NULL" for key in as_name_list(on)
    )
    per_key = key_counts(left, right, on).selectExpr(
        "left_rows AS l", "right_rows AS r", f"{keys_not_null} AS usable"
    )
    return per_key.agg(
        *named_sql_exprs(
            left_rows="coalesce(sum(l), 0)",
            right_rows="coalesce(sum(r), 0)",
            left_keys="count_if(usable AND l > 0)",
            right_keys="count_if(usable AND r > 0)",
            repeated_right_keys="count_if(usable AND r > 1)",
            unmatched_left_rows="coalesce(sum(if(usable AND r > 0, 0, l)), 0)",
            unmatched_right_keys="count_if(usable AND l = 0)",
            joined_rows="coalesce(sum(if(usable AND r > 0, l * r, l)), 0)",
        )
    )
