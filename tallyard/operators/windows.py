"""Window calculations that do not require a whole group to fit in one task.

A Spark window sends each group to a single task. Here, group statistics are aggregated and joined
back, and ordered calculations run per range partition and are then combined with the aggregates of
the preceding ranges. The query plans do not depend on input size.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    expr,
    greatest,
    lit,
    spark_partition_id,
    struct,
    when,
)

from tallyard.functions.names import ColumnOrName, alias_columns, column, columns, quote
from tallyard.operators.joins import equi_join, lookup_join
from tallyard.runtime.sizing import get_shuffle_partitions
from tallyard.runtime.staging import stage


def with_group_stats(
    df: DataFrame, by: Sequence[str] = (), **stats: Column | str
) -> DataFrame:
    """Add group-level aggregates to every row. Null keys form their own group.

    Each statistic is one aggregate call, given as a Column or a SQL string: ``mean="avg(price)"``.
    """
    agg_exprs = {
        name: expr(stat) if isinstance(stat, str) else stat
        for name, stat in stats.items()
    }
    if not by:
        global_stats = df.agg(struct(*alias_columns(agg_exprs))).scalar()
        return (
            df.withColumn("_stats", global_stats).select("*", "_stats.*").drop("_stats")
        )
    group_stats = stage(
        df.groupBy(*columns(by)).agg(*alias_columns({**agg_exprs, "_size": count("*")}))
    )
    return lookup_join(
        df, group_stats, by, "left", null_safe=True, key_rows="_size"
    ).drop("_size")


def with_group_count(df: DataFrame, by: Sequence[str], name: str = "n") -> DataFrame:
    """Add the group's row count to every row."""
    return with_group_stats(df, by, **{name: "count(*)"})


def share_within(
    df: DataFrame, by: Sequence[str], value_col: str, name: str = "share"
) -> DataFrame:
    """Add each row's share of its group's total, or null if that total is 0."""
    with_totals = with_group_stats(df, by, _whole=f"sum({quote(value_col)})")
    return with_totals.withColumn(
        name, expr(f"try_divide({quote(value_col)}, _whole)")
    ).drop("_whole")


@dataclass(frozen=True)
class _RunningAggregates:
    """The output columns of ``with_running_aggregates``, mapped to their input expressions."""

    sums: Mapping[str, Column]
    maxima: Mapping[str, Column]
    totals: Mapping[str, Column]

    def within(
        self, partition_keys: Sequence[str], sort_cols: list[Column]
    ) -> dict[str, Column]:
        window = Window.partitionBy(*columns(partition_keys)).orderBy(*sort_cols)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return {
            **{
                name: F.sum(value).over(running_window)
                for name, value in self.sums.items()
            },
            **{
                name: F.max(value).over(running_window)
                for name, value in self.maxima.items()
            },
            **{
                name: F.sum(value).over(full_window)
                for name, value in self.totals.items()
            },
        }

    def carried_in(self, ranged_df: DataFrame, by: Sequence[str]) -> DataFrame:
        """Compute each range's carry-over aggregates for groups that span multiple ranges."""
        range_aggs = ranged_df.groupBy(*columns(by), "_range").agg(
            *[
                F.sum(value).alias(name)
                for name, value in {**self.sums, **self.totals}.items()
            ],
            *[F.max(value).alias(name) for name, value in self.maxima.items()],
        )
        window = Window.partitionBy(*columns(by)).orderBy("_range")
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        carry = struct(
            *[
                F.sum(column(name)).over(preceding_window).alias(name)
                for name in self.sums
            ],
            *[
                F.max(column(name)).over(preceding_window).alias(name)
                for name in self.maxima
            ],
            *[
                F.sum(column(name)).over(full_window).alias(name)
                for name in self.totals
            ],
        )
        spans_ranges = (count("*").over(full_window) > 1).alias("_spanning")
        carry_df = range_aggs.select(
            *columns(by), "_range", carry.alias("_carry"), spans_ranges
        )
        return carry_df.where("_spanning").drop("_spanning")

    def completed(self) -> dict[str, Column]:
        carry = column("_carry")
        return {
            **{
                name: coalesce(carry[name] + column(name), column(name), carry[name])
                for name in self.sums
            },
            **{name: greatest(carry[name], column(name)) for name in self.maxima},
            **{name: coalesce(carry[name], column(name)) for name in self.totals},
        }


def assign_ranges(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition ``df`` evenly by ``order_by`` and add the partition ID as ``_range``.

    The boundaries are sampled, so the result is staged to keep them stable.
    """
    partitioned_df = df.repartitionByRange(*columns(order_by))
    return stage(partitioned_df.withColumn("_range", spark_partition_id()))


def assign_key_ranges(df: DataFrame, key_col: str) -> DataFrame:
    """Like ``assign_ranges``, but bucket a unique numeric key by quantile to avoid a shuffle."""
    num_ranges = get_shuffle_partitions(df.sparkSession)
    quantiles = df.approxQuantile(
        key_col, [n / num_ranges for n in range(1, num_ranges)], 0.1 / num_ranges
    )
    splits = [-math.inf, *sorted(set(quantiles) or {0.0}), math.inf]
    bucketed_df = Bucketizer(
        splits=splits, inputCol=key_col, outputCol="_bucket"
    ).transform(df)
    return bucketed_df.withColumn("_range", expr("int(_bucket)")).drop("_bucket")


def with_running_aggregates(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    by: Sequence[str] = (),
    *,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running ``sums`` and ``maxima`` through the current row, and group-level ``totals``.

    ``order_by`` must be unique within each group. Null values are ignored. An existing ``_range``
    column based on ``order_by`` is reused, so several calculations can share one range assignment.
    """
    aggregates = _RunningAggregates(sums or {}, maxima or {}, totals or {})
    sort_cols = columns(order_by)
    has_ranges = "_range" in df.columns
    ranged_df = df if has_ranges else assign_ranges(df, [*by, *sort_cols])
    keys = [*by, "_range"]
    partitioned_df = ranged_df.repartitionById(
        get_shuffle_partitions(df.sparkSession), "_range"
    )
    partial_df = partitioned_df.withColumns(aggregates.within(keys, sort_cols))
    carry_df = aggregates.carried_in(ranged_df, by)
    if has_ranges and by:
        joined_df = lookup_join(
            partial_df, stage(carry_df), keys, null_safe=True, hot_keys_in=ranged_df
        )
    else:
        # Safe to broadcast: groups are contiguous, so at most two per range cross a boundary.
        joined_df = equi_join(
            partial_df, broadcast(carry_df), keys, "left", null_safe=True
        )
    result = joined_df.withColumns(aggregates.completed()).drop("_carry")
    return result if has_ranges else result.drop("_range")


def with_row_number(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    by: Sequence[str] = (),
    name: str = "row_no",
) -> DataFrame:
    """Add a consecutive 64-bit row number within each group, starting at 1."""
    return with_running_aggregates(df, order_by, by, sums={name: lit(1)})


def with_running_count(
    df: DataFrame,
    condition: Column,
    order_by: Sequence[ColumnOrName],
    by: Sequence[str] = (),
    name: str = "marker_count",
) -> DataFrame:
    """Add a running count of rows matching ``condition``, e.g. to number records by first line."""
    return with_running_aggregates(
        df, order_by, by, sums={name: when(condition, 1).otherwise(0)}
    )


def with_lag(
    df: DataFrame,
    lag_cols: Mapping[str, str],
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    offset: int = 1,
) -> DataFrame:
    """Add columns lagged by ``offset`` rows per group; ``lag_cols`` maps output to source names."""
    numbered_df = stage(with_row_number(df, order_by, by, "_position"))
    lagged_df = numbered_df.select(
        *columns(by),
        (column("_position") + offset).alias("_position"),
        *[column(source).alias(name) for name, source in lag_cols.items()],
    )
    joined_df = equi_join(
        numbered_df, lagged_df, [*by, "_position"], "left", null_safe=True
    )
    return joined_df.drop("_position")


def with_stack_bounds(
    df: DataFrame, by: Sequence[str], order_by: Sequence[ColumnOrName], value_col: str
) -> DataFrame:
    """Add ``stack_low`` and ``stack_high``, stacking positive values above 0 and negatives below."""
    value = quote(value_col)
    stack_sums = {
        "_up": expr(f"greatest({value}, 0)"),
        "_down": expr(f"least({value}, 0)"),
    }
    stacked_df = with_running_aggregates(df, order_by, by, sums=stack_sums).selectExpr(
        "*",
        f"if({value} < 0, _down, _up - {value}) AS stack_low",
        f"if({value} >= 0, _up, _down - {value}) AS stack_high",
    )
    return stacked_df.drop(*stack_sums)
