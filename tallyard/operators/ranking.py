"""Sorting, ranking and top-k selection. Nulls sort last in both directions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import expr, rank, row_number

from tallyard.functions.names import ColumnOrName, column, columns, quote
from tallyard.operators.joins import lookup_join
from tallyard.operators.windows import with_row_number, with_running_aggregates

# For k up to this threshold, Spark limits each partition to its local top k before the shuffle.
_GROUP_LIMIT_CONF_KEY = "spark.sql.optimizer.windowGroupLimitThreshold"


def asc_key(value: ColumnOrName) -> Column:
    """Return an ascending sort key with nulls last."""
    return column(value).asc_nulls_last()


def desc_key(value: ColumnOrName) -> Column:
    """Return a descending sort key with nulls last."""
    return column(value).desc_nulls_last()


def _to_sort_keys(order_by: Sequence[ColumnOrName]) -> list[Column]:
    return [asc_key(key) if isinstance(key, str) else key for key in order_by]


def _can_push_down_limit(df: DataFrame, k: int) -> bool:
    return k <= int(df.sparkSession.conf.get(_GROUP_LIMIT_CONF_KEY))


def with_sort_position(
    df: DataFrame, order_by: Sequence[ColumnOrName], name: str = "sort_no"
) -> DataFrame:
    """Add a 1-based sort position, which unlike row order is preserved on write."""
    return with_row_number(df, _to_sort_keys(order_by), name=name)


def head(df: DataFrame, n: int, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Return the first ``n`` rows in the given order."""
    return df.orderBy(*_to_sort_keys(order_by)).limit(n)


def with_rank(
    df: DataFrame, order_by: Sequence[ColumnOrName], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``rank_no``, each row's 1-based rank in its group. ``order_by`` must break every tie."""
    numbered = with_row_number(df, _to_sort_keys(order_by), by, "rank_no")
    return numbered.withColumn("rank_no", expr("int(rank_no)"))


def top_k(
    df: DataFrame, k: int, order_by: Sequence[ColumnOrName], by: Sequence[str] = ()
) -> DataFrame:
    """Return at most the first ``k`` rows of each group, with their ``rank_no``."""
    if not _can_push_down_limit(df, k):
        return with_rank(df, order_by, by).where(f"rank_no <= {k}")
    window = Window.partitionBy(*columns(by)).orderBy(*_to_sort_keys(order_by))
    candidates = df if by else head(df, k, order_by)
    return candidates.withColumn("rank_no", row_number().over(window)).where(
        f"rank_no <= {k}"
    )


def top_k_with_ties(
    df: DataFrame, k: int, value: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's top ``k`` rows by ``value``, including ties, which share ``rank_no``."""
    if _can_push_down_limit(df, k):
        window = Window.partitionBy(*columns(by)).orderBy(desc_key(value))
        return df.withColumn("rank_no", rank().over(window)).where(f"rank_no <= {k}")
    scored = df.withColumn("_score", column(value))
    score_counts = scored.groupBy(*columns(by), "_score").agg(expr("count(*) AS _ties"))
    ranks = with_running_aggregates(
        score_counts, [desc_key("_score")], by, sums={"_upto": column("_ties")}
    ).select(*columns(by), "_score", expr("_upto - _ties + 1 AS rank_no"))
    top_scores = ranks.where(f"rank_no <= {k}").withColumn(
        "rank_no", expr("int(rank_no)")
    )
    return lookup_join(
        scored, top_scores, [*by, "_score"], "inner", null_safe=True
    ).drop("_score")


def rank_levels_by_mean(
    df: DataFrame, level: str, value: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per level with its ``mean`` and ``level_no``, its rank by ascending mean."""
    means = df.groupBy(*columns([*by, level])).agg(expr(f"avg({quote(value)}) AS mean"))
    return with_row_number(means, _to_sort_keys(["mean", level]), by, "level_no")
