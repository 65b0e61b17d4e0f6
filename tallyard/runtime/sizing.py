"""Table size estimation and partition sizing.

File sizes are available without running a job, but compression makes them an unreliable measure of
data volume. They are only used to choose a task count or to skip measuring a table.
"""

import functools
import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from tallyard.functions.names import columns, quote

_MIN_BYTES_PER_TASK = 32 << 10
_ROW_GROUP_BYTES = 128 << 20
_BYTES_PER_VALUE = 8
_TABLE_CACHE_SIZE = 512
# To avoid idle cores, a task may receive as little as this fraction of the maximum task size.
_MIN_LOAD_FACTOR = 1 / 128


def estimate_source_bytes(df: DataFrame) -> int:
    """Estimate the total input size of ``df``. Spark reports unknown sizes as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def once_per_table[T](scan: Callable[..., T]) -> Callable[..., T]:
    """Memoize ``scan`` by query plan and arguments while the input files are unchanged."""
    get_table_cache = functools.lru_cache(_TABLE_CACHE_SIZE)(lambda *cache_key: {})

    @functools.wraps(scan)
    def wrapper(df: DataFrame, *args) -> T:
        files_hash = hash(frozenset(df.inputFiles()))
        cache = get_table_cache(
            df.semanticHash(),
            df.schema.simpleString(),
            files_hash,
            estimate_source_bytes(df),
        )
        if args not in cache:
            cache[args] = scan(df, *args)
        return cache[args]

    return wrapper


@once_per_table
def decoded_bytes(df: DataFrame) -> int:
    """Scan ``df`` to measure its uncompressed size in bytes."""
    row_size_expr = " + ".join(map(_build_value_size_expr, df.schema.fields))
    return df.selectExpr(f"coalesce(sum(0L + {row_size_expr}), 0)").first()[0]


def _build_value_size_expr(field: StructField) -> str:
    value_expr = quote(field.name)
    if not isinstance(field.dataType, AtomicType):
        value_expr = f"string({value_expr})"
    elif not isinstance(field.dataType, StringType | BinaryType):
        return str(_BYTES_PER_VALUE)
    return f"{_BYTES_PER_VALUE} + coalesce(octet_length({value_expr}), 0)"


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold``, in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_task_slots(spark: SparkSession) -> int:
    """Return a task count that saturates the cluster, even if it is still acquiring executors."""
    return max(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark))


def compute_task_count(spark: SparkSession, total_size: int, max_task_size: int) -> int:
    """Return the task count for ``total_size``, at most ``max_task_size`` each, in full task waves.

    Adaptive query execution coalesces small shuffle partitions but never splits uniformly large ones.
    """
    num_cores = spark.sparkContext.defaultParallelism
    min_tasks = total_size / max_task_size
    return max(
        min(
            num_cores * math.ceil(min_tasks / num_cores),
            math.ceil(min_tasks / _MIN_LOAD_FACTOR),
        ),
        1,
    )


def repartition_if_needed(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ahead of compute-heavy work, but only if the scan would leave cores idle."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    source_bytes = estimate_source_bytes(df)
    num_tasks = min(num_cores, math.ceil(source_bytes / _MIN_BYTES_PER_TASK))
    if (
        num_tasks <= 1
        or source_bytes >= num_cores * _ROW_GROUP_BYTES
        or len(df.inputFiles()) >= num_tasks
    ):
        return df
    return df.repartition(num_tasks, *columns(keys))


def repartition_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition rows evenly by a unique key so later per-key operations avoid a shuffle."""
    repartitioned_df = repartition_if_needed(df, *keys)
    return (
        df.repartition(*columns(keys)) if repartitioned_df is df else repartitioned_df
    )
