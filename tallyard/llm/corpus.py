"""Shared helpers for document operators: input normalisation, Arrow batch sizing and staging."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    row_number,
    struct,
)

from tallyard.llm.ragged import bounded_slices
from tallyard.runtime.sizing import repartition_if_needed
from tallyard.runtime.staging import stage, generate_staging_path, staging_scope

# Bytes of text a task processes at a time. Bounds memory use regardless of the input batch size.
SLICE_BYTES = 4 << 20
# Leave headroom: a Spark batch includes the row that exceeds its limit, and should fit one slice.
_BATCH_BYTES = SLICE_BYTES * 7 // 8

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _id_and_text_columns() -> list[Column]:
    text = make_valid_utf8(coalesce(col("text").cast("string"), lit("")))
    return [col("doc_id").cast("long").alias("doc_id"), text.alias("text")]


def select_texts(docs: DataFrame) -> DataFrame:
    """Return non-null ``doc_id`` and ``text`` columns, replacing invalid UTF-8 with U+FFFD."""
    return repartition_if_needed(
        docs.where("doc_id IS NOT NULL").select(*_id_and_text_columns()), "doc_id"
    )


def wrap_rows(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, nesting all input columns in ``row`` to avoid name clashes."""
    return docs.where("doc_id IS NOT NULL").select(
        *_id_and_text_columns(), struct("*").alias("row")
    )


def unwrap_and_deduplicate(wrapped_df: DataFrame, *keys: str) -> DataFrame:
    """Unwrap ``wrap_rows`` output and deduplicate on ``keys``, keeping the longest text."""
    longest_first = Window.partitionBy(*keys).orderBy(
        length("row.text").desc(), "row.text"
    )
    return (
        wrapped_df.withColumn("copy", row_number().over(longest_first))
        .where("copy = 1")
        .select("row.*")
    )


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join. Use on the smaller side when both sides grow with the corpus.

    Without the hint, Spark would broadcast it whenever its compressed files happen to be small.
    """
    return df.hint("shuffle_hash")


def total_text_bytes(texts: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return texts.agg(F.sum(octet_length("text"))).first()[0] or 0


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches to fit in one slice, unless the session already sets a limit.

    Spark's default batch holds up to 64 MB, and each task keeps several off-heap copies of it.
    The setting is not restored, because Spark reads it only at execution time.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, _BATCH_BYTES)


def release_memory() -> None:
    """Return freed memory to the operating system.

    Python workers are reused across tasks. Arrow's allocator and the system allocator (NumPy and
    the tokenizers) would each retain their peak allocation, and neither can reuse the other's.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def slice_batches(
    batches: Iterable[pa.RecordBatch], *col_names: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries so the named columns total at most about ``limit`` bytes."""
    release_memory()
    for batch in batches:
        row_sizes = sum(
            pc.binary_length(batch[name]).fill_null(0).to_numpy() for name in col_names
        )
        for row_slice in bounded_slices(row_sizes, limit):
            yield batch[row_slice]
    release_memory()


def map_texts(
    texts: DataFrame, batch_fn: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply ``batch_fn`` to batches bounded by ``text`` size. It must return a dict of columns."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            yield pa.record_batch(batch_fn(batch))

    limit_arrow_batch_size(texts.sparkSession)
    return texts.mapInArrow(map_partition, schema)


class WorkerSingleton:
    """An object built lazily from broadcast data once per Python worker and reused across tasks."""

    def __init__(self, spark: SparkSession, factory: Callable, *factory_args):
        self._build = factory
        self._slot = spark.sparkContext.broadcast({"arguments": factory_args})

    def get(self):
        cache = self._slot.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["arguments"])
        return cache["built"]


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each action, for steps that write tables."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def materialize_and_clean_up(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Stage the result of ``build_fn`` and delete its intermediate tables and shuffle files."""
    path = generate_staging_path(spark)
    with releasing_shuffles(spark), staging_scope(spark):
        return stage(build_fn(), path)
