"""Incremental exact deduplication of a corpus that arrives in batches.

Two texts are duplicates if they are identical after removing all ASCII whitespace. Each batch is
stored as an immutable *snapshot*, a directory of four tables:

    texts     distinct normalised texts, bucketed by SHA-256 digest
    filters   size-bounded binary fuse filters over those digests
    members   documents, each with the number of the first snapshot that contains its text
    about     snapshot number and counts; written last, so it also serves as a commit marker

Duplicates within a new batch are grouped by digest, with partial aggregation before the shuffle.
The distinct digests are then probed against each earlier snapshot's filters. Only the candidates
are joined to that snapshot's buckets, which are not shuffled, and verified byte by byte.
"""

import functools
import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, length, lit, replace, sha2, unhex

from tallyard.llm.corpus import (
    wrap_rows,
    materialize_and_clean_up,
    hint_shuffle_join,
    select_texts,
    unwrap_and_deduplicate,
)
from tallyard.llm.fuse_filter import FuseFilter
from tallyard.llm.words import WHITESPACE
from tallyard.operators.arrays import group_by_partition_id
from tallyard.operators.joins import lookup_join
from tallyard.operators.windows import with_group_stats
from tallyard.runtime.sizing import get_shuffle_partitions
from tallyard.runtime.staging import (
    PARQUET_COMPRESSION_OPTIONS,
    stage,
    generate_staging_path,
)

KEYS_PER_FILTER = 1 << 19


@dataclass(frozen=True)
class Snapshot:
    """A completed snapshot. ``number`` is its 0-based index in ingestion order."""

    spark: SparkSession
    path: str
    number: int
    n_buckets: int
    n_texts: int
    n_filters: int

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Snapshot":
        return cls(spark, path, **spark.read.parquet(f"{path}/about").first().asDict())

    def texts(self) -> DataFrame:
        """Read ``digest`` and ``content`` as a bucketed table."""
        with _temp_table_name(self.spark) as name:
            self.spark.sql(
                f"""CREATE TABLE {name} (digest binary, content string) USING parquet
                CLUSTERED BY (digest) INTO {self.n_buckets} BUCKETS LOCATION {{path}}""",
                path=f"{self.path}/texts",
            )
            return self.spark.table(name)

    def filters(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/filters")

    def members(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/members")


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Bucketing requires a catalog entry. The table is external, so dropping it keeps the files.
    """
    name = f"tallyard_buckets_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _normalized_text() -> Column:
    return functools.reduce(
        lambda text, char: replace(text, lit(char)), WHITESPACE, col("text")
    )


def _digest(content: Column) -> Column:
    return unhex(sha2(content, 256))


def add_snapshot(
    docs: DataFrame,
    path: str,
    prior_snapshots: Sequence[Snapshot] = (),
    keys_per_filter: int = KEYS_PER_FILTER,
) -> Snapshot:
    """Match a batch against all ``prior_snapshots`` and write it to the new directory ``path``."""
    spark = docs.sparkSession
    normalized = select_texts(docs).select(
        "doc_id", length("text").alias("n_chars"), _normalized_text().alias("content")
    )
    hashed = normalized.withColumn("digest", _digest(col("content")))

    # Use one bucket per shuffle partition so the groupBy output is already partitioned by bucket.
    n_buckets = get_shuffle_partitions(spark)
    distinct_texts = hashed.groupBy("digest").agg(F.min("content").alias("content"))
    with _temp_table_name(spark) as name:
        writer = distinct_texts.write.bucketBy(n_buckets, "digest").options(
            **PARQUET_COMPRESSION_OPTIONS
        )
        writer.saveAsTable(name, format="parquet", path=f"{path}/texts")

    n_texts = spark.read.schema(distinct_texts.schema).parquet(f"{path}/texts").count()
    n_filters = max(math.ceil(n_texts / keys_per_filter), 1)
    metadata = dict(
        number=len(prior_snapshots),
        n_buckets=n_buckets,
        n_texts=n_texts,
        n_filters=n_filters,
    )
    batch = Snapshot(spark, path, **metadata)
    _build_filters(batch).write.parquet(f"{path}/filters")

    members = hashed.drop("content").withColumn("home", lit(batch.number))
    if prior_snapshots:
        matches = functools.reduce(
            DataFrame.union,
            (_find_snapshot_matches(prior, batch) for prior in prior_snapshots),
        )
        first_seen = stage(
            matches.groupBy("digest").agg(F.min("number").alias("first_holder"))
        )
        joined = lookup_join(stage(members), first_seen, "digest")
        members = joined.withColumn("home", least("home", "first_holder")).drop(
            "first_holder"
        )
    members.write.options(**PARQUET_COMPRESSION_OPTIONS).parquet(f"{path}/members")
    metadata_cols = [lit(value).alias(name) for name, value in metadata.items()]
    spark.range(0, 1, 1, 1).select(*metadata_cols).write.parquet(f"{path}/about")
    return batch


def _keys(batch: Snapshot, n_groups: int) -> DataFrame:
    """Return each digest with its 64-bit hash ``key`` and ``group`` (key modulo ``n_groups``)."""
    keyed = batch.texts().selectExpr("digest", "xxhash64(digest) AS key")
    return keyed.withColumn("group", expr(f"int(pmod(key, {n_groups}))"))


def _build_filters(batch: Snapshot) -> DataFrame:
    def build_filter(keys: pa.Table) -> pa.Table:
        fuse_filter = FuseFilter.of(keys["key"].to_numpy().view(np.uint64))
        serialized = {
            **fuse_filter._asdict(),
            "fingerprints": fuse_filter.fingerprints.tobytes(),
        }
        return pa.Table.from_pylist(
            [{"filter_no": keys["group"][0].as_py(), **serialized}]
        )

    grouped_keys = group_by_partition_id(
        _keys(batch, batch.n_filters).drop("digest"), "group", batch.n_filters
    )
    schema = "filter_no long, seed long, segment_length long, fingerprints binary"
    return grouped_keys.applyInArrow(build_filter, schema)


def prefilter_digests(batch: Snapshot, snapshot: Snapshot) -> DataFrame:
    """Return the digests in ``batch`` that pass the fuse filters of ``snapshot``.

    The filters grow with the corpus, so they are cogrouped with the digests instead of broadcast.
    If the batch is larger than the snapshot, filters are replicated to bound the digests per task.
    """
    n_groups = snapshot.n_filters * math.ceil(batch.n_filters / snapshot.n_filters)
    group_expr = (
        f"explode(sequence(int(filter_no), {n_groups - 1}, {snapshot.n_filters}))"
    )
    filters = snapshot.filters().withColumn("group", expr(group_expr))

    def probe_filters(keys: pa.Table, filter_table: pa.Table) -> pa.Table:
        is_candidate = np.zeros(len(keys), bool)
        for row in filter_table.to_pylist():
            fingerprints = np.frombuffer(row["fingerprints"], np.uint8)
            fuse_filter = FuseFilter(row["seed"], row["segment_length"], fingerprints)
            is_candidate |= fuse_filter.may_contain(
                keys["key"].to_numpy().view(np.uint64)
            )
        return keys.select(["digest"]).filter(is_candidate)

    grouped_keys = group_by_partition_id(_keys(batch, n_groups), "group", n_groups)
    cogrouped = grouped_keys.cogroup(group_by_partition_id(filters, "group", n_groups))
    return cogrouped.applyInArrow(probe_filters, "digest binary")


def _find_snapshot_matches(snapshot: Snapshot, batch: Snapshot) -> DataFrame:
    """Return the digests in ``batch`` whose content has a byte-for-byte match in ``snapshot``."""
    candidates = batch.texts().join(
        hint_shuffle_join(prefilter_digests(batch, snapshot)), "digest"
    )
    stored_texts = snapshot.texts().withColumnRenamed("content", "stored").hint("merge")
    # An equality predicate would add the text to the join key and force a shuffle of the buckets.
    same_bytes = (
        "octet_length(content) <= octet_length(stored) AND startswith(content, stored)"
    )
    matches = candidates.join(stored_texts, "digest").where(same_bytes)
    return matches.select("digest", lit(snapshot.number).alias("number"))


def duplicate_groups(snapshots: Sequence[Snapshot]) -> DataFrame:
    """Return every ``doc_id`` with its ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Each duplicate group keeps the document with the most code points before normalisation,
    breaking ties by smallest id.
    """
    members = functools.reduce(
        DataFrame.unionByName, (snapshot.members() for snapshot in snapshots)
    )
    grouped = with_group_stats(
        members,
        ["home", "digest"],
        keep_id="min_by(doc_id, struct(-n_chars, doc_id))",
        group_size="count(*)",
    )
    return grouped.selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id = keep_id AS kept",
        "lower(hex(digest)) AS text_sha256",
    )


def find_exact_duplicates(docs: DataFrame, batches: int = 2) -> DataFrame:
    """Compute ``duplicate_groups`` for a table, ingested as ``batches`` consecutive id ranges.

    Only one batch's texts are shuffled at a time, and the batch count does not affect the result.
    Null, empty and whitespace-only texts are all equal, and texts are always compared in full.
    Repeated rows are each counted and get the same result. Rows with a null id are dropped, as are
    extra columns. Empty input returns no rows.
    """
    spark = docs.sparkSession

    def ingest() -> DataFrame:
        probabilities = [i / batches for i in range(1, batches)]
        boundaries = (
            docs.approxQuantile("doc_id", probabilities, 0.01) if probabilities else []
        )
        snapshots: list[Snapshot] = []
        for low, high in pairwise(
            [None, *sorted({int(boundary) for boundary in boundaries}), None]
        ):
            batch = docs if low is None else docs.where(f"doc_id > {low}")
            batch = batch if high is None else batch.where(f"doc_id <= {high}")
            snapshots.append(
                add_snapshot(batch, generate_staging_path(spark), tuple(snapshots))
            )
        return duplicate_groups(snapshots)

    return materialize_and_clean_up(spark, ingest)


def drop_exact_duplicates(docs: DataFrame, batches: int = 2) -> DataFrame:
    """Return one copy of each row kept by ``find_exact_duplicates``, with all input columns."""
    canonical_docs = find_exact_duplicates(docs, batches).where("kept")
    keys = canonical_docs.selectExpr("doc_id", "unhex(text_sha256) AS digest")
    wrapped_df = wrap_rows(docs).select(
        "doc_id", _digest(_normalized_text()).alias("digest"), "row"
    )
    return unwrap_and_deduplicate(
        wrapped_df.join(hint_shuffle_join(keys), keys.columns, "left_semi"),
        *keys.columns,
    )
