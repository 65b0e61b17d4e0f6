"""Incremental table maintenance with Structured Streaming and ``foreachBatch``."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyard.functions.names import named_sql_exprs
from tallyard.operators.joins import equi_join
from tallyard.runtime.files import SharedPath
from tallyard.runtime.staging import stage, staging_scope
from tallyard.sources.current_table import CurrentTable

# Takes the stored rows, a batch's changes and the batch ID. Must be idempotent, because a batch
# that was already applied can be replayed after a restart.
BatchMergeFn = Callable[[DataFrame, DataFrame, int], DataFrame]

# Micro-batches per merge, for tables that grow with their input.
MERGE_INTERVAL = 64


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class LiveTable:
    """A table that is incrementally updated from a stream.

    Each micro-batch is reduced by ``summarise`` and merged into ``table`` by ``combine``.
    ``present`` transforms the stored rows into the final result at read time.

    A merge rewrites whole partitions, and a few scattered keys can touch all of them. To limit
    write amplification, a growing table merges only once every ``merge_every`` batches. This value
    must not change between runs. The other batches write their changes next to the table, and
    ``result`` merges them on read, so ``combine`` must accept changes from several batches at once.
    """

    stream: DataFrame
    table: CurrentTable
    combine: BatchMergeFn
    summarise: Callable[[DataFrame], DataFrame] = _identity
    present: Callable[[DataFrame], DataFrame] = _identity
    output_mode: str = "append"
    merge_every: int = 1

    def catch_up(self) -> DataFrame:
        """Process all data that arrived since the last run, then stop and return the result."""
        self._writer().trigger(availableNow=True).start().awaitTermination()
        return self.result()

    def follow(self, interval: str = "1 minute") -> StreamingQuery:
        """Start a query that processes new files every ``interval`` until it is stopped."""
        return self._writer().trigger(processingTime=interval).start()

    def result(self) -> DataFrame:
        """Return the result as of the last applied batch, including unmerged changes."""
        df = self.table.read()
        if SharedPath(self.table.spark, self._changes_folder).exists():
            (latest_batch_id,) = (
                self._stored_changes("_batch bigint").selectExpr("max(_batch)").first()
            )
            if latest_batch_id is not None:
                df = self.combine(
                    df, self._changes_up_to(latest_batch_id), latest_batch_id
                )
        return self.present(df)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the table, or store its changes for a later merge."""
        with staging_scope(batch.sparkSession):
            changes = self.summarise(batch)
            if self.table.exists() and self.merge_every > 1:
                slot = batch_id % self.merge_every
                tagged_changes = changes.selectExpr("*", f"{batch_id}L AS _batch")
                tagged_changes.write.mode("overwrite").parquet(
                    f"{self._changes_folder}/_slot={slot}"
                )
                if slot:
                    return
                changes = self._changes_up_to(batch_id)
            elif self.table.exists():
                changes = stage(changes)
            self.table.merge(
                changes, lambda stored, updates: self.combine(stored, updates, batch_id)
            )

    @property
    def _changes_folder(self) -> str:
        return f"{self.table.folder}/changes"

    def _stored_changes(self, schema: str | None = None) -> DataFrame:
        return self.table.spark.read.load(self._changes_folder, "parquet", schema)

    def _changes_up_to(self, batch_id: int) -> DataFrame:
        """Return the changes written since the last merge before ``batch_id``."""
        last_merged_id = (batch_id - 1) // self.merge_every * self.merge_every
        return (
            self._stored_changes()
            .where(f"_batch > {last_merged_id}")
            .drop("_batch", "_slot")
        )

    def _writer(self) -> DataStreamWriter:
        writer = self.stream.writeStream.outputMode(self.output_mode).foreachBatch(
            self.apply_batch
        )
        return writer.option("checkpointLocation", f"{self.table.folder}/checkpoint")


def make_upsert_merge(keys: Sequence[str]) -> BatchMergeFn:
    """Return a merge function that upserts changed rows by ``keys``."""

    def upsert(stored: DataFrame, changes: DataFrame, batch_id: int) -> DataFrame:
        unchanged = equi_join(
            stored, changes.select(*keys), keys, "left_anti", null_safe=True
        )
        return unchanged.unionByName(changes)

    return upsert


def make_additive_merge(keys: Sequence[str]) -> BatchMergeFn:
    """Return a merge function that adds a batch's metrics to each key's totals exactly once.

    Each stored row records the ``batch_id`` that last updated it, so replays can be detected.
    """

    def accumulate(stored: DataFrame, changes: DataFrame, batch_id: int) -> DataFrame:
        is_replay = f"max(batch_id) >= {batch_id}"
        sums = {
            name: f"if({is_replay}, sum({name}) FILTER (WHERE batch_id IS NOT NULL), sum({name}))"
            for name in changes.columns
            if name not in keys
        }
        agg_exprs = named_sql_exprs(
            **sums, batch_id=f"greatest(max(batch_id), {batch_id}L)"
        )
        return (
            stored.unionByName(changes, allowMissingColumns=True)
            .groupBy(*keys)
            .agg(*agg_exprs)
        )

    return accumulate
