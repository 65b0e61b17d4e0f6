"""A plain Parquet table that supports incremental upserts."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyard.runtime.files import FlagFile

MergeFn = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class CurrentTable:
    """A table at ``<folder>/rows``, hashed on ``locality`` into at most ``buckets`` partitions.

    ``locality`` is a SQL expression over the table's key, such as its month; neither it nor
    ``buckets`` may change once the table exists. A merge rewrites only the affected partitions.
    Their new contents are fully staged before being published, so an interrupted merge either has
    no effect or is completed by the next merge. Only one writer is supported at a time, and a merge
    may insert and update rows but must not empty a partition.
    """

    spark: SparkSession
    folder: str
    schema: str
    locality: str
    buckets: int

    def exists(self) -> bool:
        """Return whether the table's initial write has completed."""
        return self._created.is_raised()

    def read(self) -> DataFrame:
        """Return the current rows, including those from a merge that is not yet fully published."""
        if not self.exists():
            return self._empty()
        current_df = self._scan(self._rows)
        if self._publishing.is_raised():
            pending_df = self._scan(self._pending)
            current_df = current_df.where(~self._is_near(pending_df)).union(pending_df)
        return current_df.drop("bucket")

    def merge(
        self, changes_df: DataFrame, merge_fn: MergeFn, initial: DataFrame | None = None
    ) -> None:
        """Overwrite the affected partitions with ``merge_fn(existing_df, changes_df)``.

        A new table starts from ``initial``, or empty if it is omitted. ``changes_df`` is read more
        than once. The merge is idempotent if ``merge_fn`` ignores changes it has already applied.
        """
        if not self.exists():
            merged_df = merge_fn(
                self._empty() if initial is None else initial, changes_df
            )
            self._write(self._bucketed(merged_df), self._rows, "STATIC")
            self._created.set(True)
            return
        if self._publishing.is_raised():
            self._publish()
        existing_df = (
            self._scan(self._rows).where(self._is_near(changes_df)).drop("bucket")
        )
        self._write(
            self._bucketed(merge_fn(existing_df, changes_df)), self._pending, "STATIC"
        )
        self._publishing.set(True)
        self._publish()

    @property
    def _rows(self) -> str:
        return f"{self.folder}/rows"

    @property
    def _pending(self) -> str:
        return f"{self.folder}/pending"

    @property
    def _created(self) -> FlagFile:
        return FlagFile(self.spark, f"{self.folder}/created")

    @property
    def _publishing(self) -> FlagFile:
        return FlagFile(self.spark, f"{self.folder}/publishing")

    @property
    def _bucket(self) -> str:
        return f"int(pmod(xxhash64({self.locality}), {self.buckets})) AS bucket"

    def _is_near(self, df: DataFrame) -> Column:
        """Build a partition filter for the rows in ``df``, collecting at most ``buckets`` values."""
        affected_buckets = df.selectExpr(self._bucket).distinct().collect()
        return col("bucket").isin([row.bucket for row in affected_buckets])

    def _empty(self) -> DataFrame:
        return self.spark.range(0).selectExpr(
            f"inline(CAST(NULL AS ARRAY<STRUCT<{self.schema}>>))"
        )

    def _scan(self, path: str) -> DataFrame:
        return self.spark.read.schema(f"{self.schema}, bucket int").parquet(path)

    def _bucketed(self, df: DataFrame) -> DataFrame:
        conformed_df = df.to(self._empty().schema)
        return conformed_df.selectExpr("*", self._bucket).hint("rebalance", "bucket")

    def _write(self, df: DataFrame, path: str, overwrite_mode: str) -> None:
        writer = df.write.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.partitionBy("bucket").parquet(path)

    def _publish(self) -> None:
        self._write(self._scan(self._pending), self._rows, "DYNAMIC")
        self._publishing.set(False)
