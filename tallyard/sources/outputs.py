"""Write each of a job's result tables to a subdirectory of the same name in the output location."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyard.runtime.concurrency import run_concurrently
from tallyard.runtime.staging import get_checkpoint_root

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Outputs:
    """A job's output location. Each write overwrites only the target table."""

    spark: SparkSession
    folder: str

    @classmethod
    def at(
        cls, spark: SparkSession, output_dir: str | None, job_name: str
    ) -> "Outputs":
        """Return an output location, defaulting to a new directory under the checkpoint root."""
        if not output_dir:
            output_dir = f"{get_checkpoint_root(spark).rstrip('/')}/tallyard-outputs/{job_name}-{uuid4().hex}"
        _log.info("Writing %s to %s", job_name, output_dir)
        return cls(spark, str(output_dir))

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table and return a DataFrame that reads it back for downstream steps."""
        df.write.mode("overwrite").parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write_all(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and write independent tables concurrently."""

        def make_write_action(name: str) -> Callable[[], DataFrame]:
            return lambda: self.write(name, builders[name]())

        return dict(
            zip(
                builders,
                run_concurrently(self.spark, *map(make_write_action, builders)),
            )
        )
