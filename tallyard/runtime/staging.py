"""Staging of intermediate tables in the cluster's shared checkpoint directory.

A staged table survives executor loss, truncates lineage and supports column pruning.
"""

import functools
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyard.runtime.files import TempDirectory

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
PARQUET_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

_app_staging_dirs: dict[str, str] = {}
_scope_staging_dir: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the configured shared checkpoint directory without modifying the session.

    In local mode, fall back to ``hadoop.tmp.dir`` if none is configured.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach."
        )
    return sc._jsc.hadoopConfiguration().get("hadoop.tmp.dir")


def _get_app_staging_dir(spark: SparkSession) -> str:
    """Get or create this application's staging directory, which is deleted on exit."""
    root = get_checkpoint_root(spark)
    if root not in _app_staging_dirs:
        staging_dir = TempDirectory(spark, root, "tallyard")
        staging_dir.remove_at_exit()
        _app_staging_dirs[root] = staging_dir.location
    return _app_staging_dirs[root]


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """Delete tables staged inside the block when it exits, rather than at application exit."""
    staging_dir = TempDirectory(spark, _get_app_staging_dir(spark), "scope")
    token = _scope_staging_dir.set(staging_dir.location)
    try:
        yield
    finally:
        _scope_staging_dir.reset(token)
        staging_dir.remove()


def releases_stages(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap a job in a ``staging_scope``. Its result must read only inputs and written outputs."""

    @functools.wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with staging_scope(spark):
            return job(spark, *args, **kwargs)

    return wrapper


def generate_staging_path(spark: SparkSession) -> str:
    """Return a unique staging path that is cleaned up with the current scope."""
    return f"{_scope_staging_dir.get() or _get_app_staging_dir(spark)}/stage-{uuid.uuid4().hex}"


def stage(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet and return a DataFrame that reads it back."""
    spark = df.sparkSession
    path = path or generate_staging_path(spark)
    df.write.options(**PARQUET_COMPRESSION_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
