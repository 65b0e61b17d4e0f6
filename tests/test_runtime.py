import os
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tallyard.runtime.concurrency import run_concurrently
from tallyard.runtime.sizing import estimate_source_bytes
from tallyard.runtime.staging import (
    CHECKPOINT_DIR_KEY,
    get_checkpoint_root,
    stage,
    staging_scope,
)
from tallyard.sources.tables import read_table, get_table_path


def test_size_estimate_equals_total_input_file_size(spark, tiny_dir):
    lines, returns = (
        read_table(spark, tiny_dir, name) for name in ("order_lines", "order_returns")
    )
    file_bytes = sum(
        os.path.getsize(get_table_path(tiny_dir, name))
        for name in ("order_lines", "order_returns")
    )
    assert (
        estimate_source_bytes(
            lines.join(returns, "order_id").groupBy("category").count()
        )
        == file_bytes
    )


def test_stage_writes_to_shared_checkpoint_dir(spark):
    staged = stage(spark.range(10).selectExpr("id AS `odd name.x`"))
    assert staged.count() == 10
    assert all(
        get_checkpoint_root(spark).removeprefix("file:") in file
        for file in staged.inputFiles()
    )


def test_staging_scope_cleans_up_only_its_own_files(spark):
    def files_exist(df) -> bool:
        return all(os.path.exists(urlparse(file).path) for file in df.inputFiles())

    outer_df = stage(spark.range(3))
    with staging_scope(spark):
        (scoped_df,) = run_concurrently(spark, lambda: stage(spark.range(3)))
        assert files_exist(scoped_df)
    assert files_exist(outer_df) and not files_exist(scoped_df)


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={CHECKPOINT_DIR_KEY: "hdfs:///shared"}
    )
    assert get_checkpoint_root(session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(5).count, lambda: "second") == [
        5,
        "second",
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
