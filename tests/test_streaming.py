"""Test streaming queries with out-of-order micro-batches and injected failures."""

import random
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyard.catalog import all_queries
from tallyard.plans.definitions import sql_definition
from tallyard.sources.current_table import CurrentTable
from tallyard.sources.tables import read_table_stream
from tallyard.streaming.grocery import live_weekly_traffic
from tallyard.streaming.live_table import LiveTable, make_additive_merge
from tallyard.streaming.metro import stream_metro_page_refresh
from tests.compare import assert_same_rows, connect_duckdb
from tests.odd_tables import build_arrow_table

# Maps each query to its (streaming, static) input tables.
INPUTS = {
    "stream_monthly_sales": (["order_lines"], ["order_customers"]),
    "stream_return_rates": (["order_lines", "order_returns"], []),
    "stream_weekly_traffic": (["shopper_visits"], []),
    "stream_review_sentiment": (["food_reviews"], ["word_lists"]),
}


def append_input_file(data_dir: Path, table_name: str, rows) -> None:
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def sample_half(tiny_dir: str, table_name: str, split_index: int):
    rows = pq.read_table(f"{tiny_dir}/{table_name}.parquet")
    return rows.take(
        random.Random(table_name).sample(range(len(rows)), len(rows))[split_index::2]
    )


@pytest.mark.parametrize("query", INPUTS)
def test_batch_replay_is_idempotent(spark, tiny_dir, tmp_path, monkeypatch, query):
    streaming_tables, static_tables = INPUTS[query]
    data_dir = tmp_path / "data"
    apply_batch = LiveTable.apply_batch

    def refresh():
        return all_queries()[query](spark, str(data_dir), tmp_path / "out")

    def apply_then_fail(*args):
        apply_batch(*args)
        raise RuntimeError("stopped before the batch was committed")

    for name in static_tables:
        append_input_file(data_dir, name, pq.read_table(f"{tiny_dir}/{name}.parquet"))
    for name in streaming_tables:
        append_input_file(data_dir, name, sample_half(tiny_dir, name, 0))
    refresh()
    for name in streaming_tables:
        append_input_file(data_dir, name, sample_half(tiny_dir, name, 1))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="committed"
    ):
        patch.setattr(LiveTable, "apply_batch", apply_then_fail)
        refresh()
    assert_same_rows(refresh(), connect_duckdb(tiny_dir).sql(sql_definition(query)))


def test_running_stream_processes_new_files(spark, tiny_dir, tmp_path):
    append_input_file(
        tmp_path, "shopper_visits", sample_half(tiny_dir, "shopper_visits", 0)
    )
    live = live_weekly_traffic(
        read_table_stream(spark, tmp_path, "shopper_visits"), f"{tmp_path}/out"
    )
    streaming_query = live.follow("0 seconds")
    try:
        streaming_query.processAllAvailable()
        append_input_file(
            tmp_path / "later",
            "shopper_visits",
            sample_half(tiny_dir, "shopper_visits", 1),
        )
        staged_file = tmp_path / "later" / "shopper_visits.parquet" / "part-0.parquet"
        (tmp_path / "shopper_visits.parquet" / "part-1.parquet").hardlink_to(
            staged_file
        )
        streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    assert_same_rows(
        live.result(),
        connect_duckdb(tiny_dir).sql(sql_definition("stream_weekly_traffic")),
    )


def test_page_refresh_keeps_latest_successful_fetch_per_url(spark, tiny_dir, tmp_path):
    def make_fetch(page_id: int, url: str, day: int, *areas: str) -> dict:
        cells = "".join(f"<tr><td>{area}" for area in areas)
        html = (
            f"<table class=wikitable><tr><th>Metropolitan area{cells}"
            if areas
            else "moved"
        )
        return {
            "page_id": page_id,
            "url": url,
            "fetched_at": datetime(2025, 1, day),
            "html": html,
        }

    def refresh(*fetches: dict) -> list[tuple]:
        append_input_file(
            tmp_path,
            "metro_pages",
            build_arrow_table(tiny_dir, "metro_pages", list(fetches)),
        )
        df = stream_metro_page_refresh(spark, str(tmp_path), tmp_path / "out")
        return sorted(df.select("url", "area").collect())

    assert (
        len(refresh(make_fetch(1, "a", 1, "X", "Y"), make_fetch(2, "b", 1, "Z"))) == 3
    )
    assert refresh(make_fetch(3, "a", 5, "W"), make_fetch(4, "b", 5)) == [("a", "W")]
    failed = make_fetch(6, "a", 9) | {"html": None}
    assert refresh(
        make_fetch(5, "b", 3, "late"), make_fetch(0, "a", 5, "tied"), failed
    ) == [("a", "W")]


def test_merge_recovers_from_partial_publish(spark, table, tmp_path, monkeypatch):
    current = CurrentTable(spark, str(tmp_path), "k int, v string", "k", buckets=64)

    def upsert(target_df, updates_df):
        return target_df.join(updates_df, "k", "left_anti").unionByName(updates_df)

    def publish_one_row_then_fail(self):
        self._write(self._scan(self._pending).where("k = 2"), self._rows, "DYNAMIC")
        raise RuntimeError("stopped while publishing")

    current.merge(table(current.schema, [(1, "old"), (2, "old"), (3, "old")]), upsert)
    initial_files = set((tmp_path / "rows").glob("*/*.parquet"))
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="publishing"
    ):
        patch.setattr(CurrentTable, "_publish", publish_one_row_then_fail)
        current.merge(table(current.schema, [(2, "new"), (3, "new")]), upsert)
    assert_same_rows(current.read(), [(1, "old"), (2, "new"), (3, "new")])
    assert (
        sum(file.exists() for file in initial_files) == 2
    ), "reading must write nothing"

    current.merge(table(current.schema, []), upsert)
    stored_df = spark.read.parquet(f"{tmp_path}/rows").drop("bucket")
    assert_same_rows(stored_df, [(1, "old"), (2, "new"), (3, "new")])
    assert (
        sum(file.exists() for file in initial_files) == 1
    ), "the untouched partition stays"


def test_small_batches_do_not_rewrite_files_until_merged(spark, table, tmp_path):
    current = CurrentTable(
        spark, str(tmp_path), "k int, n bigint, batch_id bigint", "k", buckets=2
    )
    live = LiveTable(None, current, make_additive_merge(["k"]), merge_every=3)
    total, files = 0, set()
    for batch_id, row_count in enumerate([8, 8, 0, 8, 8]):
        batch = table("k int, n bigint", [(key, 1) for key in range(row_count)])
        for _ in range(2 if batch_id >= 3 else 1):
            live.apply_batch(batch, batch_id)
        total += row_count
        assert live.result().selectExpr("sum(n)").first() == (total,)
        previous_files = files
        files = set((tmp_path / "rows").glob("*/*.parquet"))
        assert (files == previous_files) == (batch_id % 3 != 0)
