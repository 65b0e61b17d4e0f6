import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from tallyard.operators import joins
from tallyard.operators.windows import with_row_number, with_group_stats
from tallyard.runtime.sizing import estimate_source_bytes
from tests.compare import (
    simulate_large_tables,
    assert_same_rows,
    get_executed_plan,
    settings,
)

FACTS = [("a", 1), ("a", 2), ("b", 3), (None, 4)]
LOOKUP = [("a", "A"), ("c", "C"), (None, "none")]


@pytest.fixture
def facts(table):
    return table("k string, n int", FACTS)


@pytest.fixture
def lookup(table):
    return table("k string, v string", LOOKUP)


@pytest.mark.usefixtures("either_size")
def test_join_types_return_expected_rows(facts, lookup):
    matched = [("a", 1, "A"), ("a", 2, "A")]
    assert_same_rows(joins.lookup_join(facts, lookup, "k", "inner"), matched)
    assert_same_rows(
        joins.natural_join(facts, lookup), [*matched, ("b", 3, None), (None, 4, None)]
    )
    assert_same_rows(joins.anti_join(facts, lookup, "k"), FACTS[2:])
    null_safe = joins.lookup_join(facts, lookup, "k", "inner", null_safe=True)
    assert_same_rows(null_safe, [*matched, (None, 4, "none")])
    assert_same_rows(
        joins.full_join(facts, lookup, "k"), facts.join(lookup, "k", "full")
    )


def test_flag_matches_does_not_duplicate_rows(facts, lookup):
    flagged = joins.flag_matches(facts, lookup.union(lookup), "k", "known")
    assert_same_rows(flagged, [("a", 1, 1), ("a", 2, 1), ("b", 3, 0), (None, 4, 0)])


def test_audit_join_reports_row_and_key_counts(facts, lookup):
    duplicated_lookup = lookup.union(lookup)
    assert joins.audit_join(facts, duplicated_lookup, "k").first().asDict() == {
        "left_rows": 4,
        "right_rows": 6,
        "left_keys": 2,
        "right_keys": 2,
        "repeated_right_keys": 2,
        "unmatched_left_rows": 2,
        "unmatched_right_keys": 1,
        "joined_rows": facts.join(duplicated_lookup, "k", "left").count(),
    }


def test_lookup_of_unknown_size_is_not_broadcast(spark, facts):
    rdd_lookup = spark.createDataFrame(
        spark.sparkContext.parallelize(LOOKUP), "k string, v string"
    )
    assert "BuildRight" not in get_executed_plan(
        joins.lookup_join(facts, rdd_lookup, "k")
    )


@pytest.mark.parametrize("hot_key", ["0L", "NULL"])
def test_hot_key_is_spread_across_partitions(spark, hot_key):
    facts = spark.range(0, 30_000, 1, 16).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS k"
    )
    lookup = spark.range(30_000).selectExpr("id AS k", "id AS v")
    with simulate_large_tables(spark), settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        joined = joins.lookup_join(facts, lookup, "k").withColumn(
            "task", spark_partition_id()
        )
        partition_counts = (
            joined.where(f"k <=> {hot_key} AND v <=> k")
            .groupBy("task")
            .count()
            .collect()
        )
    assert sum(row["count"] for row in partition_counts) == 10_000
    assert max(row["count"] for row in partition_counts) <= 5_000


@pytest.fixture(scope="module")
def compressed(spark, tmp_path_factory):
    """A two-million-row DataFrame backed by a Parquet file of only a few kilobytes."""
    path = str(tmp_path_factory.mktemp("compressed") / "keys.parquet")
    keys = pa.table({"k": np.arange(2_000_000)})
    encoding = {"use_dictionary": False, "column_encoding": "DELTA_BINARY_PACKED"}
    pq.write_table(keys, path, compression="zstd", **encoding)
    return spark.read.parquet(path)


def test_highly_compressed_table_is_not_treated_as_small(spark, compressed):
    assert estimate_source_bytes(compressed) < 100_000
    facts = spark.range(2_000_000).selectExpr("id % 7 AS k")
    assert "Broadcast" not in get_executed_plan(
        joins.lookup_join(facts, compressed, "k")
    )
    assert "Window" not in get_executed_plan(
        with_group_stats(compressed, total="sum(k)")
    )
    row_number_plan = get_executed_plan(with_row_number(compressed, ["k"]))
    assert re.search(r"Window .*windowspecdefinition\(_range#\d+, k#", row_number_plan)
    assert "Coalesce" not in row_number_plan


def test_hot_keys_are_detected_once_per_table(spark, compressed):
    def count_lookup_jobs(job_group: str) -> int:
        spark.sparkContext.setJobGroup(job_group, job_group)
        joins.lookup_join(compressed, spark.range(5).toDF("k"), "k")
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    with simulate_large_tables(spark):
        assert (
            count_lookup_jobs("first lookup") > 0 == count_lookup_jobs("second lookup")
        )
