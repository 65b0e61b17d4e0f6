import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyard.runtime.session import build_session
from tests.compare import simulate_large_tables, connect_duckdb
from tests.odd_tables import write_edge_case_tables, write_tables

_SPARK_SETTINGS = {
    "spark.sql.shuffle.partitions": "4",
    "spark.driver.memory": "3g",
    # The tests run many short queries, for which the JVM's optimising compiler never pays off.
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
    "spark.sql.codegen.cache.maxEntries": "2000",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("tallyard-tests", "local[4]", _SPARK_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(params=["small", "large"])
def either_size(request, spark) -> Iterator[None]:
    """Run a test twice: with the query plans for small inputs, then those for large inputs."""
    if request.param == "small":
        yield
    else:
        with simulate_large_tables(spark):
            yield


@pytest.fixture(scope="session")
def table(spark) -> Callable[[str, list[tuple]], DataFrame]:
    """Return a factory that builds a DataFrame from a DDL schema and row tuples."""

    def make_df(schema: str, rows: list[tuple]) -> DataFrame:
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        row_dicts = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(row_dicts, arrow_schema), schema
        )

    return make_df


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Return a copy of the sf0.01 directory with nulls, duplicates, hot keys and edge-case rows."""
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01", data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def odd_db(odd_dir):
    return connect_duckdb(odd_dir)


@pytest.fixture(scope="session")
def data_dir_of(tmp_path_factory, tiny_dir) -> Callable[..., str]:
    """Return a factory that writes lists of dicts to a data directory. Omitted tables are empty."""

    def make_data_dir(**tables: list[dict]) -> str:
        data_dir = tmp_path_factory.mktemp("data")
        write_tables(Path(tiny_dir), data_dir, tables)
        return str(data_dir)

    return make_data_dir
