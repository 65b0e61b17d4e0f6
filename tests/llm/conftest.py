from collections.abc import Callable

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tallyard.sources.tables import get_table_path
from tests.llm.samples import CONFLICTING_COLUMN_NAMES


@pytest.fixture(scope="session")
def documents(table) -> Callable[[list[tuple]], DataFrame]:
    """Return a factory that builds a DataFrame from ``(doc_id, text[, lang])`` tuples.

    Extra columns are added to expose name collisions with the operators' own columns.
    """

    def make_documents(rows: list[tuple]) -> DataFrame:
        extra_fields = ", ".join(
            f"`{name}` string" for name in CONFLICTING_COLUMN_NAMES
        )
        padded_rows = [
            (*(*row, None)[:3], None, *CONFLICTING_COLUMN_NAMES[1:]) for row in rows
        ]
        return table(
            f"doc_id long, text string, lang string, {extra_fields}", padded_rows
        )

    return make_documents


@pytest.fixture(scope="session")
def stored_texts(tiny_dir) -> dict[int, str]:
    """Return the document texts of the smallest dataset, keyed by ``doc_id``."""
    columns = pq.read_table(get_table_path(tiny_dir, "documents")).to_pydict()
    return dict(zip(columns["doc_id"], columns["text"]))


@pytest.fixture(scope="session")
def corpus_db(tiny_dir) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in ("documents", "embeddings"):
        connection.read_parquet(get_table_path(tiny_dir, name)).create_view(name)
    return connection
