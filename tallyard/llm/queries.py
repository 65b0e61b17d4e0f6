"""Queries that run the operators on a data directory's ``documents`` and ``embeddings`` tables.

When an operator's output is as large as the corpus, its query returns checksums instead, which can
be used to compare runs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyard.llm.exact_dedup import find_exact_duplicates
from tallyard.llm.inner_products import top_inner_products
from tallyard.llm.jaccard_join import jaccard_components
from tallyard.llm.language_id import fit_language_model, identify_languages
from tallyard.llm.packing import pack_sequences
from tallyard.llm.pii import PII_TYPES, find_personal_data
from tallyard.llm.sentence_pieces import encode_pieces
from tallyard.llm.substring_dedup import remove_repeated_passages
from tallyard.llm.token_files import read_token_files, write_token_files
from tallyard.runtime.staging import generate_staging_path
from tallyard.sources.tables import get_table_path

_HELD_OUT = "crc32(string(doc_id)) % 4 = 2"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table: ``doc_id``, ``text`` and any additional columns."""
    return spark.read.parquet(get_table_path(data_dir, "documents"))


def token_file_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset and checksum.

    Without ``output_dir`` the files are temporary and last only as long as the application.
    """
    path = output_dir or generate_staging_path(spark)
    write_token_files(read_documents(spark, data_dir), path)
    tokens = read_token_files(spark, path)
    return tokens.selectExpr("doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_documents(spark, data_dir))


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    encoded = encode_pieces(read_documents(spark, data_dir))
    return encoded.selectExpr(
        "doc_id", "bigint(size(ids)) AS n_pieces", "ids", "round_trips"
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, span counts and a checksum of its strict-rule spans."""

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    pii_spans = find_personal_data(read_documents(spark, data_dir))
    return pii_spans.withColumn(
        "strict", expr("filter(spans, s -> NOT s.learned)")
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(strict, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in PII_TYPES
        ),
        f"sha2({format_spans('strict')}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
        "bigint(size(spans) - size(strict)) AS n_learned",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 inner products for every 100th vector, quantised to 10 fractional bits."""
    fixed_point = "x -> if(abs(x) < double('inf'), floor(1024 * double(x)), NULL)"
    embeddings = spark.read.parquet(get_table_path(data_dir, "embeddings"))
    vectors = embeddings.selectExpr(
        "vec_id", f"transform(embedding, {fixed_point}) AS embedding"
    )
    return top_inner_products(vectors.where("vec_id % 100 = 0"), vectors, k=10)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (Jaccard threshold 0.9 on 3-word shingles)."""
    return jaccard_components(
        read_documents(spark, data_dir), shingle_words=3, threshold=0.9
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% ``held_out`` split."""
    docs = read_documents(spark, data_dir)
    predictions = identify_languages(
        docs, fit_language_model(docs.where(f"NOT {_HELD_OUT}"))
    )
    return predictions.selectExpr(
        "doc_id", f"{_HELD_OUT} AS held_out", "lang_pred", "score"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location and checksum of each document chunk in the packed sequences."""
    sequences = pack_sequences(read_documents(spark, data_dir))
    pieces_expr = """transform(pieces, piece -> struct(
        piece.doc_id, piece.start, piece.length,
        crc32(substring(ids, int(4 * piece.offset + 1), int(4 * piece.length))) AS ids_crc32,
        piece.doc_tokens, sequence_id, piece.offset))"""
    output_cols = "doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset"
    return sequences.selectExpr(f"inline({pieces_expr}) AS ({output_cols})")


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed as duplicates of earlier documents, and checksum each result."""
    cleaned = remove_repeated_passages(read_documents(spark, data_dir))
    return cleaned.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )
