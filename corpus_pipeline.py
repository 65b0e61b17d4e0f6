"""Pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output and is checkpointed to Parquet before the next starts,
so losing an executor only recomputes the current stage. All stages except the last preserve their
input columns, including any besides ``doc_id``, ``text`` and ``lang``. Rows with a null id are
dropped, and every stage accepts empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tallyard.llm.corpus import releasing_shuffles
from tallyard.llm.exact_dedup import drop_exact_duplicates
from tallyard.llm.jaccard_join import drop_near_duplicates
from tallyard.llm.language_id import fit_language_model, filter_by_language
from tallyard.llm.packing import pack_sequences
from tallyard.llm.pii import mask_personal_data
from tallyard.llm.queries import read_documents
from tallyard.runtime.files import SharedPath
from tallyard.runtime.staging import stage, generate_staging_path, staging_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches no labelled language.

    ``lang`` may be null. If no row is labelled, only the id and letter checks apply.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.where(col("doc_id").isNotNull() & col("text").rlike(r"\p{L}"))
    return filter_by_language(docs, model)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace and keep the longest. Null is treated as empty."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def mask_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if the column exists."""
    masked = mask_personal_data(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per 1,024-token sequence, with its token ids and document segments."""
    return pack_sequences(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_copy),
    ("jaccard_join", keep_one_near_copy),
    ("pii", mask_identifiers),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed sequences.

    If ``output_dir`` is set, each stage's output is saved there under the stage name, and a rerun
    resumes after the last completed stage. Otherwise the outputs last until the application exits.
    """
    base_dir = output_dir or generate_staging_path(spark)
    docs = read_documents(spark, sf_dir)
    for name, transform in STAGES:
        path = f"{base_dir}/{name}"
        if SharedPath(spark, f"{path}/_SUCCESS").exists():
            docs = spark.read.parquet(path)
            continue
        with releasing_shuffles(spark), staging_scope(spark):
            docs = stage(transform(spark, docs, sf_dir), path)
    return docs
