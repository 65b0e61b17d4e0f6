"""The corpus in this module, including its email addresses, is synthetic test data."""

import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.compare import assert_same_rows, index_by_key, records
from tests.llm.samples import get_reference_token_ids

ALPHABETS = {"aa": "abcde", "bb": "fghij", "cc": "klmno"}


def generate_text(lang: str, n_words: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(ALPHABETS[lang], k=4)) for _ in range(n_words))


def test_each_stage_processes_previous_stage_output(spark, documents, tmp_path):
    clean_rows = [
        (n, generate_text(lang, 120, n), lang)
        for n, lang in enumerate([*ALPHABETS] * 3)
    ]
    clean_rows += [(9, generate_text("aa", 50_000, 9), None)]
    rejected_rows = [
        (20, None, "aa"),
        (21, "", "bb"),
        (22, "1234 !", "cc"),
        (23, "語 語", None),
        (None, "abcd", "aa"),
    ]
    duplicates = [(30, clean_rows[0][1].replace(" ", "\n"), "aa"), clean_rows[1]]
    near_duplicates = [(40, clean_rows[2][1] + " klmn", "cc")]
    pii_rows = [(50, generate_text("bb", 40, 50) + " ann@example.org", "bb")]
    docs_df = documents(
        clean_rows + rejected_rows + duplicates + near_duplicates + pii_rows
    ).withColumn("n_chars", length("text").cast("long"))
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    sequences = records(
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    )

    stage_dfs = [
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(stage_df.dtypes == docs_df.dtypes for stage_df in stage_dfs)
    assert [
        sorted(row["doc_id"] for row in records(stage_df)) for stage_df in stage_dfs
    ] == [
        sorted([*range(10), 1, 30, 40, 50]),
        [*range(10), 40, 50],
        [*range(10), 50],
        [*range(10), 50],
    ]
    masked_by_id = index_by_key(stage_dfs[-1], "doc_id")
    expected_texts = {
        doc_id: text.replace("ann@example.org", "[EMAIL]")
        for doc_id, text, _ in clean_rows + pii_rows
    }
    assert {
        doc_id: (row["text"], row["n_chars"]) for doc_id, row in masked_by_id.items()
    } == {doc_id: (text, len(text)) for doc_id, text in expected_texts.items()}

    ids_by_doc = dict(
        zip(expected_texts, get_reference_token_ids(list(expected_texts.values())))
    )
    assert sum(sequence["n_tokens"] for sequence in sequences) == sum(
        map(len, ids_by_doc.values())
    )
    for sequence in sequences:
        for piece in sequence["pieces"]:
            piece_ids = np.frombuffer(
                sequence["ids"], "<u4", piece["length"], 4 * piece["offset"]
            )
            assert (
                piece_ids.tolist()
                == ids_by_doc[piece["doc_id"]][piece["start"] :][: piece["length"]]
            )

    output_files = sorted(Path(tmp_path / "out").rglob("*"))
    assert_same_rows(
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")), sequences
    )
    assert sorted(Path(tmp_path / "out").rglob("*")) == output_files


@pytest.mark.parametrize(("name", "apply"), corpus_pipeline.STAGES)
def test_each_stage_handles_empty_input(spark, documents, name, apply):
    result_df = apply(spark, documents([]), "unused")
    assert records(result_df) == []
    assert name == "packing" or result_df.columns == documents([]).columns


def test_unlabeled_corpus_drops_only_texts_without_letters(spark, documents):
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, documents([(1, "word"), (2, "12"), (3, None)]), "unused"
    )
    assert_same_rows(filtered_df, documents([(1, "word")]))
