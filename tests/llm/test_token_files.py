import zlib
from collections import Counter
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyard.llm import stream_vbyte, tokenizing
from tallyard.llm.queries import token_file_index
from tallyard.llm.ragged import Ragged, lengths_to_offsets
from tallyard.llm.token_files import (
    read_token_file,
    read_token_files,
    write_token_files,
)
from tallyard.llm.tokenizing import BYTE_BPE, TextEncoder, tokenizer_file
from tests.compare import assert_same_rows, records
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    get_reference_token_ids,
    generate_random_words,
)

EDGE_CASE_TEXT_STRATEGY = st.text(" \t\n\r 　 \x85\x1fab's1.é語", max_size=30)


def load_encoder(name: str) -> TextEncoder:
    return TextEncoder(Path(tokenizer_file(name)).read_text(), np.dtype("<u4"))


def ragged_to_lists(ragged: Ragged) -> list[list[int]]:
    return [ragged.row(index).tolist() for index in range(len(ragged.lengths))]


@pytest.mark.parametrize("name", [BYTE_BPE, "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(name):
    texts = pa.array([text or "" for text in EDGE_CASE_TEXTS])
    assert ragged_to_lists(
        load_encoder(name).encode(texts, 0)
    ) == get_reference_token_ids(EDGE_CASE_TEXTS, name)


def test_word_splitting_and_cache_eviction_preserve_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMO_BYTES", 300)
    encoder = load_encoder(BYTE_BPE)
    reference_tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_BPE))

    @given(st.lists(EDGE_CASE_TEXT_STRATEGY, max_size=6))
    @settings(max_examples=300, deadline=None, database=None)
    def assert_matches_reference(texts):
        expected = [[*reference_tokenizer.encode(text).ids, 7] for text in texts]
        assert (
            ragged_to_lists(encoder.encode(pa.array(texts, pa.string()), 7)) == expected
        )

    assert_matches_reference()


def test_stream_vbyte_encodes_known_example():
    numbers = Ragged(np.array([1, 0x0302, 0x060504, 0x0A090807, 11]), np.array([0, 5]))
    control, data = stream_vbyte.encode(numbers)
    assert control.values.tolist() == [0b11_10_01_00, 0]
    assert data.values.tolist() == [*range(1, 12), 0, 0, 0]


@given(
    st.lists(
        st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300), max_size=9),
        max_size=5,
    )
)
@settings(deadline=None, database=None)
def test_stream_vbyte_round_trip(rows):
    counts = np.array([len(row) for row in rows], np.int64)
    control, data = stream_vbyte.encode(
        Ragged(np.array([*chain(*rows)], np.uint32), lengths_to_offsets(counts))
    )
    assert (
        ragged_to_lists(stream_vbyte.decode(control.values, data.values, counts))
        == rows
    )


def test_edge_case_rows_round_trip_in_order_across_files(spark, documents, tmp_path):
    texts = [*EDGE_CASE_TEXTS, " ".join(generate_random_words(1_000_000, 1))]
    texts += [" ".join(generate_random_words(300, seed)) for seed in range(60)]
    rows = [((index * 37) % 101 - 20, text) for index, text in enumerate(texts)]
    rows += [rows[5], (2**62, "far away")]
    path = str(tmp_path / "token files")
    write_token_files(documents([*rows, (None, "no id")]), path, file_bytes=4096)
    (tmp_path / "token files" / "tokens-left-by-a-lost-task.bin").write_bytes(
        b"TLYTOK01"
    )

    rows.sort(key=lambda row: row[0])
    reference_ids = get_reference_token_ids([text for _, text in rows])
    offsets = lengths_to_offsets([len(token_ids) for token_ids in reference_ids])
    expected = [
        (doc_id, offset, len(token_ids), np.array(token_ids, "<u4").tobytes())
        for (doc_id, _), offset, token_ids in zip(rows, offsets.tolist(), reference_ids)
    ]
    assert_same_rows(read_token_files(spark, path), expected)
    assert spark.read.parquet(f"{path}/manifest").count() > 10


def test_token_file_index_matches_file_contents(
    spark, tiny_dir, stored_texts, tmp_path
):
    index_df = token_file_index(spark, tiny_dir, str(tmp_path / "out"))
    doc_ids = sorted(stored_texts)
    reference_ids = get_reference_token_ids(
        [stored_texts[doc_id] for doc_id in doc_ids]
    )
    offsets = lengths_to_offsets(
        [len(token_ids) for token_ids in reference_ids]
    ).tolist()
    checksums = [zlib.crc32(np.array(token_ids, "<u4")) for token_ids in reference_ids]
    assert_same_rows(
        index_df, list(zip(doc_ids, offsets, map(len, reference_ids), checksums))
    )

    token_counts = Counter(chain(*reference_ids))
    token_file = next((tmp_path / "out").glob("*.bin"))
    ranked_ids = np.frombuffer(
        token_file.read_bytes(), "<u4", len(token_counts), offset=24
    )
    assert ranked_ids.tolist() == sorted(
        token_counts, key=lambda token: (-token_counts[token], token)
    )
    assert len(next(read_token_file(token_file.as_uri()))) > 0


def test_write_accepts_empty_input_and_rejects_existing_output(
    spark, documents, tmp_path
):
    path = str(tmp_path / "none")
    write_token_files(documents([]), path)
    assert records(read_token_files(spark, path)) == []
    with pytest.raises(FileExistsError):
        write_token_files(documents([(1, "a")]), path)
