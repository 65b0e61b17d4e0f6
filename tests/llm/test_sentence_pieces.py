import math
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tallyard.llm.queries import sentence_piece_ids
from tallyard.llm.sentence_pieces import (
    PIECE_MODEL,
    PieceCodec,
    decode_pieces,
    encode_pieces,
)
from tallyard.llm.tokenizing import tokenizer_file
from tests.compare import assert_same_rows, records
from tests.llm.samples import EDGE_CASE_TEXTS, generate_random_words

# Appending this to a serialized model sets its type to unigram without changing the vocabulary.
UNIGRAM_MODEL_TYPE_PROTO = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def model() -> bytes:
    return Path(tokenizer_file(PIECE_MODEL)).read_bytes()


@pytest.fixture(scope="module")
def library(model) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


def test_bpe_codec_matches_sentencepiece(model, library):
    codec = PieceCodec(model)

    @given(
        st.lists(
            st.text("  \r\naeinrst.-=*▁é語😀𓀀", max_size=40) | st.text(max_size=10),
            max_size=5,
        )
    )
    @settings(max_examples=200, deadline=None, database=None)
    def assert_matches_reference(texts):
        ids = codec.encode(pa.array(texts, pa.string()))
        expected = [library.encode(text) for text in texts]
        assert [ids.row(index).tolist() for index in range(len(texts))] == expected
        assert codec.decode(ids).binary().to_pylist() == [
            (library.decode(token_ids) or "").encode() for token_ids in expected
        ]

    assert_matches_reference()


def test_unigram_model_selects_highest_scoring_segmentation(model, library):
    def compute_viterbi_score(text: str) -> float:
        scores = [0.0] + [-math.inf] * len(text)
        for end in range(1, len(text) + 1):
            for start in range(end):
                if piece_id := library.piece_to_id(text[start:end]):
                    scores[end] = max(
                        scores[end], scores[start] + library.get_score(piece_id)
                    )
        return scores[-1]

    texts = ["internationalization is  tiresome", "Straßenbahn, naïvely", "a" * 50]
    ids = PieceCodec(model + UNIGRAM_MODEL_TYPE_PROTO).encode(pa.array(texts))
    for index, text in enumerate(texts):
        assert library.decode(ids.row(index).tolist()) == text
        assert sum(library.get_score(ids.row(index).tolist())) == compute_viterbi_score(
            library.normalize(text)
        )
    assert ids.row(0).tolist() != library.encode(texts[0])


def test_encodes_and_decodes_edge_case_rows(documents, library):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, "a▁b", " ".join(generate_random_words(200_000, 1))]
        ),
        (4, "x"),
    ]
    encoded_df = encode_pieces(documents([*rows, (None, "no id")]))
    assert_same_rows(
        encoded_df,
        [(doc_id, library.encode(text or ""), text != "a▁b") for doc_id, text in rows],
    )
    assert_same_rows(
        decode_pieces(encoded_df),
        [(doc_id, (text or "").replace("▁", " ")) for doc_id, text in rows],
    )


def test_decodes_edge_case_token_ids(table, library):
    (word_id,) = library.encode("word")
    rows = [
        (1, None),
        (2, []),
        (3, [1, word_id, word_id, 2]),
        (4, [None, 10**6]),
        (None, [3 + 0xFF]),
    ]
    decoded_df = decode_pieces(
        table("doc_id long, ids array<long>, text int", [(*row, 0) for row in rows])
    )
    assert_same_rows(
        decoded_df, [(1, ""), (2, ""), (3, "word word"), (4, " ⁇  ⁇ "), (None, "�")]
    )


def test_empty_input_returns_no_rows(documents):
    assert records(decode_pieces(encode_pieces(documents([])))) == []


def test_query_token_ids_match_sentencepiece(spark, tiny_dir, stored_texts, library):
    ids_by_doc = {doc_id: library.encode(text) for doc_id, text in stored_texts.items()}
    expected = [(doc_id, len(ids), ids, True) for doc_id, ids in ids_by_doc.items()]
    assert_same_rows(sentence_piece_ids(spark, tiny_dir), expected)
