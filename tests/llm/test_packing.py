import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyard.llm.packing import best_fit, pack_sequences
from tallyard.llm.queries import packed_pieces
from tests.compare import assert_same_rows, records
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    get_reference_token_ids,
    generate_random_words,
)


@given(st.lists(st.integers(1, 16), max_size=60), st.sampled_from([16, 21]))
@settings(deadline=None, database=None)
def test_best_fit_selects_window_with_least_remaining_capacity(lengths, capacity):
    remaining_capacities = []
    for length, window in zip(lengths, best_fit(lengths, capacity)):
        candidates = [
            remaining for remaining in remaining_capacities if remaining >= length
        ]
        if candidates:
            assert remaining_capacities[window] == min(candidates)
        else:
            assert window == len(remaining_capacities)
            remaining_capacities.append(capacity)
        remaining_capacities[window] -= length


def test_packs_each_token_exactly_once_for_edge_case_rows(documents):
    texts = [*EDGE_CASE_TEXTS, " ".join(generate_random_words(200_000, 1))]
    texts += [" ".join(generate_random_words(size, size)) for size in range(1, 60)]
    rows = [*enumerate(texts), (5, texts[5])]
    docs_df = documents([*rows, (None, "no id")])
    sequences = records(pack_sequences(docs_df, window=48, shard_tokens=200_000))

    piece_counts = Counter()
    for sequence in sequences:
        ids, n_packed = np.frombuffer(sequence["ids"], "<u4").tolist(), 0
        for piece in sequence["pieces"]:
            assert piece["offset"] == n_packed
            n_packed += piece["length"]
            piece_ids = tuple(ids[piece["offset"] : n_packed])
            piece_counts[
                piece["doc_id"], piece["start"], piece["doc_tokens"], piece_ids
            ] += 1
        assert n_packed == sequence["n_tokens"] and not any(ids[n_packed:])
        assert len(ids) == (n_packed if n_packed.bit_count() == 1 else 48)
    assert piece_counts == Counter(
        (doc_id, start, len(ids), tuple(ids[start : start + 48]))
        for (doc_id, _), ids in zip(
            rows, get_reference_token_ids([text for _, text in rows])
        )
        for start in range(0, len(ids), 48)
    )
    assert len({sequence["sequence_id"] for sequence in sequences}) == len(sequences)
    assert_same_rows(
        pack_sequences(docs_df.repartition(3), 48, shard_tokens=200_000), sequences
    )


def test_packed_pieces_query_has_low_padding_overhead(spark, tiny_dir, stored_texts):
    ids_by_doc = dict(
        zip(stored_texts, get_reference_token_ids(list(stored_texts.values())))
    )
    token_counts = defaultdict(int)
    for piece in records(packed_pieces(spark, tiny_dir)):
        piece_ids = ids_by_doc[piece["doc_id"]][piece["start"] :][: piece["length"]]
        assert piece["ids_crc32"] == zlib.crc32(np.array(piece_ids, "<u4"))
        token_counts[piece["sequence_id"]] += piece["length"]
    assert sum(token_counts.values()) == sum(map(len, ids_by_doc.values()))
    assert max(token_counts.values()) <= 1024 and sum(
        token_counts.values()
    ) > 0.97 * 1024 * len(token_counts)


def test_empty_input_returns_no_sequences(documents):
    assert records(pack_sequences(documents([]))) == []
