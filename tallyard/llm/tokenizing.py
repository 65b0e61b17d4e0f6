"""Encode texts as token ids, with a cache so that each distinct word is tokenized once."""

import json
import os
import sys
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallyard.llm.corpus import WorkerSingleton
from tallyard.llm.ragged import Ragged, lengths_to_offsets
from tallyard.llm.words import is_whitespace

BYTE_BPE = "byte_bpe_50k.json"
END_ID = 0

_MEMO_BYTES = 48 << 20
_WORDS_PER_CALL = 16
_CALLS_PER_BATCH = 128


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class WordCache:
    """Memory-bounded cache of the token ids of recent words."""

    def __init__(self, dtype: np.dtype):
        self._dtype = dtype
        self._words = self._ids = pa.array([], pa.binary())

    def encode(
        self,
        texts: Ragged,
        cuts: np.ndarray,
        encode_words: Callable[[pa.Array], Ragged],
    ) -> Ragged:
        """Return each text's token ids. ``cuts`` are the byte offsets where splitting is safe."""
        is_boundary = np.zeros(len(texts.values) + 1, bool)
        is_boundary[cuts] = is_boundary[texts.offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        dict_encoded = Ragged(texts.values, word_offsets).binary().dictionary_encode()
        ids_by_word = self._ids_of(dict_encoded.dictionary, encode_words).take(
            dict_encoded.indices
        )
        ids = Ragged.of(ids_by_word, self._dtype)
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(word_offsets, texts.offsets)]
        )

    def _ids_of(
        self, unique_words: pa.Array, encode_words: Callable[[pa.Array], Ragged]
    ) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > _MEMO_BYTES:
            newer_half = slice((len(self._words) + 1) // 2, None)
            self._words, self._ids = self._words[newer_half], self._ids[newer_half]
        matches = pc.index_in(self._words, value_set=unique_words)
        cache_rows = np.full(len(unique_words), -1)
        cache_rows[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        cache_misses = np.flatnonzero(cache_rows < 0)
        if len(cache_misses):
            cache_rows[cache_misses] = len(self._words) + np.arange(len(cache_misses))
            new_words = unique_words.take(cache_misses)
            self._ids = pa.concat_arrays([self._ids, encode_words(new_words).binary()])
            self._words = pa.concat_arrays([self._words, new_words])
        return self._ids.take(cache_rows)


class TextEncoder:
    """Encoder that matches the ``tokenizers`` library exactly, without its BOS or EOS tokens.

    Byte-level models never merge a word with the whitespace after it, so texts are split there and
    token ids are cached per word. All other models tokenize the full text.
    """

    def __init__(self, tokenizer_json: str, dtype: np.dtype):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._dtype = dtype
        self._memo = (
            WordCache(dtype) if _splits_before_whitespace(self._tokenizer) else None
        )
        self._token_bytes = _token_bytes(self._tokenizer)
        multibyte_spaces = filter(
            str.isspace, map(chr, range(0x80, sys.maxunicode // 16))
        )
        self._space_endings = [
            int.from_bytes(space.encode()[-2:]) for space in multibyte_spaces
        ]

    def encode(self, texts: pa.Array, end_id: int) -> Ragged:
        """Return each text's token ids with ``end_id`` appended."""
        if self._memo:
            content = Ragged.of(texts)
            whitespace_offsets = np.flatnonzero(is_whitespace(content.values))
            cuts = whitespace_offsets[
                self._follows_word(content.values, whitespace_offsets)
            ]
            ids = self._memo.encode(content, cuts, self._encode_words)
        else:
            ids = self._encode_each(texts)
        terminated_ids = np.insert(ids.values, ids.offsets[1:], end_id)
        return Ragged(terminated_ids, ids.offsets + np.arange(len(ids.offsets)))

    def _follows_word(self, content: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return a mask of positions whose preceding character is definitely not whitespace."""
        last, second_last = (content[np.maximum(positions - lag, 0)] for lag in (1, 2))
        suffix = second_last.astype(np.uint16) << 8 | last
        return (last > ord(" ")) & ~np.isin(suffix, self._space_endings)

    def _encode_words(self, words: pa.Array) -> Ragged:
        """Tokenize several words per call, then split the ids back into words by byte length."""
        content, offsets = Ragged.of(words)
        can_merge = is_whitespace(content[offsets[:-1]]) & self._follows_word(
            content, offsets[:-1]
        )
        can_merge[::_WORDS_PER_CALL] = False
        phrases = Ragged(content, offsets[np.append(~can_merge, True)]).binary()
        ids = self._encode_each(phrases.cast(pa.string())).values
        return Ragged(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _encode_each(self, texts: pa.Array) -> Ragged:
        rows = []
        for start in range(0, len(texts), _CALLS_PER_BATCH):
            batch = texts[start : start + _CALLS_PER_BATCH].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            rows += [encoding.ids for encoding in encodings]
        ids = np.fromiter(chain.from_iterable(rows), self._dtype)
        return Ragged(ids, lengths_to_offsets(np.fromiter(map(len, rows), np.int64)))


def _splits_before_whitespace(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and type(pre_tokenizer).__name__ == "ByteLevel"
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not getattr(tokenizer.model, "end_of_word_suffix", None)
        and not getattr(tokenizer.model, "continuing_subword_prefix", None)
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and not any(
            token.lstrip or token.rstrip or any(map(str.isspace, token.content))
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return byte lengths by token id for a byte-level model, which uses one character per byte."""
    vocabulary = tokenizer.get_vocab()
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    sizes[list(vocabulary.values())] = list(map(len, vocabulary))
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        sizes[token_id] = len(token.content.encode())
    return sizes


class BroadcastEncoder:
    """A ``TextEncoder`` for executors. Only the driver needs access to the tokenizer file."""

    def __init__(self, spark: SparkSession, path: str | None, end_id: int):
        tokenizer_json = Path(path or tokenizer_file(BYTE_BPE)).read_text(
            encoding="utf-8"
        )
        config = json.loads(tokenizer_json)
        vocab_size = max(
            len(config["model"]["vocab"]) + len(config["added_tokens"]), end_id + 1
        )
        self.dtype = np.dtype("<u2" if vocab_size <= 1 << 16 else "<u4")
        self._end_id = end_id
        self._encoder = WorkerSingleton(spark, TextEncoder, tokenizer_json, self.dtype)

    def encode(self, texts: pa.Array) -> Ragged:
        """Return each text's token ids as ``dtype``, with the end id appended."""
        return self._encoder.get().encode(texts, self._end_id)
