"""Small synthetic corpora for tests."""

import random
import re

from tokenizers import Tokenizer

from tallyard.llm.tokenizing import BYTE_BPE, tokenizer_file

# Extra column names chosen to collide with the operators' intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "copy",
    "digest",
    "ids",
    "score",
    "start",
    "text_hash",
    "cuts",
    "_salt",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r\x0b\x0c",
    "x",
    "  two  spaces\n\nand\ttabs \n",
    "it's we'll 1234 ... <|endoftext|> a<|endoftext|>b",
    "no  break   space　 wide \n\u0085 next \x1c sep",
    "Ünïcödé ß İ ǅ é 日本語のテキスト 😀👩‍👩‍👧 \x00 nul",
    "﻿mark",
    "a" * 3000,
    "!?" * 500 + " " * 70 + "end",
]


def generate_random_words(count: int, seed: int, vocabulary: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary):x}" for _ in range(count)]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def get_reference_token_ids(
    texts: list[str | None], tokenizer_name: str = BYTE_BPE
) -> list[list[int]]:
    """Encode each full text with the ``tokenizers`` library and append the end-of-text token ID."""
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]
