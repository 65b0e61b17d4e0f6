"""All addresses and numbers in this module are synthetic test data."""

import hashlib
import random
import re

from tallyard.llm.pii import (
    PII_TYPES,
    BootstrapConfig,
    find_personal_data,
    mask_personal_data,
)
from tallyard.llm.queries import personal_data_report
from tests.compare import (
    simulate_large_tables,
    assert_same_rows,
    index_by_key,
    get_executed_plan,
    records,
)
from tests.llm.samples import EDGE_CASE_TEXTS

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
STRICT_BOOTSTRAP = BootstrapConfig(iterations=0)


def is_valid(pii_type: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    if pii_type == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if pii_type == "card":
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return pii_type == "email" or 9 <= len(digits) <= 15


def find_strict_spans(text: str | None) -> list[tuple]:
    matches = (
        (pii_type, match)
        for pii_type in PII_TYPES
        for match in re.finditer(PII_PATTERNS[pii_type], text or "")
    )
    return [
        (pii_type, *match.span())
        for pii_type, match in matches
        if is_valid(pii_type, match[0])
    ]


def collect_spans_by_id(spans_df) -> list[tuple]:
    return sorted(
        (
            row["doc_id"],
            [(span["kind"], span["start"], span["end"]) for span in row["spans"]],
        )
        for row in records(spans_df)
    )


def test_strict_rules_match_reference_regexes(spark, documents):
    rng = random.Random(4)
    fragments = [
        "a",
        "_",
        "@",
        ".",
        " ",
        "-",
        "+",
        "(",
        ")",
        "1",
        "25",
        "256",
        "007",
        "😀",
        "é",
        "\n",
    ]
    fragments += [
        "x@y.z",
        "1.2.3.4",
        "4111 1111 1111 1111",
        "+1 (555) 010-0199",
        "+4222222222222",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1500)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "1.1.1.99999999999999999999",
    ]
    rows = [*enumerate(texts), *list(enumerate(texts))[:50], (0, "other@text.example")]
    with simulate_large_tables(spark):
        spans_df = find_personal_data(
            documents([*rows, (None, "a@b.c")]), STRICT_BOOTSTRAP
        )
        assert collect_spans_by_id(spans_df) == sorted(
            (doc_id, find_strict_spans(text)) for doc_id, text in rows
        )


def test_masking_handles_long_runs_and_many_spans(documents):
    long_texts = [
        "a" * 10**6 + " 1",
        "7" * 10**6,
        "1 " * 10**5,
        "x@y" + ".z" * 10**5,
        "é x@y.z " * 30_000,
    ]
    docs_df = documents(list(enumerate(long_texts)))
    masked_by_id = index_by_key(mask_personal_data(docs_df, STRICT_BOOTSTRAP), "doc_id")
    assert [masked_by_id[n]["text"] for n in range(5)] == [
        *long_texts[:3],
        "[EMAIL]",
        "é [EMAIL] " * 30_000,
    ]


def test_bootstrapping_finds_unseen_identifiers_across_iterations(documents):
    seed_texts = [f"Please ring +44 20 7946 0{n:03} after six." for n in range(60)]
    local_numbers = [f"020 7946 1{n:03}" for n in range(12)]
    texts = [
        *seed_texts,
        *(f"Please ring {number} after six." for number in local_numbers),
    ]
    texts += [f"Fax {number}" for number in local_numbers]
    texts += [f"Write to user{n}@example.org" for n in range(9)]
    texts += [
        f"see the 10.0.0.{n}" if n % 2 else f"see the u{n}@example.org"
        for n in range(20)
    ]
    probes = {
        900: "Please ring (555) 010-0142 after six.",
        901: "Fax 555-0177",
        902: "Write to ann[at]example[dot]org",
        903: "see the 12345678",
        904: "Please ring 12 after six.",
    }
    docs_df = documents([*enumerate(texts), *probes.items()])

    def collect_learned_matches(config: BootstrapConfig) -> dict:
        return {
            row["doc_id"]: (
                span["kind"],
                probes[row["doc_id"]][span["start"] : span["end"]],
            )
            for row in records(find_personal_data(docs_df, config))
            for span in row["spans"]
            if row["doc_id"] in probes and span["learned"] and span["confidence"] >= 0.8
        }

    first_pass_matches = {
        900: ("phone", "(555) 010-0142"),
        902: ("email", "ann[at]example[dot]org"),
    }
    assert collect_learned_matches(BootstrapConfig(iterations=1)) == first_pass_matches
    assert collect_learned_matches(BootstrapConfig()) == {
        **first_pass_matches,
        901: ("phone", "555-0177"),
    }


def test_masking_replaces_only_pii_spans(documents):
    texts = [
        "😀 a@b.example﻿, 10.0.0.1",
        "+4222222222222 !",
        "me@10.0.0.1",
        "clean 42",
        None,
        "",
    ]
    expected = ["😀 [EMAIL]﻿, [IP]", "[PHONE] !", "[EMAIL]", "clean 42", None, ""]
    masked_df = mask_personal_data(
        documents([*enumerate(texts), (0, texts[0]), (None, "a@b.c")])
    )
    assert_same_rows(masked_df, documents([*enumerate(expected), (0, expected[0])]))
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(masked_df))


def test_empty_input_returns_no_rows(documents):
    assert records(find_personal_data(documents([]))) == []


def test_report_counts_and_hashes_strict_spans(spark, tiny_dir, stored_texts):
    report = index_by_key(personal_data_report(spark, tiny_dir), "doc_id")
    assert report.keys() == stored_texts.keys()
    for doc_id, text in stored_texts.items():
        row, spans = report[doc_id], find_strict_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row["spans"].split(","))
        assert all(
            row[f"n_{pii_type}"] == sum(span[0] == pii_type for span in spans)
            for pii_type in PII_TYPES
        )
