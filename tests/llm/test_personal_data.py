"""Test plain PII matches against reference regexes and obfuscated matches against their expected spans.

All addresses and numbers are synthetic test data.
"""

import hashlib
import random
import re

import pyarrow.parquet as pq

from cardmill.llm.personal_data import find_personal_data
from cardmill.llm.queries import scan_personal_data
from tests.llm.corpus import to_arrow_table, to_dataframe, edge_case_rows, read_rows
from tests.support.compare import assert_same_rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
OBFUSCATED_CASES = [
    ("email", "sam.lee [at] example (dot) org"),
    ("email", "sam dot lee AT mail dot example DOT org"),
    ("email", "ѕаm＠ехаmрlе．org"),
    ("email", "s​am@exam­ple.org"),
    ("email", "ﬁona @ example . org"),
    ("email", "&#115;a&#x6D;&#64;example&period;or&#103;"),
    ("email", "s a m . l e e @ e x a m p l e . o r g"),
    ("phone", "plus one two oh two triple five oh one double four"),
    ("ip", "192[.]0[.]2[.]15"),
    ("ip", "one nine two dot zero dot two dot ١٥"),
    ("card", "four" + " one" * 15),
    ("card", "４１１１ 1111 eins-eins-eins-eins 𝟏𝟏𝟏𝟏"),
    ("phone", "plus one (202) five five five–0 one four seven"),
    ("email", "sam AT example.org"),
    ("email", "sam -at- example -dot- org"),
    ("email", "sam  [at]  example  [dot]  org"),
    ("email", "s̶a̶m̶@example.org"),
    ("email", "josé@example.org"),
    ("ip", "one hundred and ninety-two dot zero dot two dot sixteen"),
    ("card", "4lll 1111 11I1 111l"),
    ("card", "4111.1111.1111.1111"),
    ("card", "4️⃣" + "1️⃣" * 14 + "1"),
    ("phone", "+1 2O2 555 O147"),
    ("phone", "plus forty-four twenty, seventy nine forty six oh one twelve"),
    ("phone", "one eight hundred five five five zero one four seven"),
    ("phone", "(202) 555-0147"),
    ("phone", "1-202-555-0147"),
    ("phone", "0044 20 7946 0123"),
]


def is_valid(kind: str, text: str) -> bool:
    digits = re.sub("[^0-9]", "", text)
    if kind == "card":
        luhn_digits = "".join(
            str(int(digit) * (1 + i % 2)) for i, digit in enumerate(reversed(digits))
        )
        return 13 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    if kind == "ip":
        return all(int(octet) <= 255 for octet in text.split("."))
    return kind == "email" or 9 <= len(digits) <= 15


def expected_regex_findings(doc_id: int | None, text: str | None) -> dict:
    spans_by_kind = {
        kind: [
            f"{kind}:{m.start()}:{m.end()}"
            for m in re.finditer(pattern, text or "")
            if is_valid(kind, m.group())
        ]
        for kind, pattern in PATTERNS.items()
    }
    serialized = ",".join(span for spans in spans_by_kind.values() for span in spans)
    counts = {f"n_{kind}": len(spans) for kind, spans in spans_by_kind.items()}
    return {
        "doc_id": doc_id,
        **counts,
        "base_sha256": hashlib.sha256(serialized.encode()).hexdigest(),
        "spans": serialized,
    }


def test_plain_findings_match_reference_regexes(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        *"a@.+-_ (é😀07",
        "@b.c",
        "255.",
        "0256.",
        "1.2",
        "4111111111111111",
        "+1 202",
        "555 0147",
        " one ",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(1, 20)))) for n in range(8000)
    ] + edge_case_rows()
    pq.write_table(to_arrow_table(rows), tmp_path / "documents.parquet")
    assert_same_rows(
        scan_personal_data(spark, str(tmp_path)),
        [expected_regex_findings(*row) for row in rows],
        ignore=["spans"],
    )


def expected_findings_with_adjacent_cards(doc_id: int, text: str) -> dict:
    """Return the regex findings plus valid 16-digit card numbers that the regex merges with adjacent digits."""
    row = expected_regex_findings(doc_id, text)
    kinds = list(PATTERNS)
    spans = {
        (kind, int(start), int(end))
        for kind, start, end in re.findall(r"(\w+):(\d+):(\d+)", row["spans"])
    }
    spans |= {
        ("card", *match.span())
        for match in re.finditer(r"\b[0-9]{16}\b", text)
        if is_valid("card", match.group())
    }
    sorted_spans = sorted(spans, key=lambda span: (kinds.index(span[0]), span))
    return row | {
        "spans": ",".join(f"{kind}:{start}:{end}" for kind, start, end in sorted_spans)
    }


def test_unobfuscated_text_yields_only_regex_matches_and_adjacent_cards(spark, sample):
    expected = [
        expected_findings_with_adjacent_cards(*row) for row in read_rows(sample.folder)
    ]
    assert_same_rows(scan_personal_data(spark, sample.folder), expected)


def test_masks_obfuscated_pii_with_exact_spans(spark):
    prefix = "😀 Two​ cats… say:"
    suffix = "; look at the dot, ok."
    rows = [
        (n, f"{prefix}{obfuscated}{suffix}")
        for n, (_, obfuscated) in enumerate(OBFUSCATED_CASES)
    ]
    for row, (kind, obfuscated) in zip(
        find_personal_data(to_dataframe(spark, rows)).orderBy("doc_id").collect(),
        OBFUSCATED_CASES,
    ):
        assert list(map(tuple, row.spans)) == [
            (kind, len(prefix), len(prefix + obfuscated), True)
        ], obfuscated
        assert row.masked_text == f"{prefix}<{kind.upper()}>{suffix}"


def test_masks_numbers_adjacent_to_other_digits(spark):
    texts = [
        "4111 1111 1111 1111 12/30",
        "4111111111111111 5555555555554444",
        "4111111111111112 12/30",
    ]
    texts += ["+1 (202) 555-0147 4111111111111111"]
    actual = (
        find_personal_data(to_dataframe(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.masked_text for row in actual] == [
        "<CARD> 12/30",
        "<CARD> <CARD>",
        texts[2],
        "<PHONE> <CARD>",
    ]


def test_no_false_positives_in_ordinary_or_very_long_texts(spark):
    texts = ["Look at example.org at six.", "one two three four", "", None]
    texts += [
        "a" * 500_000 + " @",
        "1" * 500_000 + " 1.1",
        "a " * 100_000 + "@ b c d e",
    ]
    texts += [
        "Room 1 oh 1 is a double 4 you",
        "&#00;&#xD800;&#9999999;&#x7F; 3 @ 5 a kilo",
    ]
    texts += [
        "one two three four five six seven eight nine ten",
        "ten nine eight seven six five four three two one",
    ]
    texts += [
        "LOOK AT EXAMPLE.ORG or look-at-this.example.org",
        "Order 2025550147 of 2024-01-15, 10l of oil",
    ]
    texts += [
        "ISBN 978-3-16-148410-0, part 202-555-0147-9",
        "1000 4111 1111 1111 1111 2000",
        "ol" * 200_000 + "1x",
    ]
    actual = (
        find_personal_data(to_dataframe(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.spans, row.masked_text) for row in actual] == [
        ([], text) for text in texts
    ]
    assert find_personal_data(to_dataframe(spark, [])).collect() == []
