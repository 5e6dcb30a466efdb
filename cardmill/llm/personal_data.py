"""Detect email addresses, IP addresses, card numbers and phone numbers, including obfuscated ones.

The same detectors run on both the raw text and the text normalized by the transducers. The normalized pass also
recognizes additional formats. Its matches are mapped back to source offsets so that masking covers the entire
obfuscated value.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from cardmill.llm.batches import make_batch_udf
from cardmill.llm.spans import mask_spans, drop_contained_spans
from cardmill.llm.transducers import (
    EditHistories,
    Transducer,
    build_deobfuscators,
    normalize,
    map_span_to_source,
)
from cardmill.operators.relational import evaluate_once

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, is_variant: boolean>>"

# (prefilter regex, pattern, match validator). Texts that do not match the prefilter are skipped.
Detector = tuple[str, re.Pattern, Callable[[str], bool]]


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def _is_ip_address(text: str) -> bool:
    return all(
        octet.lstrip("0").zfill(3) <= "255" and len(octet.lstrip("0")) <= 3
        for octet in text.split(".")
    )


def _is_card_number(text: str) -> bool:
    digits = _extract_digits(text)
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


# To keep matching linear-time on long character runs, the email patterns also consume local parts with no domain, and
# the IP pattern matches only at the start of a digit sequence.
DETECTORS: dict[str, Detector] = {
    "email": (
        "@",
        re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
        lambda t: "@" in t,
    ),
    "ip": (
        r"[0-9]\.[0-9]",
        re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
        _is_ip_address,
    ),
    "card": (
        r"[0-9](?:[ -]?[0-9]){12}",
        re.compile(r"[0-9](?:[ -]?[0-9])++"),
        _is_card_number,
    ),
    "phone": (
        r"\+[0-9]",
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda text: 9 <= len(_extract_digits(text)) <= 15,
    ),
}

_LATIN = "A-Za-z0-9À-ÖØ-öø-ſ"
_ACCENTED_EMAIL = re.compile(
    rf"[{_LATIN}._%+-]++(?:@[{_LATIN}-]++(?:\.[{_LATIN}-]++)++)?"
)
_GROUPED_CARD = re.compile(
    r"""(?<![\w.]) (?:
        \d{15,16}
        | (?<!\d{4}[ -]) \d{4} ([ .-]) (?: \d{4} \1 \d{4} \1 \d{4} | \d{6} \1 \d{5} ) (?!\1\d{4})
    ) (?!\w)""",
    re.ASCII | re.VERBOSE,
)
_FORMATTED_PHONE = re.compile(
    r"""(?<![\w.+-]) (?:\+\d{1,3}[ .-]?)? (?:
        \(\d{2,4}\) [ ]? \d{3,5} [ .-] \d{4}
        | (?:1[.-])? [2-9]\d\d ([.-]) [2-9]\d\d \1 \d{4}
        | (?<!\d[ ]) 00[1-9]\d{0,2} (?:[ ]\d{1,8}){2,5}+ (?![ ]\d)
    ) (?![.-]?\w)""",
    re.ASCII | re.VERBOSE,
)

# Additional formats: accented email addresses, card numbers that are dot-separated or adjacent to other digits such as
# an expiry date, and phone numbers with an area code or a 00 prefix instead of a plus sign.
FORMAT_DETECTORS: dict[str, Detector] = {
    "email": ("@", _ACCENTED_EMAIL, lambda text: "@" in text),
    "card": (r"[0-9](?:[ .-]?[0-9]){14}", _GROUPED_CARD, _is_card_number),
    "phone": (
        r"[0-9](?:[ ).-]{0,2}[0-9]){8}",
        _FORMATTED_PHONE,
        lambda text: 9 <= len(_extract_digits(text)) <= 15,
    ),
}

# Treat 10 or 11 unformatted digits as a phone number only if they are spelled out in the source and not sequential.
_SEQUENTIAL_DIGITS = "0123456789101112 1211109876543210"
_BARE_PHONE: Detector = (
    "[0-9]{10}",
    re.compile(r"\b[0-9]{10,11}\b"),
    lambda text: text not in _SEQUENTIAL_DIGITS,
)


def _detect(
    texts: pa.Array, detector: Detector
) -> Iterator[tuple[int, tuple[int, int]]]:
    """Yield (row, span) for each leftmost non-overlapping match that passes validation."""
    prefilter, pattern, is_valid = detector
    for row in np.flatnonzero(pc.match_substring_regex(texts, prefilter)).tolist():
        yield from (
            (row, match.span())
            for match in pattern.finditer(texts[row].as_py())
            if is_valid(match.group())
        )


def _detect_in_normalized(
    normalized: pa.Array, histories: EditHistories, kind: str
) -> Iterator[tuple[int, tuple[int, int]]]:
    """Yield (row, source span) for each match of ``kind`` in the normalized texts."""
    for detector in filter(None, [DETECTORS[kind], FORMAT_DETECTORS.get(kind)]):
        yield from (
            (row, map_span_to_source(*span, histories[row]))
            for row, span in _detect(normalized, detector)
        )
    if kind == "phone":
        for row, (start, end) in _detect(normalized, _BARE_PHONE):
            source_start, source_end = map_span_to_source(start, end, histories[row])
            if source_end - source_start > 2 * (end - start):
                yield row, (source_start, source_end)


def _find_spans_in_batch(
    texts: pa.Array, deobfuscators: list[Transducer]
) -> list[list[tuple]]:
    normalized, histories = normalize(texts, deobfuscators)
    spans = [[] for _ in range(len(texts))]
    for kind, detector in DETECTORS.items():
        matches_by_row = defaultdict(lambda: ([], []))
        for pass_idx, matches in enumerate(
            [
                _detect(texts, detector),
                _detect_in_normalized(normalized, histories, kind),
            ]
        ):
            for row, span in matches:
                matches_by_row[row][pass_idx].append(span)
        for row, (raw_spans, variant_spans) in matches_by_row.items():
            extra_spans = [
                (kind, *span, True)
                for span in drop_contained_spans(variant_spans, raw_spans)
            ]
            spans[row] += sorted(
                [(kind, *span, False) for span in raw_spans] + extra_spans
            )
    return spans


def personal_data_spans(text: Column) -> Column:
    """Return personal data spans as code point offsets, sorted by kind (in ``DETECTORS`` order) and then by start."""
    deobfuscators = build_deobfuscators()
    return make_batch_udf(
        lambda texts: _find_spans_in_batch(texts, deobfuscators), SPANS_SCHEMA
    )(text)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, personal data ``spans`` and ``masked_text``, without a shuffle.

    Spans of different kinds may overlap. A span from the normalized pass is included and flagged ``is_variant`` unless
    a raw-text span of the same kind contains it.

    Each row is searched independently and in full, so null ids, duplicate ids and duplicate rows are preserved. Other
    columns are ignored. Null and empty texts have no spans and are returned unchanged.
    """
    annotated = evaluate_once(
        docs.select("doc_id", "text"), spans=personal_data_spans(col("text"))
    )
    return annotated.select(
        "doc_id", "spans", mask_spans(col("text"), col("spans")).alias("masked_text")
    )
