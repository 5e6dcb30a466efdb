"""Deobfuscate text while tracking character offsets into the original.

A transducer rewrites the matches of one pattern and records its edits. Transducers run in a cascade, and a span of the
normalized text can be mapped back through each one's edits to its source span.
"""

import html
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Maps Cyrillic and Greek letters, full stops and dashes to their ASCII look-alikes.
HOMOGLYPHS = {
    **dict(zip("асеһіјорѕухАВСЕНІЈКМОРЅТХ", "acehijopsyxABCEHIJKMOPSTX")),
    **dict(zip("αικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aikvopuABEZHIKMNOPTYX")),
    **dict.fromkeys("。｡", "."),
    **dict.fromkeys("‐‑‒–—−", "-"),
}

# The digits 0 to 9 in English, German, Spanish and French. French "un" is omitted because it is also an article.
DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
    "zéro - deux trois quatre cinq six sept huit neuf",
)

# English number words for 10 to 19 and for the tens from 20 to 90.
TEENS = "ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen".split()
TENS = "twenty thirty forty fifty sixty seventy eighty ninety".split()

_LETTERS_AS_DIGITS = str.maketrans("OoIiLl", "001111")
_AT = "(?:at|arroba|arobase)"
_DOT = "(?:dot|punkt|punto|point)"
_LAST_FOLDED_CODE_POINT = 0x1FBFF


class Edit(NamedTuple):
    """Maps the output span ``[start, end)`` to the input span ``[source_start, source_end)`` it replaced."""

    start: int
    end: int
    source_start: int
    source_end: int


# For each text, the edits made by every transducer applied to it.
EditHistories = list[list[list[Edit]]]


class Transducer(NamedTuple):
    """Replaces each match of ``pattern`` with its ``output``.

    ``trigger`` is a subpattern without lookarounds, used as a prefilter in Arrow. Non-matching texts are skipped.
    """

    trigger: str
    pattern: re.Pattern
    output: Callable[[str], str]

    def rewrite(self, text: str) -> tuple[str, list[Edit]]:
        parts, edits, read_pos, write_pos = [], [], 0, 0
        for match in self.pattern.finditer(text):
            replacement = self.output(match.group())
            start = write_pos + match.start() - read_pos
            parts += [text[read_pos : match.start()], replacement]
            read_pos = match.end()
            write_pos = start + len(replacement)
            edits.append(Edit(start, write_pos, *match.span()))
        return "".join([*parts, text[read_pos:]]), edits


def _map_position_to_source(position: int, edits: list[Edit]) -> tuple[int, int]:
    next_edit_index = bisect_right(edits, position, key=lambda edit: edit.start)
    edit = edits[next_edit_index - 1] if next_edit_index else Edit(0, 0, 0, 0)
    if position < edit.end:
        return edit.source_start, edit.source_end
    return (
        edit.source_end + position - edit.end,
        edit.source_end + position - edit.end + 1,
    )


def map_span_to_source(
    start: int, end: int, history: list[list[Edit]]
) -> tuple[int, int]:
    """Map a span of the normalized text back to the original text using the edits in ``history``."""
    for edits in reversed(history):
        start = _map_position_to_source(start, edits)[0]
        end = _map_position_to_source(end - 1, edits)[1]
    return start, end


def _normalize_char(char: str) -> str:
    if (
        unicodedata.category(char) in ("Cf", "Me")
        or "\u0300" <= char <= "\u036f"
        or "\ufe00" <= char <= "\ufe0f"
    ):
        return ""
    if char.isdecimal():
        return str(unicodedata.decimal(char))
    nfkc_form = unicodedata.normalize("NFKC", char)
    return HOMOGLYPHS.get(char, nfkc_form if nfkc_form.isascii() else char)


def _build_homoglyph_transducer() -> Transducer:
    """Build a transducer that folds homoglyphs, full-width and styled characters, and Unicode digits to ASCII.

    It also strips invisible characters and combining marks such as strikethroughs and emoji keycaps.
    """
    chars = map(chr, range(0x80, _LAST_FOLDED_CODE_POINT + 1))
    replacements = {
        char: normalized
        for char in chars
        if (normalized := _normalize_char(char)) != char
    }
    code_points = np.array([ord(char) for char in replacements])
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    char_class = "[" + "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs) + "]"
    return Transducer(char_class, re.compile(char_class), replacements.__getitem__)


def _build_transducer(
    core_pattern: str,
    replacement: str | Callable[[str], str],
    before: str = "",
    after: str = "",
) -> Transducer:
    pattern = re.compile(f"{before}(?:{core_pattern}){after}", re.IGNORECASE | re.ASCII)
    return Transducer(
        f"(?i){core_pattern}",
        pattern,
        replacement if callable(replacement) else lambda _: replacement,
    )


def _enclosed_word_pattern(word: str) -> str:
    return rf" {{0,3}}[(\[{{<] ?{word} ?[)\]}}>] {{0,3}}|_{word}_| [-*]{word}[-*] "


def _expand_repeated_digit(spoken: str) -> str:
    return spoken[-1] * (2 if spoken.lower().startswith("double") else 3)


def _build_number_word_transducer() -> Transducer:
    """Build a transducer that turns digit names and English numbers up to 999 into digits, dropping separators."""
    values = {
        name: digit
        for names in DIGIT_NAMES
        for digit, name in enumerate(names.split())
        if name != "-"
    }
    values |= dict(zip(TEENS, range(10, 20))) | dict(zip(TENS, range(20, 100, 10)))
    unit = "|".join(DIGIT_NAMES[0].split()[1:])
    two_digits = rf"(?:{'|'.join(TENS)})(?:[ -](?:{unit}))?|{'|'.join(TEENS)}"
    # Without "and", a unit after "hundred" is a separate digit, as in "one eight hundred five five five".
    three_digits = (
        rf"(?:{unit})[ -]hundred(?: and (?:{unit})|(?: and)? (?:{two_digits}))?"
    )
    number_pattern = rf"\b(?:{three_digits}|{two_digits}|{'|'.join(values)})\b"

    def convert_to_digits(number_words: str) -> str:
        number = 0
        for word in re.findall(r"\w+", number_words.lower()):
            number = number * 100 if word == "hundred" else number + values.get(word, 0)
        return str(number)

    return _build_transducer(
        number_pattern,
        convert_to_digits,
        after=f"(?:[ ,-]{{1,2}}(?={number_pattern}))?",
    )


def build_deobfuscators() -> list[Transducer]:
    """Build the transducer cascade for deobfuscating PII.

    In order, it normalizes HTML character references, homoglyphs, letters used as digits ("O134"), spelled-out or
    spoken numbers ("double five oh twenty"), email addresses with a space after every character, and obfuscated plus
    signs, at signs and dots.
    """
    mixed_lookahead = r"\b(?=[oil]*+[0-9])(?=[0-9]*+[oil])"
    lookalike_digits = _build_transducer(
        "[0-9oil]++",
        lambda token: token.translate(_LETTERS_AS_DIGITS),
        mixed_lookahead,
        r"\b",
    )
    dot_pattern = f"{_enclosed_word_pattern(f'(?:{_DOT}|[.])')}| {_DOT} | [.] "
    # Treat a bare "at" as prose unless the following domain's dot is also obfuscated or only the "at" is uppercase.
    bare_at = _build_transducer(
        f" {_AT} ", "@", r"(?<=\w)", rf"(?=[\w.-]{{1,63}}(?:{dot_pattern})[a-z]{{2}})"
    )
    uppercase_at = _build_transducer(
        "(?-i: AT )", "@", "(?-i:(?<=[a-z0-9]))", r"(?-i:(?=[a-z0-9-]{1,63}\.[a-z]{2}))"
    )
    spaced_email = _build_transducer(
        r"(?:[\w.+-] ){1,64}@(?: [\w.-]){4,255}",
        lambda text: text[::2],
        r"(?<!\w)(?=\w)",
        r"(?!\w)",
    )
    return [
        _build_transducer(
            "&(?:#[0-9]{2,7}|#x[0-9a-f]{2,6}|commat|period|plus);", html.unescape
        ),
        _build_homoglyph_transducer(),
        lookalike_digits._replace(trigger="(?i)[0-9][oil]|[oil][0-9]"),
        _build_number_word_transducer(),
        _build_transducer(
            "[ -](?:oh[ -]){1,8}",
            lambda spoken: "0" * (len(spoken) // 3),
            "(?<=[0-9])",
            "(?=[0-9])",
        ),
        _build_transducer(r"\b(?:double|triple)[ -][0-9]", _expand_repeated_digit),
        spaced_email._replace(trigger=r"\w @ \w [\w.-] "),
        _build_transducer(r"\bplus ?", "+", after="(?=[0-9])"),
        _build_transducer(f"{_enclosed_word_pattern(f'(?:{_AT}|@)')}| @ |%40", "@"),
        uppercase_at,
        bare_at._replace(trigger=f"(?i){dot_pattern}"),
        _build_transducer(dot_pattern, ".", r"(?<=\w)", r"(?=\w)"),
    ]


def normalize(
    texts: pa.Array, transducers: list[Transducer]
) -> tuple[pa.Array, EditHistories]:
    """Apply the transducers in order and return the normalized texts with their edit histories."""
    histories = [[] for _ in range(len(texts))]
    for transducer in transducers:
        is_triggered = pc.match_substring_regex(texts, transducer.trigger)
        outputs = []
        for row in np.flatnonzero(is_triggered).tolist():
            text, edits = transducer.rewrite(texts[row].as_py())
            outputs.append(text)
            histories[row].append(edits)
        if outputs:
            texts = pc.replace_with_mask(
                texts, is_triggered, pa.array(outputs, texts.type)
            )
    return texts, histories
