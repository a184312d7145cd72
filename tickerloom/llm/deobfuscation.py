"""Normalise common obfuscations of identifiers while tracking character offsets into the original text."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from typing import NamedTuple

# Cyrillic and Greek homoglyphs of Latin letters, plus dashes and full stops that NFKC does not map to ASCII.
HOMOGLYPHS = {
    **dict(zip("асԁеһіјорԛѕԝху", "acdehijopqswxy", strict=True)),
    **dict(zip("АВСЕНІЈКМОРЅТХУ", "ABCEHIJKMOPSTXY", strict=True)),
    **dict(zip("αικορυν", "aikopuv", strict=True)),
    **dict(zip("ΑΒΕΗΙΚΜΝΟΡΤΧΥΖ", "ABEHIKMNOPTXYZ", strict=True)),
    **dict.fromkeys("‐‑‒–−", "-"),
    **dict.fromkeys("。｡", "."),
}

# The digits from 0 to 9 in English, German, French and Spanish.
DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGITS = {
    name: str(digit)
    for names in DIGIT_NAMES
    for digit, name in enumerate(names.split())
}

_OPEN, _CLOSE = r" ?[\[({<] ?", r" ?[\])}>] ?"
_DOT = rf"(?:{_OPEN}(?:dot|\.){_CLOSE}| dot )"
_DOMAIN_LABEL = r"[A-Za-z0-9-]++"
_DIGIT_NAME_PATTERN = f"(?:{'|'.join(_DIGITS)})"

# Accented Latin letters are ordinary text; any other non-ASCII character may be an obfuscation.
_UNUSUAL_CHAR = re.compile(r"[^\x00-\x7F\xC0-\xFF]")
# An isolated digit word is ordinary text. It is converted only next to other digits or an obfuscated dot.
_DIGIT_WORD = rf"{_DIGIT_NAME_PATTERN}\b"
_SPELLED_NUMBER = re.compile(
    rf"\b(?:plus (?=[0-9]|{_DIGIT_WORD})|{_DIGIT_WORD}(?:[ -]{_DIGIT_WORD})*+)"
)
_NUMBER_BEFORE = re.compile(rf"(?:[0-9][ ().-]{{0,2}}|\+|plus |{_DOT})\Z")
_NUMBER_AFTER = re.compile(rf"[ ().-]{{0,2}}[0-9]|{_DOT}")
# A bare "at" is also ordinary text, unless the domain after it contains an obfuscated dot.
_OBFUSCATED_SYMBOLS = re.compile(
    rf"(?P<at>{_OPEN}(?:at|@){_CLOSE}| @ | at (?={_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL})*+{_DOT}))|{_DOT}"
)
# The space between a number and a complete card number or IP address, which would otherwise parse as one invalid number.
_COMPLETE_NUMBER = (
    r"(?:[0-9]{14,19}|[0-9]{4}(?:-[0-9]{4}){3}|[0-9]{1,3}(?:\.[0-9]{1,3}){3})(?![0-9])"
)
_NUMBER_BOUNDARY = re.compile(
    rf" (?=[0-9])(?:(?<=[0-9.)] )(?={_COMPLETE_NUMBER})|(?<=[0-9]{{14}} )|(?<=(?:-[0-9]{{4}}){{3}} ))"
)

# Text with no match has no digit or "@", before or after deobfuscation. The pattern needs no backtracking engine.
PREFILTER_PATTERN = rf"(?i:{_DIGIT_NAME_PATTERN}[ -]{_DIGIT_NAME_PATTERN}|plus |{_DOT}|{_OPEN}at{_CLOSE})|[0-9@+]|{_UNUSUAL_CHAR.pattern}"


class Edit(NamedTuple):
    """A replacement of the input span ``[source_start, source_end)`` with the output span ``[start, end)``."""

    start: int
    end: int
    source_start: int
    source_end: int


class Deobfuscated(NamedTuple):
    """Normalised text and the edits made by each normalisation pass."""

    text: str
    edits: list[list[Edit]]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map ``text[start:end]`` back to its span in the original text."""
        for edits in reversed(self.edits):
            start = _source_span(edits, start)[0]
            end = _source_span(edits, end - 1)[1]
        return start, end


def deobfuscate(source: str) -> Deobfuscated:
    """Replace homoglyphs, drop invisible characters, restore digits, "@" and ".", and separate adjacent numbers."""
    normalized, glyph_edits = _transduce(
        source, source, _UNUSUAL_CHAR, _normalize_glyph
    )
    with_digits, digit_edits = _transduce(
        normalized, _fold_case(normalized), _SPELLED_NUMBER, _replace_spelled_digits
    )
    with_symbols, symbol_edits = _transduce(
        with_digits,
        _fold_case(with_digits),
        _OBFUSCATED_SYMBOLS,
        lambda match: "@" if match["at"] else ".",
    )
    separated, boundary_edits = _transduce(
        with_symbols, with_symbols, _NUMBER_BOUNDARY, lambda match: ","
    )
    return Deobfuscated(
        separated, [glyph_edits, digit_edits, symbol_edits, boundary_edits]
    )


def _transduce(
    source: str,
    search_text: str,
    pattern: re.Pattern,
    rewrite: Callable[[re.Match], str | None],
) -> tuple[str, list[Edit]]:
    """Rewrite ``source`` at each match in ``search_text``, which has the same offsets. A None replacement is skipped."""
    parts = []
    edits = []
    read_offset = 0
    write_offset = 0
    for match in pattern.finditer(search_text):
        if (replacement := rewrite(match)) is not None:
            start = write_offset + match.start() - read_offset
            parts += [source[read_offset : match.start()], replacement]
            read_offset = match.end()
            write_offset = start + len(replacement)
            edits.append(Edit(start, write_offset, *match.span()))
    return "".join([*parts, source[read_offset:]]), edits


def _source_span(edits: list[Edit], position: int) -> tuple[int, int]:
    """Return the input span that produced the output character at ``position``."""
    index = bisect_right(edits, position, key=lambda edit: edit.start)
    edit = edits[index - 1] if index else Edit(0, 0, 0, 0)
    if position < edit.end:
        return edit.source_start, edit.source_end
    source_position = edit.source_end + position - edit.end
    return source_position, source_position + 1


def _fold_case(source: str) -> str:
    """Lowercase text while preserving its length. The dotted capital I is the only letter that would expand."""
    return source.replace("İ", "i").lower()


def _normalize_glyph(match: re.Match) -> str | None:
    glyph = match[0]
    if unicodedata.category(glyph) == "Cf":
        return ""
    if glyph.isdecimal():
        return str(int(glyph))
    normalized = HOMOGLYPHS.get(glyph) or unicodedata.normalize("NFKC", glyph)
    return normalized if normalized.isascii() else None


def _replace_spelled_digits(match: re.Match) -> str | None:
    if match[0] == "plus ":
        return "+"
    names = re.split("[ -]", match[0])
    search_text, (start, end) = match.string, match.span()
    in_number = _NUMBER_BEFORE.search(
        search_text, max(start - 9, 0), start
    ) or _NUMBER_AFTER.match(search_text, end)
    return (
        "".join(_DIGITS[name] for name in names)
        if len(names) > 1 or in_number
        else None
    )
