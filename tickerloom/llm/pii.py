"""Detect and redact PII, including obfuscated forms: email and IP addresses, card and phone numbers.

The detectors run on the original text, and again after transducers have normalized homoglyphs, spelled-out digits
and "at"/"dot" substitutions. Each transducer records its edits so that matches in the normalized text can be
mapped back to the original. Offsets are in code points, and end offsets are exclusive.

Rows are processed independently, with no shuffle. Null and empty texts have no spans.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from tickerloom.llm.deobfuscation import PREFILTER_PATTERN, deobfuscate
from tickerloom.llm.documents import doc_id, text

PII_TYPES = ("email", "ip", "card", "phone")

_EMAIL_PATTERN = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_EMAIL = re.compile(_EMAIL_PATTERN)
# Anchoring at the start of a run of local-part characters or digits finds the same matches in linear time.
_NEXT_EMAIL = re.compile(rf"(?<![A-Za-z0-9._%+-]){_EMAIL_PATTERN}")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

_SPANS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, disguised: boolean>>"
)


class Span(NamedTuple):
    """A PII match. ``disguised`` is true if it was detected only after deobfuscation."""

    kind: str
    start: int
    end: int
    disguised: bool


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return each document's ``doc_id`` and PII ``spans``, ordered by start, kind and end. Spans may overlap."""

    @arrow_udf(_SPANS_SCHEMA)
    def find_spans_udf(texts: pa.Array) -> pa.Array:
        span_type = pa.struct(
            zip(Span._fields, [pa.string(), pa.int64(), pa.int64(), pa.bool_()])
        )
        return pa.array(
            map(find_spans, pc.if_else(_may_contain_pii(texts), texts, "").to_pylist()),
            pa.list_(span_type),
        )

    return docs.select(doc_id(), find_spans_udf(text()).alias("spans"))


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each PII span in the ``text`` column with a placeholder such as ``<EMAIL>``. Null texts stay null."""

    @arrow_udf("string")
    def redact_udf(texts: pa.Array) -> pa.Array:
        mask = _may_contain_pii(texts)
        return pc.replace_with_mask(
            texts,
            mask,
            pa.array(map(redact, texts.filter(mask).to_pylist()), texts.type),
        )

    return docs.withColumn("text", redact_udf(col("text").cast("string")))


def find_spans(source: str) -> list[Span]:
    """Return the PII spans detected in the original text or its deobfuscated form."""
    plain_matches = set(_detect_pii(source))
    normalized = deobfuscate(source)
    normalized_matches = set()
    if normalized.text != source:
        normalized_matches = {
            (kind, *normalized.source_span(start, end))
            for kind, start, end in _detect_pii(normalized.text)
        }
    spans = [
        Span(*match, match not in plain_matches)
        for match in plain_matches | normalized_matches
    ]
    return sorted(
        spans, key=lambda span: (span.start, PII_TYPES.index(span.kind), span.end)
    )


def redact(source: str) -> str:
    """Replace PII with placeholders. Overlapping spans share the placeholder of the earliest, then longest, span."""
    parts, cursor = [], 0
    for span in sorted(find_spans(source), key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [source[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, source[cursor:]])


def _may_contain_pii(texts: pa.Array) -> pa.Array:
    """Prefilter texts in one fast pass so that those that cannot contain PII skip the expensive patterns."""
    return pc.match_substring_regex(texts, PREFILTER_PATTERN).fill_null(False)


def _detect_pii(source: str) -> Iterator[tuple[str, int, int]]:
    """Yield the leftmost non-overlapping matches of each PII type, excluding those that fail validation."""
    position = 0
    while source.find("@", position) >= 0:
        match = _EMAIL.match(source, position) or _NEXT_EMAIL.search(source, position)
        if not match:
            break
        yield "email", *match.span()
        position = match.end()
    if first_digit := _DIGIT.search(source):
        for kind, pattern, is_valid in (
            ("ip", _IP, _is_ip),
            ("card", _CARD, _is_card),
            ("phone", _PHONE, _is_phone),
        ):
            matches = pattern.finditer(source, max(first_digit.start() - 1, 0))
            yield from (
                (kind, *match.span()) for match in matches if is_valid(match[0])
            )


def _is_ip(found: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in found.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(found: str) -> bool:
    digits = _DIGIT.findall(found)
    luhn_terms = (
        sum(divmod(int(digit) * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(digits))
    )
    return 14 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def _is_phone(found: str) -> bool:
    return 10 <= len(_DIGIT.findall(found)) <= 15
