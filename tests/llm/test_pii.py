"""Tests for PII detection and redaction. All addresses, numbers and their obfuscated forms are synthetic."""

import hashlib
import re
import time
from itertools import product

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import to_multiset, make_documents_df, edge_case_documents
from tickerloom.llm import pii, queries
from tickerloom.llm.deobfuscation import PREFILTER_PATTERN, deobfuscate

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a@._-+ (é😀１о\u200b",
    "b.c",
    "1.",
    "0255.",
    "256",
    "4111",
    "1111 ",
    "+1 555",
]
FRAGMENTS += [" dot ", " DOT ", "[at]", " at ", "(.)", "two ", "Fünf", "plus ", "ﬁ"]


def is_valid(kind: str, candidate: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", candidate)][::-1]
    if kind == "card":
        doubled = [2 * digit - 9 * (digit > 4) for digit in digits[1::2]]
        return 14 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0
    if kind == "ip":
        return max(map(int, candidate.split("."))) <= 255
    return kind == "email" or 10 <= len(digits) <= 15


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    matches = [
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])),
        key=lambda s: s[1],
    )


@settings(deadline=None, database=None, max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_unobfuscated_spans_match_reference_patterns(text):
    spans = pii.find_spans(text)

    assert [span[:3] for span in spans if not span.disguised] == reference_spans(text)
    assert all(0 <= span.start < span.end <= len(text) for span in spans)


@settings(deadline=None, database=None, max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=5).map("".join))
def test_deobfuscate_is_noop_when_prefilter_does_not_match(text):
    if not pc.match_substring_regex(pa.array([text]), PREFILTER_PATTERN)[0].as_py():
        assert deobfuscate(text).text == text


@pytest.mark.parametrize(
    "kind, disguise",
    [
        ("email", "jane.doe [at] example [dot] com"),
        ("email", "jane(AT)example.com"),
        ("email", "jane dot doe at mail dot example dot org"),
        ("email", "jаne＠ехample．cοm"),
        ("email", "ja\u200bne@exam\u00adple.com"),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "one nine two dot zero dot two dot 17"),
        ("card", "four one one one 1111 one one one one 111 One"),
        ("card", "４１１１ １１１１ ١١١١ １１１１"),
        ("phone", "plus one (five five five) 555–zero one zero zero"),
        ("phone", "+vier neun 30 fünf fünf fünf null eins null null"),
    ],
)
def test_obfuscated_pii_span_uses_source_offsets(kind, disguise):
    prefix = "İ ﬁnd 😀\u200b two three things (dot) here: "

    spans = pii.find_spans(f"{prefix}{disguise}, thanks")

    assert pii.Span(kind, len(prefix), len(prefix + disguise), True) in spans
    assert (
        pii.redact(f"{prefix}{disguise}, thanks") == f"{prefix}<{kind.upper()}>, thanks"
    )


@pytest.mark.parametrize(
    "text",
    [
        "Look at example.com at one.",
        "one two three, plus four",
        "v1.2.3 or 300.1.1.1",
        "4111111111111112",
        "Привет",
    ],
)
def test_text_without_pii_is_unchanged(text):
    assert pii.find_spans(text) == [] and pii.redact(text) == text


@pytest.mark.parametrize("card", ["4111111111111111", "4111-1111-1111-1111"])
def test_redacts_adjacent_identifiers(card):
    samples = {
        "<PHONE>": "+1 (555) 555-0100",
        "<CARD>": card,
        "<IP>": "192.0.2.255",
        "<EMAIL>": "j@example.com",
    }

    for first, second in product(samples, repeat=2):
        redacted = pii.redact(f"{samples[first]} {samples[second]}")

        assert not re.search("[0-9@]", redacted) and redacted.startswith(first)


def test_source_span_maps_edited_and_unchanged_characters():
    source = "aﬁ\u200bb one two [at] c"
    normalized = deobfuscate(source)

    source_slices = [
        source[slice(*normalized.source_span(i, i + 1))]
        for i in range(len(normalized.text))
    ]

    assert normalized.text == "afib 12@c"
    assert source_slices == [
        "a",
        "ﬁ",
        "ﬁ",
        "b",
        " ",
        "one two",
        "one two",
        " [at] ",
        "c",
    ]


@pytest.mark.parametrize(
    "unit", ["a", "1", "1 ", "+1", "a.", "@", "one ", " at a", "0", "plus "]
)
def test_find_spans_runs_in_linear_time_on_repetitive_input(unit):
    start = time.process_time()

    pii.find_spans(unit * 100_000 + ".1.1.1 @")

    assert time.process_time() - start < 10


def test_query_and_redaction_preserve_edge_case_rows(spark, tmp_path):
    pii_text = "😀 a@b.co_c@d.org +1 (555) 555-0100, 10.0.0.255, 4111-1111-1111-1111 x [at] y.org"
    rows = edge_case_documents() + [(9, pii_text)]
    docs = make_documents_df(spark, rows, clashing=True)
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    detected = queries.personal_data(spark, str(tmp_path))
    redacted = pii.redact_personal_data(docs)

    plain_spans = ",".join(
        f"{kind}:{start}:{end}" for kind, start, end in reference_spans(pii_text)
    )
    no_pii_rows = [
        (doc_id, 0, 0, 0, 0, hashlib.sha256().hexdigest(), "")
        for doc_id, _ in rows[:-1]
    ]
    pii_row = (
        9,
        2,
        1,
        1,
        1,
        hashlib.sha256(plain_spans.encode()).hexdigest(),
        f"{plain_spans},email:{len(pii_text) - 12}:{len(pii_text)}",
    )
    assert to_multiset(detected) == to_multiset([*no_pii_rows, pii_row])
    assert redacted.columns == docs.columns
    redacted_row = (9, "😀 <EMAIL><EMAIL> <PHONE>, <IP>, <CARD> <EMAIL>")
    assert to_multiset(redacted.select("doc_id", "text")) == to_multiset(
        [*rows[:-1], redacted_row]
    )
    assert pii.find_personal_data(make_documents_df(spark, [])).isEmpty()
