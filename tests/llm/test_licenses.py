import random
import re

import pytest

from tests.llm.corpus import (
    ascii_lower,
    to_multiset,
    make_documents_df,
    edge_case_documents,
    random_words,
)
from tickerloom.llm import licenses, queries
from tickerloom.llm.license_templates import CORE_NAMES, NOTICES, Template

MIT_NOTICE = next(notice.wording for notice in NOTICES if notice.label == "mit").split()


def brute_force_license_scan(doc_id: int | None, text: str | None) -> tuple:
    words = re.findall(licenses.WORD_PATTERN, ascii_lower(text))
    phrases = [(name.label, name.wording.lower().split()) for name in CORE_NAMES]
    matches = [
        (i, label)
        for label, phrase in phrases
        for i in range(len(words))
        if words[i : i + len(phrase)] == phrase
    ]
    starts = [i for i, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def collect_spans(spark, *texts: str) -> list[list]:
    scanned = licenses.scan_licenses(make_documents_df(spark, list(enumerate(texts))))
    return [row.spans for row in scanned.sort("doc_id").collect()]


def test_counts_every_occurrence_of_core_license_names(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "GNU General",
        "general public",
        "Public License",
        "license",
        "CC",
        "by",
        "mit",
        "Apache",
        "é",
        "İ",
        "2",
    ]
    random_texts = [
        "".join(rng.choice(fragments) + rng.choice(" -_\n") for _ in range(60))
        for _ in range(80)
    ]
    rows = (
        edge_case_documents()
        + list(enumerate(random_texts, 100))
        + [(None, "cc by cc by CC-BY")] * 2
    )
    rows += [
        (9, "permit license, MİT license, mit\u00a0license"),
        (10, "gnu general public"),
        (11, "MIT License"),
    ]
    make_documents_df(spark, rows, clashing=True).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    actual = queries.license_mentions(spark, str(tmp_path)).collect()

    assert to_multiset(row[:6] for row in actual) == to_multiset(
        brute_force_license_scan(*row) for row in rows
    )
    assert all(
        {*row.base_labels.split(",")} <= {"", *row.labels.split(",")} for row in actual
    )
    assert all(row.score == bool(row.labels) for row in actual)


def test_matches_notice_with_insertions_deletions_and_substitutions(spark):
    # These modified notices are synthetic test data.
    edited = (
        MIT_NOTICE[:6]
        + ["any", "extra"]
        + MIT_NOTICE[6:14]
        + MIT_NOTICE[15:20]
        + ["papers"]
        + MIT_NOTICE[21:]
    )
    rotated = MIT_NOTICE[15:] + MIT_NOTICE[:15]
    texts = [
        random_words(1, 50) + edited + random_words(2, 9),
        MIT_NOTICE * 2,
        MIT_NOTICE[2:-1],
        MIT_NOTICE[:15],
        rotated,
    ]

    edited_spans, repeated_spans, trimmed_spans, half_spans, rotated_spans = (
        collect_spans(spark, *map(" ".join, texts))
    )

    n_words = len(MIT_NOTICE)
    assert [(s.start, s.end, s.label) for s in edited_spans] == [
        (50, 50 + len(edited), "mit")
    ]
    assert edited_spans[0].similarity == pytest.approx(1 - 4 / n_words)
    assert [(s.start, s.end, s.similarity) for s in repeated_spans] == [
        (0, n_words, 1),
        (n_words, 2 * n_words, 1),
    ]
    assert [(s.start, s.end) for s in trimmed_spans] == [(0, n_words - 3)]
    assert half_spans == rotated_spans == []


def test_each_substitution_costs_one_edit_regardless_of_position(spark):
    # These modified notices are synthetic test data.
    rng, n_words = random.Random(0), len(MIT_NOTICE)
    edit_positions = [
        [2, 5, 8],
        *(rng.sample(range(n_words), n) for n in (4, 5, 6) for _ in range(60)),
    ]
    notices = [
        ["zzz" if i in positions else word for i, word in enumerate(MIT_NOTICE)]
        for positions in edit_positions
    ]

    actual = collect_spans(
        spark,
        *(
            " ".join(random_words(1, 10) + notice + random_words(2, 10))
            for notice in notices
        ),
    )

    for positions, spans in zip(edit_positions, actual, strict=True):
        expected = [
            (10, 10 + n_words, "mit", pytest.approx(1 - len(positions) / n_words))
        ] * (len(positions) <= 5)
        assert [(s.start, s.end, s.label, s.similarity) for s in spans] == expected


def test_insertions_near_notice_boundaries_extend_span(spark):
    # This modified notice is synthetic test data.
    edited = (
        MIT_NOTICE[:2]
        + ["zzz"]
        + MIT_NOTICE[2:12]
        + ["zzz"] * 3
        + MIT_NOTICE[15:-2]
        + ["zzz"]
        + MIT_NOTICE[-2:]
    )
    rows = [(None, " ".join(random_words(1, 10) + edited + random_words(2, 10)))] * 2

    actual = licenses.scan_licenses(
        make_documents_df(spark, rows, clashing=True)
    ).collect()

    expected = [(10, 10 + len(edited), pytest.approx(1 - 5 / len(MIT_NOTICE)))]
    assert [[(s.start, s.end, s.similarity) for s in row.spans] for row in actual] == [
        expected
    ] * 2


def test_each_notice_matches_only_its_own_label(spark):
    actual = collect_spans(spark, *(notice.wording for notice in NOTICES))

    assert [{span.label for span in spans} for spans in actual] == [
        {notice.label} for notice in NOTICES
    ]


def test_handles_empty_input_and_rejects_single_word_template(spark):
    assert licenses.scan_licenses(make_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="two words"):
        licenses.scan_licenses(
            make_documents_df(spark, []), [Template("short", "word")]
        )
