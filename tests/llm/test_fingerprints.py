import re

import pytest
from pyspark.sql.functions import col, xxhash64

from tests.llm.corpus import (
    to_multiset,
    make_documents_df,
    edge_case_documents,
    physical_plan,
    random_words,
)
from tickerloom.llm import fingerprints
from tickerloom.llm.fingerprints import (
    estimate_containment,
    merge,
    estimate_jaccard,
    sketch,
)


def compute_sketches(spark, **texts: list[str]):
    df = spark.createDataFrame([tuple(map(" ".join, texts.values()))], list(texts))
    return df.select(*(sketch(col(name)).alias(name) for name in texts))


def test_sketch_consists_of_all_shingle_hashes_below_threshold(spark):
    words = random_words(1, 400, vocabulary=4)
    shingles = spark.createDataFrame(
        [tuple(words[start : start + 5]) for start in range(396)], list("abcde")
    )
    hashes = {
        value % 2**64 >> 1
        for (value,) in shingles.select(xxhash64(*map(xxhash64, "abcde"))).collect()
    }

    assert compute_sketches(spark, text=words).first().text == sorted(
        value for value in hashes if value < 2**63 // 8
    )


def test_containment_detects_passage_in_100x_longer_text(spark):
    book = random_words(2, 60_000)
    df = compute_sketches(
        spark,
        book=book,
        quoted=book[500:1100],
        half=book[:1000] + random_words(3, 1000),
        other=random_words(4, 600),
    )

    containment = df.select(
        *(
            estimate_containment(col(name), col("book"))
            for name in ("quoted", "half", "other")
        )
    ).first()

    assert containment == (1, pytest.approx(0.5, abs=0.1), 0)
    assert df.select(estimate_jaccard(col("quoted"), col("book"))).first()[
        0
    ] == pytest.approx(0.01, abs=0.005)


def test_merged_sketches_of_overlapping_chunks_equal_full_text_sketch(spark):
    words = random_words(5, 300)
    df = compute_sketches(
        spark, whole=words, start=words[:5], middle=words[1:154], end=words[150:]
    )

    expected, merged = df.select(
        "whole", merge(*map(col, ["start", "middle", "end"]))
    ).first()

    assert merged == expected


def test_edge_case_rows_have_sketches_shared_only_by_equivalent_texts(spark):
    result = fingerprints.fingerprint_documents(
        make_documents_df(spark, edge_case_documents(), clashing=True)
    )
    rows = result.withColumn(
        "itself", estimate_jaccard(col("sketch"), col("sketch"))
    ).collect()

    assert to_multiset(row[:1] for row in rows) == to_multiset(
        row[:1] for row in edge_case_documents()
    )
    assert all(row.sketch and row.itself == 1 for row in rows)
    assert sorted(to_multiset(row.sketch for row in rows).values()) == [1] * 7 + [3, 4]
    assert not re.search("Python|Pandas|Exchange", physical_plan(result))
    assert fingerprints.fingerprint_documents(make_documents_df(spark, [])).isEmpty()
