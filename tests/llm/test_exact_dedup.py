import hashlib
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr

from tests.llm.corpus import to_multiset, make_documents_df, edge_case_documents
from tickerloom.llm import exact_dedup

HOT_KEY_ROWS = [(100 + n, "copied" + " " * (n % 3)) for n in range(60)] + [
    (99, "copied  ")
] * 3
ROWS = (
    edge_case_documents()
    + HOT_KEY_ROWS
    + [(200 + n, f"text {n // 2}") for n in range(40)]
)
ROWS += [(300, "Copied"), (301, "cop\u00a0ied")]


def brute_force_duplicate_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[
            hashlib.sha256(
                re.sub(r"[\x20\x09-\x0D]", "", text or "").encode()
            ).hexdigest()
        ].append((doc_id, text))
    return {
        digest: sorted(
            group, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0])
        )
        for digest, group in groups.items()
    }


@pytest.mark.parametrize("counters", [1, 5, 1000])
def test_labels_and_deduplication_match_brute_force_for_any_number_of_counters(
    spark, counters
):
    docs = make_documents_df(spark, ROWS, clashing=True).repartition(3)
    groups = brute_force_duplicate_groups(ROWS)

    labelled = exact_dedup.label_exact_duplicates(docs, counters)
    deduplicated = exact_dedup.drop_exact_duplicates(docs, counters)

    assert to_multiset(labelled) == to_multiset(
        (row[0], group[0][0], len(group), rank == 0, digest)
        for digest, group in groups.items()
        for rank, row in enumerate(group)
    )
    assert deduplicated.columns == docs.columns
    assert to_multiset(deduplicated.select("doc_id", "text")) == to_multiset(
        group[0] for group in groups.values()
    )


def test_only_heavy_hitter_digests_are_broadcast(spark):
    digest = expr("binary(string(if(id % 3 = 0, 0, id div 3 + 1)))").alias("digest")
    df = spark.range(0, 3000, numPartitions=3).select(digest, col("id").alias("claim"))

    assert to_multiset(
        exact_dedup.heavy_hitter_winners(df, counters=8).drop("digest")
    ) == to_multiset([(0, 1000)])


@settings(deadline=None, database=None, max_examples=50)
@given(
    st.lists(st.lists(st.binary(max_size=1), min_size=1, max_size=30), max_size=5),
    st.integers(1, 5),
)
def test_misra_gries_summary_has_bounded_size_and_undercount(batches, counters):
    frames = (
        pd.DataFrame({"digest": pd.Series(batch, dtype=object)}) for batch in batches
    )
    summary = {
        row.digest: row.n
        for pdf in exact_dedup.misra_gries(frames, counters)
        for row in pdf.itertuples()
    }

    counts = Counter(digest for batch in batches for digest in batch)
    assert len(summary) <= counters
    assert all(
        0 <= n - summary.get(digest, 0) <= counts.total() / (counters + 1)
        for digest, n in counts.items()
    )


def test_empty_input_returns_no_rows(spark):
    assert exact_dedup.label_exact_duplicates(make_documents_df(spark, [])).isEmpty()
    assert exact_dedup.drop_exact_duplicates(make_documents_df(spark, [])).isEmpty()
