import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    to_multiset,
    make_documents_df,
    edge_case_documents,
    physical_plan,
)
from tickerloom.llm import queries, sharding


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * sharding.LCG_MULTIPLIER + 1) % 2**64
        next_shard = int((shard + 1) * (2.0**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows) -> None:
    sizes = Counter(row.shard for row in rows)
    assert {(row.shard, row.slot) for row in rows} == {
        (shard, slot) for shard in sizes for slot in range(sizes[shard])
    }


def test_jump_hash_matches_reference_implementation(spark):
    rng = random.Random(0)
    shard_counts = [1, 2, 16, 17, 1000, 2**31 - 1]
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        2**32 - 1,
        -(2**32),
        *(rng.randrange(-(2**63), 2**63) for _ in range(500)),
    ]

    result_df = spark.createDataFrame(zip(keys), "key long").select(
        *(sharding.jump_hash(col("key"), n) for n in shard_counts)
    )

    assert result_df.collect() == [
        tuple(reference_jump_hash(key, n) for n in shard_counts) for key in keys
    ]
    assert not re.search(
        "Python|Pandas|Arrow",
        physical_plan(spark.range(1).select(sharding.shard_for_key("id", 16))),
    )


def test_adding_shard_rebalances_by_moving_keys_only_to_new_shard(spark):
    transitions = (
        spark.range(34_000)
        .groupBy(sharding.shard_for_key("id", 16), sharding.shard_for_key("id", 17))
        .count()
        .collect()
    )

    assert all(after in (before, 16) for before, after, _ in transitions)
    for shard in range(17):
        assert sum(n for _, after, n in transitions if after == shard) == pytest.approx(
            2000, rel=0.1
        )


def test_edge_case_and_skewed_keys_get_unique_slots(spark):
    rows = edge_case_documents() + [(None, "hot")] * 50
    docs_df = make_documents_df(spark, rows, clashing=True).withColumn(
        "slot", lit("replaced")
    )

    assigned_rows = sharding.assign_shards(docs_df, 3).collect()

    assert_contiguous_slots(assigned_rows)
    assert to_multiset((row.doc_id, row.text) for row in assigned_rows) == to_multiset(
        rows
    )
    assert len({row.shard for row in assigned_rows if row.doc_id is None}) == 1
    assert {row["with.dot"] for row in assigned_rows} == {"extra"}
    assert sharding.assign_shards(make_documents_df(spark, []), 3).isEmpty()


def test_written_shards_match_assigned_rows(spark, out_dir):
    docs_df = make_documents_df(spark, edge_case_documents())

    sharding.write_shards(docs_df, out_dir, 4)

    assigned_df = sharding.assign_shards(docs_df, 4)
    assert to_multiset(
        spark.read.parquet(out_dir).select(assigned_df.columns)
    ) == to_multiset(assigned_df)


def test_manifest_describes_every_document(spark, corpus_dir, corpus):
    rows = queries.shard_manifest(spark, corpus_dir).collect()

    assert_contiguous_slots(rows)
    assert all(row.grown_shard in (row.shard, 16) for row in rows)
    assert to_multiset(row[:4] for row in rows) == to_multiset(
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "key")
        for doc_id, text in corpus.items()
    )
