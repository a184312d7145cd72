"""Exact deduplication that keeps heavy hitters out of the shuffle to avoid skew.

Texts are duplicates if they differ only in ASCII whitespace. The longest is kept, with ties broken by smallest id,
nulls last. Exactly one of any identical rows is kept. Null, empty and blank texts are all duplicates of each other.

A Misra-Gries summary of each partition finds candidate heavy-hitter digests. These are counted exactly and their
winning rows are broadcast, so their duplicates are resolved map-side. All other digests are shuffled, and none of
them accounts for more than 2 / ``counters`` of the rows.
"""

from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    length,
    lower,
    monotonically_increasing_id,
    regexp_replace,
    row_number,
    sha2,
    struct,
    unhex,
)

from tickerloom.llm.documents import WHITE_SPACE, doc_id, text, row_struct
from tickerloom.llm.staging import staged

HEAVY_HITTER_COUNTERS = 16_384


def label_exact_duplicates(
    docs: DataFrame, counters: int = HEAVY_HITTER_COUNTERS
) -> DataFrame:
    """Label each document with its duplicate group: ``doc_id, keep_id, group_size, kept, text_sha256``."""
    digests = staged(
        docs.select(
            _text_digest(),
            _dedup_priority(monotonically_increasing_id().alias("arrival")),
        ),
        "digests",
    )
    winners = broadcast(heavy_hitter_winners(digests, counters))
    digest_window = Window.partitionBy("digest")
    shuffled = digests.join(winners, "digest", "left_anti").withColumns(
        {
            "winner": F.min("claim").over(digest_window),
            "group_size": count("*").over(digest_window),
        }
    )
    return (
        digests.join(winners, "digest")
        .unionByName(shuffled)
        .select(
            "claim.doc_id",
            col("winner.doc_id").alias("keep_id"),
            "group_size",
            (col("claim.arrival") == col("winner.arrival")).alias("kept"),
            lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def drop_exact_duplicates(
    docs: DataFrame, counters: int = HEAVY_HITTER_COUNTERS
) -> DataFrame:
    """Deduplicate documents, keeping all columns. Heavy-hitter duplicates are filtered out before the shuffle."""
    winners = heavy_hitter_winners(
        staged(docs.select(_text_digest(), _dedup_priority()), "digests"), counters
    )
    return (
        docs.select(row_struct(), _text_digest(), _dedup_priority())
        .join(broadcast(winners), "digest", "left")
        .where(col("winner").isNull() | (col("claim") == col("winner")))
        .withColumn(
            "place", row_number().over(Window.partitionBy("digest").orderBy("claim"))
        )
        .where(col("place") == 1)
        .select("row.*")
    )


def heavy_hitter_winners(digests: DataFrame, counters: int) -> DataFrame:
    """Return ``digest, winner, group_size`` for at most ``counters`` digests, including all heavy hitters.

    The merged summaries undercount a digest by at most N / (counters + 1) and never overcount it. So at most
    ``counters`` estimates exceed that threshold, including those of all digests with twice that many rows.
    """
    summaries = digests.select("digest").mapInPandas(
        partial(misra_gries, counters=counters), "digest binary, n long"
    )
    candidates = (
        summaries.groupBy("digest")
        .agg(F.sum("n").alias("estimate"))
        .where(col("estimate") > digests.count() / (counters + 1))
    )
    verified = (
        digests.join(broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.min("claim").alias("winner"), count("*").alias("group_size"))
    )
    return staged(verified.where(col("group_size") > 1), "heavy-hitters")


def misra_gries(
    batches: Iterator[pd.DataFrame], counters: int
) -> Iterator[pd.DataFrame]:
    """Build a Misra-Gries summary batch by batch: at most ``counters`` digests with lower bounds on their counts."""
    summary = pd.Series(index=pd.Index([], dtype=object), dtype="int64")
    for batch in batches:
        summary = (
            pd.concat([summary, batch["digest"].value_counts()])
            .groupby(level=0, sort=False)
            .sum()
        )
        if len(summary) > counters:
            summary -= summary.nlargest(counters + 1).iloc[-1]
            summary = summary[summary > 0]
    if len(summary):
        yield pd.DataFrame({"digest": summary.index, "n": summary.to_numpy()})


def _text_digest() -> Column:
    return unhex(sha2(regexp_replace(text(), f"[{WHITE_SPACE}]", ""), 256)).alias(
        "digest"
    )


def _dedup_priority(*tie_breakers: Column) -> Column:
    """Build the sort key that ranks duplicates. The row with the smallest key is kept."""
    negated_length = (-length(text())).alias("brevity")
    id_is_null = doc_id().isNull().alias("unnamed")
    return struct(negated_length, id_is_null, doc_id(), *tie_breakers).alias("claim")
