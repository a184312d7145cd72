"""Skew-resistant helpers for deduplicating, filtering and counting rows by key."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)
from pyspark.sql.types import DateType, NumericType, TimestampType

from tickerloom.sizing import saturates_cores
from tickerloom.workspace import staged

SALTS = 16
_FIXED_WIDTH = (NumericType, DateType, TimestampType)

# Duplicates are detected in blocks of 2 ** BLOCK_BITS consecutive numbers. At most MOST_BROADCAST_BLOCKS are broadcast.
BLOCK_BITS = 3
MOST_BROADCAST_BLOCKS = 2_000_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: str | Column, **aggregates: Column
) -> DataFrame:
    """Return the row with the lowest ``order_by`` value for each key, plus any ``aggregates``.

    Tied rows must be identical. This uses an aggregation rather than a window, so partial
    aggregation reduces a hot key to one row per task before the shuffle.
    """
    return _deduplicate_by_key(df, key, order_by, min_by, aggregates)


def last_per_key(
    df: DataFrame, key: Sequence[str], order_by: str | Column, **aggregates: Column
) -> DataFrame:
    """Like ``first_per_key``, but return the row with the highest ``order_by`` value."""
    return _deduplicate_by_key(df, key, order_by, max_by, aggregates)


def _deduplicate_by_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: str | Column,
    agg_func,
    aggregates: dict,
) -> DataFrame:
    fields = [field for field in df.schema if field.name not in (*key, *aggregates)]
    extra_aggs = [expr.alias(name) for name, expr in aggregates.items()]
    grouped = df.groupBy(*key)
    if isinstance(order_by, str) and all(
        isinstance(field.dataType, _FIXED_WIDTH) for field in fields
    ):
        # Fixed-width buffers allow hash aggregation; a struct would force sort aggregation.
        deduplicated = grouped.agg(
            *(agg_func(field.name, order_by).alias(field.name) for field in fields),
            *extra_aggs,
        )
    else:
        selected_row = agg_func(
            struct(*(field.name for field in fields)), order_by
        ).alias("chosen")
        deduplicated = grouped.agg(selected_row, *extra_aggs).select(
            *key, "chosen.*", *aggregates
        )
    return deduplicated.select(*dict.fromkeys([*df.columns, *aggregates]))


def resolve_duplicates(
    df: DataFrame,
    deduplicate: Callable[[DataFrame], DataFrame],
    number: Column,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the equivalent of ``deduplicate(df)`` without shuffling most rows of a large table.

    ``deduplicate`` must only choose among rows with the same ``group_cols`` and integer ``number``. Detection
    shuffles only a count and a bitmask per block of numbers: a block with as many set bits as rows has no
    duplicates, so its rows skip the shuffle. Small tables, and those with too many candidate blocks to
    broadcast, are deduplicated in full. ``df`` is scanned up to three times.
    """
    if not saturates_cores(df):
        return deduplicate(df)
    block_key = [*map(col, group_cols), shiftright(number, BLOCK_BITS)]
    mask = bit_or(
        call_function("shiftleft", lit(1), pmod(number, lit(2**BLOCK_BITS)).cast("int"))
    )
    has_duplicates = count("*") > coalesce(bit_count(mask), lit(0))
    blocks = df.groupBy(*block_key).agg(
        xxhash64(*block_key).alias("block_hash"), has_duplicates.alias("has_repeats")
    )
    duplicate_blocks = staged(
        blocks.filter("has_repeats").select("block_hash"), "repeats"
    )
    if duplicate_blocks.count() > MOST_BROADCAST_BLOCKS:
        return deduplicate(df)
    join_condition = xxhash64(*block_key) == col("block_hash")
    unique_rows, candidates = (
        df.join(broadcast(duplicate_blocks), join_condition, how)
        for how in ("left_anti", "left_semi")
    )
    return unique_rows.unionByName(deduplicate(candidates))


def filter_by_tickers(df: DataFrame, tickers: DataFrame) -> DataFrame:
    """Keep rows whose ticker is in ``tickers``. Use when the calendar bounds the row count per ticker."""
    return df.join(tickers.select("ticker").distinct(), "ticker", "left_semi").select(
        *df.columns
    )


def filter_feed_by_tickers(feed: DataFrame, tickers: DataFrame) -> DataFrame:
    """Like ``filter_by_tickers``, but for raw feeds, which may be heavily skewed by ticker.

    The join key is salted by row ID; adaptive query execution splits any partitions that remain too large.
    """
    salted_tickers = (
        tickers.select("ticker")
        .distinct()
        .withColumn("salt", explode(sequence(lit(0), lit(SALTS - 1))))
    )
    salted_feed = feed.withColumn("salt", pmod(F.hash("row_id"), lit(SALTS)))
    return salted_feed.join(salted_tickers, ["ticker", "salt"], "left_semi").select(
        *feed.columns
    )


def count_per_ticker(**dfs: DataFrame) -> DataFrame:
    """Return one row per ticker found in any input, with a row count column for each DataFrame."""
    tagged = union_by_name(
        df.select("ticker", lit(1).alias(name)) for name, df in dfs.items()
    )
    return tagged.groupBy("ticker").agg(*(count(name).alias(name) for name in dfs))


def labelled(df: DataFrame, **labels: object) -> DataFrame:
    """Prepend literal columns that identify the rows after a union."""
    return df.select(*(lit(value).alias(name) for name, value in labels.items()), "*")
