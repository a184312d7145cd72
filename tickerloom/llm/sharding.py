"""Shard rows with jump consistent hashing (Lamping and Veach, 2014), using only built-in Spark functions.

A row's shard depends only on its key and the shard count, so no hash ring is needed. Adding a shard moves a
proportional share of rows to it, and no rows move between existing shards. Rows with the same key, including
a null key, go to the same shard and get distinct slots.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    floor,
    lit,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tickerloom.llm.numbering import with_rank
from tickerloom.llm.staging import staged

# The multiplier of the algorithm's 64-bit linear congruential generator.
LCG_MULTIPLIER = 2862933555777941757

_LOW_32_BITS_MASK = (1 << 32) - 1

# A key needs about ln(n_shards) jumps. The chance of exceeding this limit is below 1e-50 for any 32-bit shard count.
_MAX_JUMPS = 128


def jump_hash(key: Column, n_shards: int) -> Column:
    """Map a well-mixed 64-bit key to a shard from 0 to ``n_shards`` - 1."""
    if not 0 < n_shards < 1 << 31:
        raise ValueError(
            f"The number of shards must be a positive 32-bit integer, not {n_shards}."
        )

    def jump(state: Column, _: Column) -> Column:
        next_key = _next_random(state["key"])
        jump_factor = lit(float(1 << 31)) / (shiftrightunsigned(next_key, 33) + 1)
        next_state = _jump_state(
            next_key, state["target"], floor((state["target"] + 1) * jump_factor)
        )
        return when(state["target"] < n_shards, next_state).otherwise(state)

    initial_state = _jump_state(key, lit(0).cast("long"), lit(0).cast("long"))
    return aggregate(
        array_repeat(lit(0), min(n_shards, _MAX_JUMPS)), initial_state, jump
    )["shard"].cast("int")


def shard_for_key(key: Column | str, n_shards: int) -> Column:
    """Map a key of any type to a shard. Keys are hashed as strings, so widening an id column preserves assignments."""
    return jump_hash(_key_hash(key), n_shards)


def assign_shards(df: DataFrame, n_shards: int, key: str = "doc_id") -> DataFrame:
    """Add or replace the ``shard`` and ``slot`` columns, where ``slot`` is the zero-based row number in the shard.

    Slots are ordered by key hash, giving each shard a deterministic pseudorandom order.
    """
    sharded = staged(df.withColumn("shard", shard_for_key(key, n_shards)), "shards")
    return with_rank(sharded, "slot", col("shard"), [_key_hash(key), key])


def write_shards(df: DataFrame, path: str, n_shards: int, key: str = "doc_id") -> None:
    """Write a new Parquet dataset partitioned by shard, with rows sorted by slot.

    Each shard can be written by multiple tasks, so its size is not limited by the capacity of one task.
    """
    sharded = (
        assign_shards(df, n_shards, key)
        .repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
    )
    sharded.write.parquet(path, partitionBy="shard")


def _key_hash(key: Column | str) -> Column:
    return xxhash64((col(key) if isinstance(key, str) else key).cast("string"))


def _jump_state(key: Column, shard: Column, target: Column) -> Column:
    return struct(key.alias("key"), shard.alias("shard"), target.alias("target"))


def _next_random(key: Column) -> Column:
    """Compute ``key * LCG_MULTIPLIER + 1`` modulo 2**64 in 32-bit halves, because Spark raises on overflow."""
    multiplier_high = (LCG_MULTIPLIER + (1 << 31)) >> 32
    multiplier_low = LCG_MULTIPLIER - (multiplier_high << 32)
    high = shiftrightunsigned(key, 32)
    low = key.bitwiseAND(_LOW_32_BITS_MASK)
    sum_low = low * multiplier_low + 1
    sum_high = (
        shiftright(sum_low, 32)
        + low * multiplier_high
        + (high * multiplier_low).bitwiseAND(_LOW_32_BITS_MASK)
    )
    return shiftleft(sum_high, 32).bitwiseOR(sum_low.bitwiseAND(_LOW_32_BITS_MASK))
