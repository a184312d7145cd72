"""Language model scoring with a word-level probabilistic suffix tree (based on Ron, Singer and Tishby, 1996).

The root is the unigram distribution of all training tokens with add-one smoothing. Below it, each context predicts the
words that follow it at least ``min_count`` times, regardless of corpus size; the remaining probability mass backs off
to its suffix's distribution. A context is pruned unless its distribution diverges enough from its suffix's. Each token
is scored using the longest retained suffix of the preceding words.

All counts are exact and cover every training token. The full tree grows with the corpus, so it is stored in tables and
joined. Two bounded-size broadcasts reduce work without affecting scores. The most frequent n-grams are scored
map-side, which keeps hot keys out of the join, and Bloom filters drop n-grams that cannot match before they are
shuffled. Words and n-grams are identified by their 64-bit hashes.

Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end token; a null or empty text yields only
the end token. Duplicate rows are counted each time. With no training data, every token has probability 1.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    log,
    log10,
    monotonically_increasing_id,
    nvl2,
    pmod,
    zeroifnull,
)

from tickerloom.llm.broadcasting import broadcast
from tickerloom.llm.documents import doc_id, text
from tickerloom.llm.staging import scratch_tables, staged
from tickerloom.llm.text_arrays import (
    MEGABYTE,
    to_list_array,
    extend_hashes,
    lengths_to_offsets,
    lengths_to_parent_indices,
    text_batches,
    word_hashes,
)

# Pseudo-count given to the suffix's distribution when smoothing a context's next-word distribution.
PRIOR_WEIGHT = 5.0

_END_TOKEN = 0
# Each key sets three bits in one 64-bit Bloom filter slot. Its low bits select the slot, its high bits the positions.
_BLOOM_FILTER_SLOTS = 1 << 21
_BLOOM_FILTER_SHIFTS = (40, 46, 52)
# Rare n-grams are bucketed into these columns by key and joined sequentially, so only one bucket's shuffle data is on
# disk at a time.
_RARE_PARTS = ("rare_even", "rare_odd")


@dataclass(frozen=True)
class SuffixTree:
    """A fitted suffix tree model.

    ``root`` holds the ``key`` and count ``n`` of each word. ``tokens`` is the number of training tokens and
    ``distinct`` is the vocabulary size.

    ``gains`` holds the ``key``, count ``n`` and ``gain`` of n-grams of up to ``depth`` + 1 words. A text's log10
    probability is its unigram score plus the gains of all its n-grams. Each retained context has a row with its backoff
    weight, which applies to words it does not predict, and one row per predicted word with the gain above that weight.
    """

    root: DataFrame
    tokens: int
    distinct: int
    gains: DataFrame
    depth: int


class _FrequentNgrams(NamedTuple):
    """Lookup table of the most frequent n-grams. ``log_counts`` is log10(count + 1) for unigrams and 0 otherwise."""

    keys: pd.Index
    log_counts: np.ndarray
    gains: np.ndarray


def fit_suffix_tree(
    docs: DataFrame, depth: int = 3, min_count: int = 3, penalty_weight: float = 1.0
) -> SuffixTree:
    """Fit a suffix tree on all of ``docs``, with contexts of up to ``depth`` words.

    A context is retained if its count times its Kullback-Leibler divergence from its suffix exceeds
    ``penalty_weight`` times the Bayesian information criterion (BIC) penalty for its predicted words.
    """
    texts = docs.select(text())
    root = staged(
        _sum_by_key(texts.mapInArrow(_count_words, "key long, n long"), "key"),
        "vocabulary",
    )
    n_tokens, vocab_size = root.agg(coalesce(F.sum("n"), lit(0)), count("*")).first()

    meets_min_count = col("n") >= min_count
    penalty = penalty_weight * math.log(max(n_tokens, 1)) / 2
    level = root.where(meets_min_count).withColumn(
        "probability", (col("n") + 1) / (n_tokens + vocab_size + 1)
    )
    gains = level.select("key", "n", lit(0.0).alias("gain"))
    with scratch_tables(docs.sparkSession) as stage:
        for length in range(1, depth + 1):
            counts = stage(
                _with_ngram_keys(
                    _count_extensions(texts, level, length).where(meets_min_count)
                ),
                "counts",
            )
            ngrams = stage(_smooth_probabilities(counts, level), "followers")
            contexts = stage(_prune_contexts(ngrams, penalty), "contexts")
            level = stage(_compute_gains(ngrams, contexts), "level")
            gains = gains.union(level.select("key", "n", "gain")).union(
                contexts.select("context", "seen", "escape")
            )
        return SuffixTree(root, n_tokens, vocab_size, staged(gains, "gains"), depth)


def score_documents(
    docs: DataFrame, tree: SuffixTree, min_broadcast_freq: float = 1e-6
) -> DataFrame:
    """Return one row per document with ``doc_id, n_tokens, n_known`` and its log10 probability.

    ``base_score`` uses only the unigram root, while ``score`` uses the full tree. N-grams whose count is at least
    ``min_broadcast_freq`` times the number of training tokens are broadcast (at most 1 / ``min_broadcast_freq`` of
    each length); the rest are joined.
    """
    unigrams = tree.root.select(
        "key", "n", col("n").alias("count"), lit(0.0).alias("gain")
    )
    entries = unigrams.unionByName(tree.gains.withColumn("count", lit(0)))
    is_frequent = col("n") >= min_broadcast_freq * tree.tokens
    entries = entries.where(is_frequent | (col("count") > 0) | (col("gain") != 0))
    lookups_bc = broadcast(
        docs.sparkSession,
        (
            _build_frequent_ngrams(entries.where(is_frequent)),
            _build_bloom_filter(entries),
        ),
    )
    depth = tree.depth

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _score_frequent_ngrams(batch, depth, *lookups_bc.value)
            for batch in text_batches(batches)
        )

    rare_fields = ", ".join(f"{name} array<long>" for name in _RARE_PARTS)
    schema = f"doc_id long, n_tokens long, n_frequent long, log_counts double, gain double, {rare_fields}"
    scored = docs.select(doc_id(), text()).mapInArrow(score_batches, schema)
    scored = staged(scored.withColumn("row", monotonically_increasing_id()), "scores")
    bucket_scores = [
        staged(_score_rare_ngrams(scored, entries.where(~is_frequent), bucket), "rare")
        for bucket in range(len(_RARE_PARTS))
    ]
    totals = (
        F.sum(name).alias(name) for name in ("n_rare", "rare_log_counts", "rare_gain")
    )
    rare_scores = reduce(DataFrame.union, bucket_scores).groupBy("row").agg(*totals)
    log_total = math.log10(tree.tokens + tree.distinct + 1)
    base_score = (
        col("log_counts") + zeroifnull("rare_log_counts") - col("n_tokens") * log_total
    )
    return scored.join(rare_scores, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_frequent") + zeroifnull("n_rare")).alias("n_known"),
        base_score.alias("base_score"),
        (base_score + col("gain") + zeroifnull("rare_gain")).alias("score"),
    )


def _score_rare_ngrams(
    scored: DataFrame, rare_ngrams: DataFrame, bucket: int
) -> DataFrame:
    """Sum the score contributions of one bucket of rare n-grams for each ``row``."""
    bucket_ngrams = rare_ngrams.where(pmod("key", lit(len(_RARE_PARTS))) == bucket)
    return (
        scored.select("row", explode(_RARE_PARTS[bucket]).alias("key"))
        .join(bucket_ngrams.hint("shuffle_hash"), "key")
        .groupBy("row")
        .agg(
            count_if(col("count") > 0).alias("n_rare"),
            F.sum(log10(col("count") + 1)).alias("rare_log_counts"),
            F.sum("gain").alias("rare_gain"),
        )
    )


def _smooth_probabilities(counts: DataFrame, parent_level: DataFrame) -> DataFrame:
    """Add the context count (``seen``) and the last word's backoff (``inherited``) and ``smoothed`` probabilities."""
    suffixes = parent_level.select(
        col("key").alias("suffix"), col("probability").alias("inherited")
    )
    contexts = parent_level.select(col("key").alias("context"), col("n").alias("seen"))
    smoothed = (col("n") + PRIOR_WEIGHT * col("inherited")) / (
        col("seen") + PRIOR_WEIGHT
    )
    return (
        counts.join(suffixes, "suffix")
        .join(contexts, "context")
        .drop("suffix")
        .withColumn("smoothed", smoothed)
    )


def _prune_contexts(ngrams: DataFrame, penalty: float) -> DataFrame:
    """Keep the contexts whose divergence exceeds ``penalty`` per predicted word.

    ``escape`` is the backoff weight: the log10 ratio of an unpredicted word's probability to that under the suffix.
    """
    totals = ngrams.groupBy("context", "seen").agg(
        count("*").alias("predicted"),
        (col("seen") - F.sum("n")).alias("others"),
        greatest(1 - F.sum("inherited"), lit(1e-15)).alias("others_inherited"),
        F.sum(col("n") * log(col("smoothed") / col("inherited"))).alias("divergence"),
    )
    backoff_weight = (col("others") / col("others_inherited") + PRIOR_WEIGHT) / (
        col("seen") + PRIOR_WEIGHT
    )
    exceeds_penalty = col("divergence") + col("others") * log(
        backoff_weight
    ) > penalty * col("predicted")
    return totals.where(exceeds_penalty).select(
        "context", "seen", log10(backoff_weight).alias("escape")
    )


def _compute_gains(ngrams: DataFrame, contexts: DataFrame) -> DataFrame:
    """Compute each n-gram's ``gain`` and the ``probability`` of its last word, given the retained contexts."""
    return ngrams.join(contexts.drop("seen"), "context", "left").select(
        "key",
        "n",
        nvl2("escape", "smoothed", "inherited").alias("probability"),
        zeroifnull(log10(col("smoothed") / col("inherited")) - col("escape")).alias(
            "gain"
        ),
    )


def _build_frequent_ngrams(entries: DataFrame) -> _FrequentNgrams:
    table = entries.groupBy("key").agg(F.sum("count"), F.sum("gain")).toArrow()
    keys, counts, gains = (column.to_numpy() for column in table.columns)
    return _FrequentNgrams(pd.Index(keys), np.log10(counts + 1), gains)


def _build_bloom_filter(df: DataFrame) -> np.ndarray:
    """Build a fixed-size Bloom filter on ``key``. The false positive rate grows with the number of keys."""
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
        for shift in _BLOOM_FILTER_SHIFTS
    )
    table = (
        df.groupBy(col("key").bitwiseAND(_BLOOM_FILTER_SLOTS - 1))
        .agg(bit_or(expr(mask_expr)))
        .toArrow()
    )
    slots = np.zeros(_BLOOM_FILTER_SLOTS, np.int64)
    slots[table[0].to_numpy()] = table[1].to_numpy()
    return slots


def _might_contain(keys: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    slots = bloom_filter[keys & (len(bloom_filter) - 1)]
    return np.all(
        [(slots >> ((keys >> shift) & 63)) & 1 for shift in _BLOOM_FILTER_SHIFTS],
        axis=0,
    )


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened token keys, each token's position in its text, and each text's start offset."""
    hashes, n_words = word_hashes(texts)
    keys = np.insert(hashes.view(np.int64), np.cumsum(n_words), _END_TOKEN)
    starts = lengths_to_offsets(n_words + 1)[:-1]
    return keys, np.arange(len(keys)) - np.repeat(starts, n_words + 1), starts


def _ngram_keys(contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Hash each n-gram from the keys of its context (all but the last word) and suffix (all but the first)."""
    return extend_hashes(contexts.view(np.uint64), suffixes.view(np.uint64)).view(
        np.int64
    )


def _ngram_keys_by_length(tokens: np.ndarray, max_length: int) -> list[np.ndarray]:
    """For each length from 1, return the key of the n-gram ending at each token, even if it crosses a text boundary."""
    keys = [tokens]
    while len(keys) < max_length:
        keys.append(_ngram_keys(np.roll(keys[-1], 1), keys[-1]))
    return keys


def _with_ngram_keys(counts: DataFrame) -> DataFrame:
    def compute_keys(contexts: pa.Array, suffixes: pa.Array) -> pa.Array:
        return pa.array(_ngram_keys(contexts.to_numpy(), suffixes.to_numpy()))

    def append_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch.append_column("key", compute_keys(batch["context"], batch["suffix"]))
            for batch in batches
        )

    return counts.mapInArrow(append_keys, "context long, suffix long, n long, key long")


def _sum_by_key(counts: DataFrame, *keys: str) -> DataFrame:
    """Sum counts by key. Tasks have already pre-aggregated them, so repartition first to skip the map-side combine."""
    return counts.repartition(*keys).groupBy(*keys).agg(F.sum("n").alias("n"))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches, 32 * MEGABYTE):
        keys = np.concatenate(
            [_tokens(chunk["text"])[0] for chunk in text_batches([batch])]
        )
        yield pa.record_batch(list(np.unique(keys, return_counts=True)), ["key", "n"])


def _count_extensions(
    texts: DataFrame, parent_level: DataFrame, length: int
) -> DataFrame:
    """Count the n-grams whose ``context`` and ``suffix``, each ``length`` words long, are in ``parent_level``.

    Bloom filter false positives may add other n-grams to the result.
    """
    bloom_filter_bc = broadcast(texts.sparkSession, _build_bloom_filter(parent_level))

    def find_candidates(chunk: pa.RecordBatch) -> np.ndarray:
        tokens, positions, _ = _tokens(chunk["text"])
        keys = _ngram_keys_by_length(tokens, length)[-1]
        might_match = _might_contain(keys, bloom_filter_bc.value)
        end_indices = np.flatnonzero(
            might_match & np.roll(might_match, 1) & (positions >= length)
        )
        return np.stack([keys[end_indices - 1], keys[end_indices]])

    def count_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, 16 * MEGABYTE):
            pairs = np.hstack(
                [find_candidates(chunk) for chunk in text_batches([batch])]
            )
            codes, unique_keys = pd.factorize(_ngram_keys(*pairs))
            pair_indices = np.empty(len(unique_keys), np.int64)
            pair_indices[codes] = np.arange(len(codes))
            yield pa.record_batch(
                [*pairs.take(pair_indices, axis=1), np.bincount(codes)],
                ["context", "suffix", "n"],
            )

    return _sum_by_key(
        texts.mapInArrow(count_candidates, "context long, suffix long, n long"),
        "context",
        "suffix",
    )


def _score_frequent_ngrams(
    batch: pa.RecordBatch, depth: int, lookup: _FrequentNgrams, bloom_filter: np.ndarray
) -> pa.RecordBatch:
    """Score each text's frequent n-grams and collect its candidate rare n-gram keys for the join."""
    tokens, positions, starts = _tokens(batch["text"])
    n_tokens = np.diff(starts, append=len(tokens))
    keys_by_length = _ngram_keys_by_length(tokens, depth + 1)
    masks = [
        _might_contain(keys, bloom_filter) & (positions >= context_length)
        for context_length, keys in enumerate(keys_by_length)
    ]
    candidate_indices = np.flatnonzero(np.column_stack(masks))
    keys = np.column_stack(keys_by_length).take(candidate_indices)
    offsets = np.searchsorted(
        candidate_indices, lengths_to_offsets(n_tokens) * (depth + 1)
    )
    lookup_indices = lookup.keys.get_indexer(keys)
    frequent_indices = np.flatnonzero(lookup_indices >= 0)
    rare_indices = np.flatnonzero(lookup_indices < 0)

    def count_per_text(indices: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(indices, offsets))

    text_indices = lengths_to_parent_indices(count_per_text(frequent_indices))
    lookup_indices = lookup_indices[frequent_indices]
    buckets = keys[rare_indices] % len(_RARE_PARTS)
    indices_by_bucket = {
        name: rare_indices.compress(buckets == bucket)
        for bucket, name in enumerate(_RARE_PARTS)
    }
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_tokens": n_tokens,
            "n_frequent": count_per_text(
                frequent_indices.compress(lookup.log_counts[lookup_indices] > 0)
            ),
            "log_counts": np.bincount(
                text_indices, lookup.log_counts[lookup_indices], len(batch)
            ).astype(float),
            "gain": np.bincount(
                text_indices, lookup.gains[lookup_indices], len(batch)
            ).astype(float),
            **{
                name: to_list_array(keys[indices], count_per_text(indices))
                for name, indices in indices_by_bucket.items()
            },
        }
    )
