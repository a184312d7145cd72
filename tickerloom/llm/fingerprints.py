"""Document fingerprints as threshold-scaled sketches (FracMinHash), using only Spark built-in functions.

A sketch keeps every shingle hash in the lowest 1 / ``scale`` of the hash range. Sketches therefore grow with text
length and all sample the same shingles, which allows containment estimates between texts of very different sizes.
The sketch of several texts is the union of their sketches.

If no hash is below the threshold, the minimum hash is kept, so a sketch is never empty. A text with fewer words
than a shingle forms one shingle; null, empty and blank texts all have the same sketch. No shuffle is needed.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_min,
    array_union,
    coalesce,
    col,
    concat,
    get,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    try_divide,
    xxhash64,
)

from tickerloom.llm.documents import WHITE_SPACE, doc_id

SHINGLE_WORDS = 5
SCALE = 8


def fingerprint_documents(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, scale: int = SCALE
) -> DataFrame:
    """Return the ``doc_id`` and ``sketch`` of each document."""
    return docs.select(
        doc_id(), sketch(col("text"), shingle_words, scale).alias("sketch")
    )


def sketch(
    text: Column, shingle_words: int = SHINGLE_WORDS, scale: int = SCALE
) -> Column:
    """Return a text's sampled word-shingle hashes, sorted and deduplicated. Case and spacing are ignored."""

    def hash_shingles(word_hashes: Column) -> Column:
        def hash_at(start: Column) -> Column:
            return shiftrightunsigned(
                xxhash64(*(get(word_hashes, start + n) for n in range(shingle_words))),
                1,
            )

        return transform(
            sequence(lit(0), greatest(size(word_hashes) - shingle_words, lit(0))),
            hash_at,
        )

    words = regexp_extract_all(
        lower(coalesce(text, lit(""))), lit(f"[^{WHITE_SPACE}]+"), 0
    )
    return _select_sketch_hashes(
        _bind_once(transform(words, lambda word: xxhash64(word)), hash_shingles), scale
    )


def merge(*sketches: Column, scale: int = SCALE) -> Column:
    """Merge sketches into the sketch of their union. A larger ``scale`` than the inputs used downsamples it."""
    return _select_sketch_hashes(concat(*sketches), scale)


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts from their sketches. Equal sketches give 1."""
    intersection_size = size(array_intersect(left, right))
    return intersection_size / (size(left) + size(right) - intersection_size)


def estimate_containment(
    query: Column, reference: Column, scale: int = SCALE
) -> Column:
    """Estimate the fraction of the query's shingles that occur in the reference, however much longer it is.

    The result is null if the query text is too short to have a hash in the retained range.
    """
    sampled = _below_threshold(query, scale)
    return try_divide(size(array_intersect(sampled, reference)), size(sampled))


def sketch_to_hex(hashes: Column) -> Column:
    """Format a sketch as comma-separated hexadecimal values."""
    return lower(array_join(transform(hashes, lambda value: F.hex(value)), ","))


def _below_threshold(hashes: Column, scale: int) -> Column:
    return F.filter(hashes, lambda value: value <= (2**63 - 1) // scale)


def _select_sketch_hashes(hashes: Column, scale: int) -> Column:
    def select(values: Column) -> Column:
        return array_union(_below_threshold(values, scale), array(array_min(values)))

    return sort_array(_bind_once(hashes, select))


def _bind_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``expr`` once and pass it to ``func``. Inside a lambda, Spark would recompute it for every element."""
    return transform(array(expr), func)[0]
