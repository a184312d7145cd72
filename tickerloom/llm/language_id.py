"""Language identification with a nearest-centroid classifier.

Each text is encoded as a unit vector of TF-IDF weights over its hashed letter 2-grams and 3-grams. Each language has
a few centroids, clustered from a bounded sample of its texts, and the highest cosine similarity gives the prediction.
A text is rejected if it scores far below labelled texts of the same language and size.

Texts without letters, including null and empty ones, are ``und`` and rejected. Such texts and null labels are excluded
from training. Without training data, every text is ``und``, and those with letters are not rejected.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, floor, row_number

from tickerloom.llm.broadcasting import broadcast
from tickerloom.llm.documents import doc_id, row_key, text, row_struct
from tickerloom.llm.text_arrays import to_list_array, lengths_to_offsets, runs

UNDETERMINED = "und"
FEATURE_BITS = 16
FEATURES = 1 << FEATURE_BITS
# With four centroids each, this bounds the broadcast model at 512 MB.
MAX_LANGUAGES = 512

# Small enough to fit in the CPU cache, and to pack a row index and a feature index into 32 bits.
_BATCH_BYTES = 1 << 17
_ROW_OVERHEAD_BYTES = 8
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# IDF smoothing: n-grams below this document frequency get similar weights. Otherwise one typo would dominate a short
# text, increasingly so as the corpus grows.
_RARE_SHARE = 0.02
_TEXTS_PER_CENTROID = 20
_KMEANS_ITERATIONS = 15


class Vectors(NamedTuple):
    """Sparse row vectors. ``sizes`` holds the number of feature/value entries in each row."""

    sizes: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms`` per row. They must be aligned with ``values``."""
        sums = np.zeros(len(self.sizes), terms.dtype)
        non_empty = self.sizes > 0
        sums[non_empty] = np.add.reduceat(
            terms, lengths_to_offsets(self.sizes)[:-1][non_empty]
        )
        return sums

    def weighted(self, idf: np.ndarray) -> "Vectors":
        """Convert counts to L2-normalised TF-IDF weights, using the square root of the term frequency."""
        weights = np.sqrt(self.values.astype(np.float32)) * idf[self.features]
        return self._replace(
            values=weights
            / np.repeat(np.sqrt(self.sums(weights * weights)), self.sizes)
        )

    def cosines(self, centroids: np.ndarray) -> np.ndarray:
        """Return the cosine similarity matrix of shape (rows, centroids)."""
        return np.column_stack(
            [
                self.sums(centroid.take(self.features) * self.values)
                for centroid in centroids
            ]
        )


@dataclass(frozen=True)
class LanguageModel:
    """Nearest-centroid model in which ``centroids[i]`` belongs to ``languages[i]``.

    ``usual[language]`` is the baseline curve: text sizes (log2 of distinct n-grams) and the mean cosine at each.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: np.ndarray
    usual: dict[str, np.ndarray]

    def classify(self, texts: pa.Array, tolerance: float) -> pa.StructArray:
        """Classify each text, returning ``lang_pred, score, size, rejected``."""
        vectors = ngram_counts(texts).weighted(self.idf)
        has_letter = vectors.sizes > 0
        predictions = np.full(len(texts), UNDETERMINED, object)
        score = np.zeros(len(texts))
        if len(self.languages):
            cosines = vectors.cosines(self.centroids)
            predictions[has_letter] = self.languages[cosines.argmax(axis=1)[has_letter]]
            score = cosines.max(axis=1).clip(0, 1).astype(np.float64)
        size = np.log2(np.maximum(vectors.sizes, 1))
        rejected = ~has_letter
        for language in set(predictions) & self.usual.keys():
            mask = predictions == language
            rejected[mask] |= score[mask] < (1 - tolerance) * np.interp(
                size[mask], *self.usual[language]
            )
        columns = [pa.array(predictions, pa.string()), score, size, rejected]
        return pa.StructArray.from_arrays(
            columns, ["lang_pred", "score", "size", "rejected"]
        )


def fit_language_model(
    docs: DataFrame, centroids: int = 4, sample_per_language: int = 1000
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns.

    The centroids are clustered from at most ``sample_per_language`` whole texts, sampled by hash. Document
    frequencies and baseline scores are computed from all labelled texts.
    """
    labelled = docs.filter(col("lang").isNotNull() & text().rlike(r"\p{L}")).select(
        col("lang").cast("string"), text(), row_key()
    )
    lang_counts = dict(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has more than {MAX_LANGUAGES} distinct values."
        )
    doc_fractions = _document_frequencies(labelled) / max(sum(lang_counts.values()), 1)
    idf = (
        np.log((1 + _RARE_SHARE) / (doc_fractions + _RARE_SHARE), dtype=np.float32) + 1
    )

    def fit_centroids(sample: pa.Table) -> pa.Table:
        texts = sample["text"].take(pc.sort_indices(sample["row_key"]))
        batch_vectors = [
            ngram_counts(batch)
            for chunk in texts.chunks
            for batch in _split_by_bytes(chunk)
        ]
        lang_centroids = _spherical_k_means(
            Vectors(*map(np.concatenate, zip(*batch_vectors))).weighted(idf), centroids
        )
        weights = to_list_array(
            lang_centroids.ravel(), np.full(len(lang_centroids), FEATURES)
        )
        return pa.table(
            {"lang": sample["lang"][: len(lang_centroids)], "weights": weights}
        )

    sample = _stratified_sample(labelled, lang_counts, sample_per_language)
    fitted = (
        sample.groupBy("lang")
        .applyInArrow(fit_centroids, "lang string, weights array<float>")
        .toArrow()
        .sort_by("lang")
    )
    weights = (
        fitted["weights"].combine_chunks().flatten().to_numpy().reshape(-1, FEATURES)
    )
    model = LanguageModel(
        idf, weights, np.array(fitted["lang"].to_pylist(), object), {}
    )
    return replace(model, usual=_baseline_cosines(labelled, model))


def identify_languages(
    docs: DataFrame, model: LanguageModel, tolerance: float = 0.6
) -> DataFrame:
    """Return each document's ``doc_id, lang_pred``, cosine similarity ``score`` and ``rejected`` flag.

    A text is rejected if its score is below the baseline by more than the fraction ``tolerance``.
    """
    predictions = docs.select(
        doc_id(), _prediction_column(docs.sparkSession, model, tolerance)
    )
    return predictions.select(
        "doc_id", "verdict.lang_pred", "verdict.score", "verdict.rejected"
    )


def drop_unknown_languages(
    docs: DataFrame, model: LanguageModel, tolerance: float = 0.6
) -> DataFrame:
    """Drop the rows that ``identify_languages`` rejects, keeping all columns."""
    predictions = docs.select(
        row_struct(), _prediction_column(docs.sparkSession, model, tolerance)
    )
    return predictions.filter(~col("verdict.rejected")).select("row.*")


def ngram_counts(texts: pa.Array) -> Vectors:
    """Count the hashed n-grams in each text. Case is folded, and consecutive non-letters count as one space."""
    padded = [f" {value} " for value in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    folded, is_letter = _build_code_point_tables(code_points)
    lengths = np.fromiter(map(len, padded), np.int64, len(padded))
    has_letter = np.logical_or.reduceat(
        is_letter.take(code_points), lengths_to_offsets(lengths)[:-1]
    )

    symbols = folded.take(code_points)
    row_bits = np.repeat(
        np.arange(len(padded), dtype=np.uint32) << FEATURE_BITS, lengths
    )
    bigrams = (symbols[:-1] * _HASH_MULTIPLIER + symbols[1:]) * _HASH_MULTIPLIER
    trigrams = (
        (bigrams[:-1] ^ _HASH_MULTIPLIER) * _HASH_MULTIPLIER + symbols[2:]
    ) * _HASH_MULTIPLIER
    in_word = symbols > 0
    unused_bits = 32 - FEATURE_BITS
    bigram_keys = (row_bits[:-1] | bigrams >> unused_bits)[in_word[:-1] | in_word[1:]]
    trigram_keys = (row_bits[:-2] | trigrams >> unused_bits)[in_word[1:-1]]
    keys, counts = np.unique(
        np.concatenate([bigram_keys, trigram_keys]), return_counts=True
    )
    mask = has_letter[keys >> FEATURE_BITS]
    sizes = np.bincount(keys[mask] >> FEATURE_BITS, minlength=len(padded))
    return Vectors(sizes, (keys[mask] % FEATURES).astype(np.intp), counts[mask])


def _build_code_point_tables(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build two code point lookup tables: lowercased letters and marks (0 otherwise), and an is-letter flag."""
    counts = np.bincount(code_points)
    folded = np.zeros(len(counts), np.uint32)
    is_letter = np.zeros(len(counts), bool)
    for code_point in np.flatnonzero(counts).tolist():
        if (category := unicodedata.category(chr(code_point))[0]) in "LM":
            folded[code_point], is_letter[code_point] = (
                ord(chr(code_point).lower()[0]),
                category == "L",
            )
    return folded, is_letter


def _split_by_bytes(texts: pa.Array) -> Iterator[pa.Array]:
    return (
        texts[span]
        for span in runs(
            pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES, _BATCH_BYTES
        )
    )


def _prediction_column(
    spark: SparkSession, model: LanguageModel, tolerance: float
) -> Column:
    broadcast_model = broadcast(spark, model)

    @arrow_udf("lang_pred string, score double, size double, rejected boolean")
    def classify(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                broadcast_model.value.classify(chunk, tolerance)
                for chunk in _split_by_bytes(texts)
            ]
        )

    # Mark the UDF nondeterministic, or Spark would run it once for a filter on its result and again for the projection.
    return classify.asNondeterministic()(text()).alias("verdict")


def _document_frequencies(labelled: DataFrame) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(FEATURES, np.int64)
        for batch in batches:
            for chunk in _split_by_bytes(batch["text"]):
                doc_counts += np.bincount(
                    ngram_counts(chunk).features, minlength=FEATURES
                )
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_counts), "n": doc_counts[doc_counts > 0]}
        )

    partial_counts = labelled.select("text").mapInArrow(
        count_partition, "feature long, n long"
    )
    totals = partial_counts.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(totals["feature"].to_numpy(), totals["n"].to_numpy(), FEATURES)


def _stratified_sample(
    labelled: DataFrame, lang_counts: dict[str, int], sample_size: int
) -> DataFrame:
    """Sample the texts with the lowest row keys per language. Most surplus rows are dropped before the shuffle."""
    fractions = [
        (language, (2 * sample_size + 50) / count)
        for language, count in lang_counts.items()
    ]
    uniform_hash = col("row_key") / 2.0**64 + 0.5
    return (
        labelled.join(
            F.broadcast(
                labelled.sparkSession.createDataFrame(
                    fractions, "lang string, share double"
                )
            ),
            "lang",
        )
        .filter(uniform_hash <= col("share"))
        .withColumn(
            "place", row_number().over(Window.partitionBy("lang").orderBy("row_key"))
        )
        .filter(col("place") <= sample_size)
    )


def _spherical_k_means(vectors: Vectors, max_clusters: int) -> np.ndarray:
    """Fit unit centroids to unit vectors. Initialisation is round-robin, as a one-text seed would attract few others."""
    n_rows = len(vectors.sizes)
    assignments = np.arange(n_rows) % max(
        1, min(max_clusters, n_rows // _TEXTS_PER_CENTROID)
    )
    for _ in range(_KMEANS_ITERATIONS):
        cluster_ids, assignments = np.unique(assignments, return_inverse=True)
        flat_indices = (
            np.repeat(assignments, vectors.sizes) * FEATURES + vectors.features
        )
        sums = np.bincount(
            flat_indices, vectors.values, len(cluster_ids) * FEATURES
        ).reshape(-1, FEATURES)
        centroids = (
            sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-30)
        ).astype(np.float32)
        assignments = vectors.cosines(centroids).argmax(axis=1)
    return centroids


def _baseline_cosines(
    labelled: DataFrame, model: LanguageModel
) -> dict[str, np.ndarray]:
    """Compute the mean cosine similarity of correctly classified texts per language and log2 size bucket."""
    predictions = labelled.select(
        "lang", _prediction_column(labelled.sparkSession, model, 1.0)
    ).select("lang", "verdict.*")
    means = (
        predictions.filter(col("lang") == col("lang_pred"))
        .groupBy("lang", floor("size"))
        .agg(avg("size").alias("size"), avg("score").alias("score"))
    )
    curves: dict[str, list[tuple[float, float]]] = {}
    for row in means.collect():
        curves.setdefault(row["lang"], [(0.0, 0.0)]).append((row["size"], row["score"]))
    return {language: np.array(sorted(points)).T for language, points in curves.items()}
