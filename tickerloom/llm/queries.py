"""Queries that run each corpus operator on a data directory's full documents table and return audit rows.

Token ids, texts and spans are reported as checksums so that results can be compared across runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from tickerloom.llm import (
    bpe,
    exact_dedup,
    jaccard_join,
    language_id,
    licenses,
    packing,
    pii,
    sharding,
    suffix_tree,
)
from tickerloom.llm.documents import doc_id, in_fold, read_documents, text
from tickerloom.llm.license_templates import CORE_NAMES, TEMPLATES

SHARDS = 16


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the 2,048-token sequences and the CRC-32 of its token ids."""
    pieces = packing.split_into_pieces(read_documents(spark, data_dir))
    checksum = crc32("ids").alias("ids_crc32")
    return packing.pack_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates, linking documents whose 3-word shingles have a Jaccard similarity of at least 0.9."""
    return jaccard_join.near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words=3, percent=90
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document's log10 probability. One of seven folds is ``held_out`` from model training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(2, 7)
    tree = suffix_tree.fit_suffix_tree(docs.filter(~held_out))
    train_tokens = lit(tree.tokens).cast("long").alias("train_tokens")
    return suffix_tree.score_documents(docs, tree).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with 16 shards, and its shard with 17. Sizes include one separator byte."""
    entries = read_documents(spark, data_dir).select(
        doc_id(),
        (octet_length(text()).cast("long") + 1).alias("size"),
        crc32(text()).alias("text_crc32"),
        lit("key").alias("law"),
    )
    return sharding.assign_shards(entries, SHARDS).withColumn(
        "grown_shard", sharding.shard_for_key("doc_id", SHARDS + 1)
    )


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's mentions of the four core licenses, all matched labels and the best match score."""

    def format_labels(spans: Column) -> Column:
        return array_join(sort_array(array_distinct(spans["label"])), ",")

    core_spans = F.filter(
        "spans",
        lambda span: span["template"].isin(
            [TEMPLATES.index(name) for name in CORE_NAMES]
        ),
    )
    return licenses.scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(core_spans).cast("long").alias("n_base"),
        array_min(core_spans["start"]).alias("first_word"),
        array_max(core_spans["start"]).alias("last_word"),
        format_labels(core_spans).alias("base_labels"),
        format_labels(col("spans")).alias("labels"),
        coalesce(array_max("spans.similarity"), lit(0.0)).alias("score"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 hashes of its token ids and decoded text."""
    return bpe.encode_documents(read_documents(spark, data_dir), decode=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "shared_bytes",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace."""
    return exact_dedup.label_exact_duplicates(read_documents(spark, data_dir))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, plus per-type counts and a checksum of the unobfuscated spans."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_spans(spans: Column, kind: str) -> Column:
        return (
            size(F.filter(spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    plain_spans = F.filter("spans", lambda span: ~span["disguised"])
    return pii.find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_spans(plain_spans, kind) for kind in pii.PII_TYPES),
        sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language. One of three folds is ``held_out`` from model training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(1, 3)
    predictions = language_id.identify_languages(
        docs, language_id.fit_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )
