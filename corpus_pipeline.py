"""Five-stage pipeline that converts a raw corpus into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All but the last preserve
the input columns. The first stage drops texts that are null, empty or contain no letters, and the second drops
duplicate rows. Nulls in other columns pass through, and an empty table produces no sequences.

    spark-submit --py-files tickerloom.zip --conf spark.checkpoint.dir=... corpus_pipeline.py DATA_DIR OUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from tickerloom.llm import exact_dedup, jaccard_join, language_id, packing, pii
from tickerloom.llm.documents import read_documents
from tickerloom.llm.staging import staged
from tickerloom.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the labelled documents and drop documents that match no known language."""
    return language_id.drop_unknown_languages(
        docs, language_id.fit_language_model(docs)
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that are identical apart from whitespace, keeping the longest."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each cluster connected by Jaccard similarity >= 0.8 on 5-word shingles."""
    return jaccard_join.drop_near_duplicates(docs, shingle_words=5, percent=80)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if the column is present."""
    redacted = pii.redact_personal_data(docs)
    return (
        redacted.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token IDs and its position in a 2,048-token sequence."""
    checksum = crc32("ids").alias("ids_crc32")
    pieces = packing.pack_documents(docs)
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a corpus into packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder with documents.parquet")
    parser.add_argument("out_dir", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.out_dir)
