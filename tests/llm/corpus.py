"""Small test corpora and related helpers. All texts are synthetic."""

import random
import re
import string
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Document = tuple[int | None, str | None]

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = [
    "row",
    "row_key",
    "digest",
    "claim",
    "size",
    "place",
    "start",
    "length",
    "key",
    "group",
    "words",
    "spans",
    "score",
    "verdict",
    "ids",
    "rank",
    "first",
    "identity",
    "winner",
    "with.dot",
]

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_words(seed: int, count: int, vocabulary: int = 5000) -> list[str]:
    """Generate synthetic words deterministically from a seed."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aeioutnrsl")
    return [
        str(rng.randrange(vocabulary)).translate(digits_to_letters)
        for _ in range(count)
    ]


def edge_case_documents() -> list[Document]:
    """Return documents covering nulls, empty and very long texts, ties, duplicate rows and duplicate IDs."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (None, "a text without an id"),
        (None, "another text without an id"),
        (None, None),
        (4, "The same row twice."),
        (4, "The same row twice."),
        (5, "one id"),
        (5, "two texts"),
        (-6, "The  same row twice."),
        (2**62, "İstanbul ǅ ΟΔΟΣ e\u0301 😀\u00a0\u2003\x85\x00\x1c 日本語"),
        (7, " ".join(random_words(7, 30_000))),
        (8, "x" * 20_000),
    ]


def make_documents_df(
    spark: SparkSession, rows: Sequence[Document], clashing: bool = False
) -> DataFrame:
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    docs = spark.createDataFrame(
        pa.table(
            {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
        )
    )
    return (
        docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))
        if clashing
        else docs
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_TO_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
