"""Detect license names and notices in documents using seed matching and diagonal voting.

Word bigram hashes from each document are joined to the template positions. If the next word also matches, the hit
votes for a diagonal: its document position minus its template position. An exact match puts all its votes on one
diagonal. Each inserted or deleted word shifts later votes to an adjacent one, so nearby diagonals are merged.
Candidate spans with enough votes are then verified by their word-level edit distance from the template.

Verification rereads each candidate's words from its document. Few documents have candidates, so few are shuffled.
Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Null and empty texts have
no words and no spans. Duplicate rows each get the same result as a single row would.
"""

import re
import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    get,
    greatest,
    lag,
    least,
    length,
    levenshtein,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    translate,
    try_element_at,
    xxhash64,
)

from tickerloom.llm.documents import doc_id, row_key, text
from tickerloom.llm.license_templates import TEMPLATES, Template
from tickerloom.llm.staging import staged

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SEED_WORDS = 3
# Templates with fewer words require an exact match.
MIN_FUZZY_WORDS = 10
# Limits the size of the broadcast seed table.
MAX_TEMPLATE_WORDS = 1_000_000

# Limits the broadcast filter that drops documents with no band before the shuffle. Does not affect the result.
_TEXT_BUCKETS = 1 << 22
_MAX_DRIFT = 8
_UNKNOWN_SYMBOL = "?"
_FIRST_SYMBOL = 0x10000
_CANDIDATE_KEY = ["doc_id", "row_key", "template"]
_SPANS_SCHEMA = "array<struct<start: long, end: long, template: int, label: string, similarity: double>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    max_edit_ratio: float = 0.2,
) -> DataFrame:
    """Return one row per document with ``doc_id, n_words`` and the sorted ``spans`` of its license matches.

    Each span has zero-based word offsets ``start`` and ``end`` (exclusive), a ``template`` index, a ``label`` and a
    ``similarity`` of at most 1. Up to ``max_edit_ratio`` of a notice's words may be substituted, deleted or inserted.
    If notices with different labels start at the same word, only the best match is reported.
    """
    seeds, encoded_templates = _build_template_tables(
        docs.sparkSession, templates, max_edit_ratio
    )
    tokenized = docs.select(doc_id(), row_key(), _words())
    spans = _verify_matches(
        staged(
            _filter_bands_by_votes(
                _merge_diagonals(_match_seed_diagonals(tokenized, seeds)),
                encoded_templates,
            ),
            "bands",
        ),
        encoded_templates,
        docs,
    )
    span = struct("start", "end", "template", "label", "similarity")
    doc_spans = spans.groupBy(struct("doc_id", "row_key").alias("document")).agg(
        collect_list(span).alias("spans")
    )

    n_words = regexp_count(
        text(), lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    ).cast("long")
    clipped_spans = transform(
        "spans", lambda span: span.withField("end", least(span["end"], "n_words"))
    )
    return (
        docs.select(
            struct(doc_id(), row_key()).alias("document"), n_words.alias("n_words")
        )
        .join(doc_spans, "document", "left")
        .withColumn(
            "spans", sort_array(coalesce(clipped_spans, array())).cast(_SPANS_SCHEMA)
        )
        .select("document.doc_id", "n_words", "spans")
    )


def _build_template_tables(
    spark: SparkSession, templates: Sequence[Template], max_edit_ratio: float
) -> list[DataFrame]:
    """Build two broadcast tables: seeds by template position, and templates encoded as one character per word."""
    seeds, encodings = [], []
    for template_id, template in enumerate(templates):
        words = re.findall(WORD_PATTERN, template.wording.encode().lower().decode())
        if len(words) < 2 or len(seeds) + len(words) > MAX_TEMPLATE_WORDS:
            raise ValueError(
                f"Templates need two words each, and at most {MAX_TEMPLATE_WORDS} in all: {template}"
            )
        max_edits = (
            int(max_edit_ratio * len(words)) if len(words) >= MIN_FUZZY_WORDS else 0
        )
        positions = range(max(1, len(words) - SEED_WORDS + 1))
        seeds += [
            (
                template_id,
                pos,
                words[pos : pos + SEED_WORDS],
                min(max_edits, _MAX_DRIFT),
            )
            for pos in positions
        ]
        symbols = {
            word: chr(_FIRST_SYMBOL + i) for i, word in enumerate(dict.fromkeys(words))
        }
        min_votes = len(positions) - SEED_WORDS * max_edits
        encodings.append(
            (
                template_id,
                template.label,
                symbols,
                "".join(map(symbols.get, words)),
                max_edits,
                min_votes,
            )
        )
    encoding_schema = "template int, label string, symbols map<string, string>, spelling string, edits int, least_votes int"
    seed_schema = "template int, position int, seed array<string>, drift int"
    return [
        broadcast(spark.createDataFrame(*table))
        for table in ((seeds, seed_schema), (encodings, encoding_schema))
    ]


def _words() -> Column:
    lowercased = translate(text(), string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowercased, lit(WORD_PATTERN), 0).alias("words")


def _pair_hash(words: str, start: Column | int) -> Column:
    return xxhash64(get(words, start), get(words, start + 1))


def _match_seed_diagonals(tokenized: DataFrame, seeds: DataFrame) -> DataFrame:
    """Collect the seed match positions (``starts``) for each document, template and diagonal."""
    start = col("start")
    return (
        tokenized.withColumn("start", explode(sequence(lit(0), size("words"))))
        .join(seeds, _pair_hash("words", start) == _pair_hash("seed", 0))
        .filter(F.slice("words", start + 1, size("seed")) == col("seed"))
        .select(
            *_CANDIDATE_KEY,
            "drift",
            "start",
            (start - col("position")).alias("diagonal"),
        )
        .groupBy(*_CANDIDATE_KEY, "drift", "diagonal")
        .agg(collect_set("start").alias("starts"))
    )


def _merge_diagonals(diagonals: DataFrame) -> DataFrame:
    """Merge diagonals at most ``drift`` apart into bands, recording the diagonals of the first and last votes."""
    diagonal_window = Window.partitionBy(*_CANDIDATE_KEY).orderBy("diagonal")
    is_band_start = col("diagonal") - lag("diagonal").over(diagonal_window) > col(
        "drift"
    )
    return (
        diagonals.withColumn("opens_band", is_band_start)
        .withColumn("band", count_if("opens_band").over(diagonal_window))
        .groupBy(*_CANDIDATE_KEY, "band")
        .agg(
            F.sum(size("starts")).alias("votes"),
            F.min(struct(array_min("starts"), -col("diagonal"), "diagonal"))[
                "diagonal"
            ].alias("first_diagonal"),
            F.max(struct(array_max("starts"), -col("diagonal"), "diagonal"))[
                "diagonal"
            ].alias("last_diagonal"),
        )
    )


def _filter_bands_by_votes(bands: DataFrame, encoded_templates: DataFrame) -> DataFrame:
    """Keep bands that meet the vote threshold and estimate their bounds from the first and last votes."""
    start = greatest("first_diagonal", lit(0))
    end = col("last_diagonal") + length("spelling")
    return (
        bands.join(encoded_templates, "template")
        .filter(col("votes") >= col("least_votes"))
        .select(
            *_CANDIDATE_KEY, "label", "edits", start.alias("start"), end.alias("end")
        )
    )


def _with_words(bands: DataFrame, docs: DataFrame) -> DataFrame:
    """Join each band to the ``words`` of its document."""
    bucket = pmod("row_key", lit(_TEXT_BUCKETS))
    candidate_buckets = broadcast(bands.select(bucket.alias("bucket")).distinct())
    texts = docs.select(doc_id(), row_key(), text()).join(
        candidate_buckets, bucket == col("bucket"), "left_semi"
    )
    join_key = struct("doc_id", "row_key").alias("document")
    tokenized = texts.select(join_key, "text").distinct().select("document", _words())
    return bands.select("*", join_key).join(tokenized, "document")


def _align_bands(bands: DataFrame) -> DataFrame:
    """Refine each band's bounds to minimize the edit distance to its template, and add that ``distance``.

    Insertions or deletions before the first vote or after the last shift a bound by at most ``edits`` words.
    """
    start, end, max_edits, origin = map(col, ("start", "end", "edits", "origin"))

    def encode_word(word: Column) -> Column:
        return coalesce(try_element_at("symbols", word), lit(_UNKNOWN_SYMBOL))

    def edit_distance(span_start: Column, span_end: Column) -> Column:
        return levenshtein(
            substring("spelled", span_start - origin + 1, span_end - span_start),
            "spelling",
        )

    def refine_bound(bound: Column, distance_at: Callable[[Column], Column]) -> Column:
        positions = sequence(
            greatest(bound - max_edits, origin), greatest(bound + max_edits, origin)
        )
        scored = transform(
            positions,
            lambda pos: struct(distance_at(pos), F.abs(pos - bound), pos.alias("at")),
        )
        return array_min(scored)["at"]

    context_words = F.slice(
        "words", origin + 1, greatest(end + max_edits - origin, lit(0))
    )
    return (
        bands.withColumns(
            {"origin": greatest(start - max_edits, lit(0)), "voted_start": start}
        )
        .withColumn("spelled", array_join(transform(context_words, encode_word), ""))
        .withColumn("start", refine_bound(start, lambda pos: edit_distance(pos, end)))
        .withColumn("end", refine_bound(end, lambda pos: edit_distance(start, pos)))
        .withColumn("distance", edit_distance(start, end))
        .select(
            *_CANDIDATE_KEY,
            "label",
            "edits",
            "voted_start",
            "start",
            "end",
            "distance",
            "length",
        )
    )


def _verify_matches(
    bands: DataFrame, encoded_templates: DataFrame, docs: DataFrame
) -> DataFrame:
    """Return spans within their template's edit limit. With a limit of 0, the votes already cover every word."""
    exact_matches = bands.filter(col("edits") == 0).withColumn("similarity", lit(1.0))
    templates = encoded_templates.select(
        "template", "symbols", "spelling", length("spelling").alias("length")
    )
    # Stage the result so that Spark does not inline the whole bounds search into the distance filter.
    aligned = staged(
        _align_bands(
            _with_words(bands.filter(col("edits") > 0), docs).join(
                templates, "template"
            )
        ),
        "aligned",
    )
    fuzzy_matches = aligned.filter(col("distance") <= col("edits"))
    fuzzy_matches = fuzzy_matches.withColumn(
        "similarity", 1 - col("distance") / col("length")
    )
    for start_col in ("voted_start", "start"):
        max_similarity = F.max("similarity").over(
            Window.partitionBy("doc_id", "row_key", start_col)
        )
        fuzzy_matches = fuzzy_matches.withColumn("best", max_similarity).filter(
            col("similarity") == col("best")
        )
    return exact_matches.union(fuzzy_matches.select(exact_matches.columns))
