"""Build fixed-length training sequences with shortest-pack-first histogram packing (Krell et al., 2021).

Documents are split into pieces that fit in a sequence. The packing plan uses only the histogram of piece lengths,
so its cost is independent of corpus size. The n-th piece of each length is then assigned to the plan's n-th slot
for that length.

A null or empty text yields one piece containing only the end token. Duplicate rows are packed once per occurrence,
and an empty table yields no sequences.
"""

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    rpad,
    struct,
    when,
    xxhash64,
)

from tickerloom.llm.documents import doc_id, text, row_struct
from tickerloom.llm.numbering import with_rank
from tickerloom.llm.staging import staged
from tickerloom.llm.text_arrays import (
    MEGABYTE,
    lengths_to_offsets,
    lengths_to_parent_indices,
    text_batches,
)
from tickerloom.llm.tokenizer import broadcast_tokenizer

SEQUENCE_LENGTH = 2048
END_ID = 1
ID_BYTES = 4

# The layout of a sequence, run-length encoded as (piece length, piece count), longest first.
PackingPattern = tuple[tuple[int, int], ...]


def pack_documents(
    docs: DataFrame,
    sequence_length: int = SEQUENCE_LENGTH,
    tokenizer_path: str | None = None,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize and pack documents, returning ``doc_id, start, length, doc_tokens, ids, sequence_id, offset`` per piece."""
    return pack_pieces(
        split_into_pieces(docs, sequence_length, tokenizer_path, end_id),
        sequence_length,
    )


def split_into_pieces(
    docs: DataFrame,
    sequence_length: int = SEQUENCE_LENGTH,
    tokenizer_path: str | None = None,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the result only if it exceeds ``sequence_length``.

    Returns ``doc_id, start, length, doc_tokens, ids``. Token ids are little-endian unsigned 32-bit integers.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, 8 * MEGABYTE):
            encoded = tokenizer.value.encode(batch["text"])
            ids = np.insert(
                encoded.flatten().to_numpy(), encoded.offsets.to_numpy()[1:], end_id
            ).astype("<u4")
            doc_tokens = encoded.value_lengths().to_numpy().astype(np.int64) + 1
            n_pieces = -(-doc_tokens // sequence_length)
            doc_idx = lengths_to_parent_indices(n_pieces)
            start = (
                np.arange(len(doc_idx)) - lengths_to_offsets(n_pieces)[doc_idx]
            ) * sequence_length
            length = np.minimum(doc_tokens[doc_idx] - start, sequence_length)
            offsets = lengths_to_offsets(length * ID_BYTES).astype(np.int32)
            piece_ids = pa.Array.from_buffers(
                pa.binary(),
                len(doc_idx),
                [None, pa.py_buffer(offsets), pa.py_buffer(ids)],
            )
            columns = [
                batch["doc_id"].take(doc_idx),
                start,
                length,
                doc_tokens[doc_idx],
                piece_ids,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "start", "length", "doc_tokens", "ids"]
            )

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return docs.select(doc_id(), text()).mapInArrow(tokenize_and_split, schema)


def pack_pieces(pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, both zero-based with no gaps.

    Requires ``doc_id, start, length`` and sorts only those columns. All others, such as the token ids, are
    shuffled once, in the join with the assignments.
    """
    indexed = pieces.select(
        row_struct(),
        "doc_id",
        "start",
        "length",
        monotonically_increasing_id().alias("piece"),
    )
    pieces = staged(indexed, "pieces")
    valid_length = when(col("length").between(1, sequence_length), col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {sequence_length}."
        )
    placements = pieces.sparkSession.createDataFrame(
        _build_placement_table(shortest_pack_first(histogram, sequence_length))
    )

    ranked = with_rank(
        pieces.drop("row"),
        "rank",
        col("length"),
        [xxhash64("doc_id", "start"), "doc_id", "start"],
    )
    assignments = (
        ranked.join(broadcast(placements), "length")
        .withColumn("nth", col("rank") - col("first_rank"))
        .filter((col("nth") >= 0) & (col("nth") < col("n_places")))
    )
    sequence_id = col("first_sequence") + expr("nth div per_sequence")
    offset = col("first_offset") + col("nth") % col("per_sequence") * col("length")
    assignments = assignments.select(
        "piece", sequence_id.alias("sequence_id"), offset.alias("offset")
    )
    output_row = (
        col("row")
        .withField("sequence_id", col("sequence_id"))
        .withField("offset", col("offset"))
    )
    return (
        pieces.join(assignments, "piece")
        .select(output_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(
    packed: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with ``sequence_id``, padded ``ids`` and the piece ``lengths`` for masking."""
    pieces = array_sort(collect_list(struct("offset", "length", "ids")))
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded = rpad(
        concatenated,
        sequence_length * ID_BYTES,
        lit(pad_id.to_bytes(ID_BYTES, "little")),
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id", padded.alias("ids"), col("pieces.length").alias("lengths")
        )
    )


def shortest_pack_first(
    histogram: Mapping[int, int], sequence_length: int
) -> dict[PackingPattern, int]:
    """Return the number of sequences per packing pattern, given a histogram of piece lengths.

    Pieces are packed longest first into the least-filled sequences that have room. Remaining pieces go into new
    sequences, as many per sequence as fit, so that a single dominant length also packs tightly.
    Each length adds at most three patterns.
    """
    heap: list[tuple[int, PackingPattern, int]] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and heap and heap[0][0] + length <= sequence_length:
            used_length, pattern, count = heapq.heappop(heap)
            n_assigned = min(count, remaining)
            remaining -= n_assigned
            heapq.heappush(
                heap,
                (used_length + length, _extend_pattern(pattern, length), n_assigned),
            )
            if count > n_assigned:
                heapq.heappush(heap, (used_length, pattern, count - n_assigned))
        pieces_per_sequence = sequence_length // length
        n_full, remainder = divmod(remaining, pieces_per_sequence)
        for n_pieces, count in ((pieces_per_sequence, n_full), (remainder, 1)):
            if n_pieces and count:
                heapq.heappush(heap, (n_pieces * length, ((length, n_pieces),), count))
    pattern_counts: Counter[PackingPattern] = Counter()
    for _, pattern, count in sorted(heap, reverse=True):
        pattern_counts[pattern] += count
    return pattern_counts


def _extend_pattern(pattern: PackingPattern, length: int) -> PackingPattern:
    last_length, n_pieces = pattern[-1]
    return (
        (*pattern[:-1], (length, n_pieces + 1))
        if last_length == length
        else (*pattern, (length, 1))
    )


def _build_placement_table(pattern_counts: Mapping[PackingPattern, int]) -> pa.Table:
    """Build one row per run of each pattern: at most 3 * L patterns of sqrt(2 * L) runs for sequence length L."""
    column_names = [
        "length",
        "first_rank",
        "n_places",
        "per_sequence",
        "first_sequence",
        "first_offset",
    ]
    rows, next_rank, sequence_id = [], Counter(), 0
    for pattern, count in pattern_counts.items():
        offset = 0
        for length, n_pieces in pattern:
            rows.append(
                (
                    length,
                    next_rank[length],
                    count * n_pieces,
                    n_pieces,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += count * n_pieces
            offset += length * n_pieces
        sequence_id += count
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(column_names)).T), column_names
    )
