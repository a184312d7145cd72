import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    to_multiset,
    make_documents_df,
    edge_case_documents,
    random_words,
)
from tickerloom.llm import packing, queries


def expected_pieces(rows, tokenizer, max_length: int):
    for doc_id, text in rows:
        ids = np.array(
            [
                *tokenizer.encode(text or "", add_special_tokens=False).ids,
                packing.END_ID,
            ],
            "<u4",
        )
        for start in range(0, len(ids), max_length):
            yield doc_id, start, len(ids[start : start + max_length]), len(ids), ids[
                start : start + max_length
            ].tobytes()


def validated_sequence_lengths(pieces, max_length: int) -> list[int]:
    """Return each sequence's token count, asserting contiguous sequence IDs and offsets and no overflow."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert (
        sorted(lengths) == list(range(len(lengths)))
        and max(lengths.values()) <= max_length
    )
    return list(lengths.values())


@settings(deadline=None, database=None, max_examples=300)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 12)))
def test_packing_plan_matches_naive_worst_fit_decreasing(histogram):
    sequence_lengths = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        if not sequence_lengths or min(sequence_lengths) + length > 24:
            sequence_lengths.append(0)
        sequence_lengths[sequence_lengths.index(min(sequence_lengths))] += length

    patterns = list(Counter(packing.shortest_pack_first(histogram, 24)).elements())

    assert sorted(
        sum(length * n for length, n in pattern) for pattern in patterns
    ) == sorted(sequence_lengths)
    assert (
        Counter(
            length for pattern in patterns for length, n in pattern for _ in range(n)
        )
        == histogram
    )


def test_packing_plan_stays_small_for_billions_of_pieces():
    patterns = packing.shortest_pack_first(
        {length: 10**10 // length for length in range(1, 513)}, 512
    )

    assert len(patterns) <= 3 * 512
    assert packing.shortest_pack_first({100: 10**12}, 512) == {((100, 5),): 2 * 10**11}


def test_assembled_sequences_contain_every_token_exactly_once(spark, tokenizer):
    rows = (
        edge_case_documents()
        + [(100 + n, " ".join(random_words(n, n))) for n in range(60)]
        + [(9, "one hot length")] * 50
    )

    packed = packing.pack_documents(
        make_documents_df(spark, rows, clashing=True), sequence_length=64
    )
    pieces = packed.collect()
    sequences = (
        packing.assemble_sequences(packed, 64, pad_id=7).sort("sequence_id").collect()
    )

    assert to_multiset(piece[:5] for piece in pieces) == to_multiset(
        expected_pieces(rows, tokenizer, 64)
    )
    assert sorted(validated_sequence_lengths(pieces, 64)) == sorted(
        sum(sequence.lengths) for sequence in sequences
    )
    for piece in pieces:
        assert (
            sequences[piece.sequence_id].ids[4 * piece.offset :].startswith(piece.ids)
        )
    for sequence in sequences:
        n_tokens = sum(sequence.lengths)
        assert np.frombuffer(sequence.ids, "<u4")[n_tokens:].tolist() == [7] * (
            64 - n_tokens
        )


def test_packs_full_corpus_with_little_padding(spark, corpus_dir, corpus, tokenizer):
    pieces = queries.packed_pieces(spark, corpus_dir).collect()

    assert np.mean(validated_sequence_lengths(pieces, 2048)) > 0.98 * 2048
    assert to_multiset(piece[:5] for piece in pieces) == to_multiset(
        (doc_id, start, length, zlib.crc32(ids), doc_tokens)
        for doc_id, start, length, doc_tokens, ids in expected_pieces(
            corpus.items(), tokenizer, 2048
        )
    )


def test_handles_empty_input_and_rejects_oversized_pieces(spark):
    assert packing.pack_documents(make_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="between 1 and 8"):
        packing.pack_pieces(
            spark.createDataFrame([(1, 0, 9)], "doc_id long, start long, length long"),
            8,
        )
