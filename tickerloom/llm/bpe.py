"""BPE encoding and decoding. Chunks shared across documents are deduplicated and encoded only once.

Texts are split into content-defined chunks. Spark counts chunk digests across the corpus and assigns each shared
chunk to one document for encoding. Its token IDs are joined to the other documents that contain it, which encode
only their unshared chunks and repair the chunk boundaries. The result is identical to tokenizing the full text.

Texts are compressed and shuffled once; both joins that need them reuse that shuffle. Null and empty
texts produce no token IDs, and duplicate rows each produce an output row.
"""

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    make_valid_utf8,
    struct,
)

from tickerloom.llm.chunks import split_into_chunks, encode_chunked, encode_chunks
from tickerloom.llm.documents import doc_id, row_key, text
from tickerloom.llm.staging import staged
from tickerloom.llm.text_arrays import (
    MEGABYTE,
    to_list_array,
    lengths_to_parent_indices,
    runs,
    text_batches,
)
from tickerloom.llm.tokenizer import broadcast_tokenizer

CHUNK_BYTES = 1024

Batches = Iterator[pa.RecordBatch]


def encode_documents(
    docs_df: DataFrame,
    tokenizer_path: str | None = None,
    chunk_bytes: int = CHUNK_BYTES,
    decode: bool = False,
) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``ids`` and ``shared_bytes`` (the size of its shared chunks).

    If ``decode`` is set, the same tasks also decode the IDs into a ``decoded`` column, avoiding a second pass.
    """
    tokenizer = broadcast_tokenizer(docs_df.sparkSession, tokenizer_path)
    texts_df = docs_df.select(
        row_key(), doc_id(), make_valid_utf8(text()).cast("binary").alias("text")
    )
    digests_df = staged(
        texts_df.mapInArrow(
            partial(_list_chunk_digests, chunk_bytes=chunk_bytes),
            "row_key long, digest binary",
        ),
        "chunks",
    )
    assignments_df = (
        digests_df.groupBy("digest")
        .agg(count("*").alias("holders"), F.min("row_key").alias("row_key"))
        .filter(col("holders") > 1)
        .groupBy("row_key")
        .agg(collect_list("digest").alias("digests"))
    )
    compressed_df = texts_df.mapInArrow(
        _compress_texts, "row_key long not null, doc_id long, size long, packed binary"
    )
    encode_shared = partial(
        _encode_shared_chunks, tokenizer=tokenizer, chunk_bytes=chunk_bytes
    )
    encoded_df = compressed_df.join(assignments_df, "row_key").mapInArrow(
        encode_shared, "digest binary, ids binary"
    )
    shared_ids_df = (
        digests_df.join(encoded_df, "digest")
        .groupBy("row_key")
        .agg(collect_set(struct("digest", "ids")).alias("lent"))
    )
    return compressed_df.join(shared_ids_df, "row_key", "left").mapInArrow(
        partial(
            _encode_texts, tokenizer=tokenizer, chunk_bytes=chunk_bytes, decode=decode
        ),
        "doc_id long, ids array<int>, shared_bytes long"
        + (", decoded string" if decode else ""),
    )


def decode_documents(
    encoded_df: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and the ``decoded`` text. Null token IDs are ignored."""
    tokenizer = broadcast_tokenizer(encoded_df.sparkSession, tokenizer_path)

    def decode(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in runs(batch["ids"].value_lengths().to_numpy(), MEGABYTE):
                decoded = tokenizer.value.decode(batch["ids"][row_slice])
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][row_slice], "decoded": decoded}
                )

    ids = array_compact(coalesce(col("ids").cast("array<int>"), array())).alias("ids")
    return encoded_df.select(doc_id(), ids).mapInArrow(
        decode, "doc_id long, decoded string"
    )


def _hash_chunk(chunk: bytes) -> bytes:
    return hashlib.blake2b(chunk, digest_size=16).digest()


def _list_chunk_digests(batches: Batches, chunk_bytes: int) -> Batches:
    """Yield the distinct chunk digests of each text."""
    for batch in text_batches(batches):
        distinct_chunks = [
            dict.fromkeys(chunks)
            for chunks in split_into_chunks(batch["text"].to_pylist(), chunk_bytes)
        ]
        row_keys = batch["row_key"].take(
            lengths_to_parent_indices([len(chunks) for chunks in distinct_chunks])
        )
        digests = [_hash_chunk(chunk) for chunks in distinct_chunks for chunk in chunks]
        yield pa.record_batch({"row_key": row_keys, "digest": digests})


def _compress_texts(batches: Batches) -> Batches:
    compressor = zstandard.ZstdCompressor(level=1)
    for batch in text_batches(batches):
        texts = batch["text"].to_pylist()
        columns = [
            batch["row_key"],
            batch["doc_id"],
            list(map(len, texts)),
            list(map(compressor.compress, texts)),
        ]
        yield pa.record_batch(columns, ["row_key", "doc_id", "size", "packed"])


def _decompress_and_chunk(
    batches: Batches, chunk_bytes: int
) -> Iterator[tuple[pa.RecordBatch, list[list[bytes]]]]:
    """Decompress a few megabytes of text at a time and yield each sub-batch with its chunked texts."""
    decompressor = zstandard.ZstdDecompressor()
    for batch in batches:
        for row_slice in runs(batch["size"].to_numpy(), 4 * MEGABYTE):
            texts = list(
                map(decompressor.decompress, batch["packed"][row_slice].to_pylist())
            )
            yield batch[row_slice], split_into_chunks(texts, chunk_bytes)


def _encode_shared_chunks(
    batches: Batches, tokenizer: Broadcast, chunk_bytes: int
) -> Batches:
    """Encode the shared chunks assigned to these documents and yield their digests and compressed token IDs."""
    compressor = zstandard.ZstdCompressor(level=1)
    for batch, texts in _decompress_and_chunk(batches, chunk_bytes):
        assigned_digests = set(batch["digests"].flatten().to_pylist())
        digest_by_chunk = {
            chunk: digest
            for chunks in texts
            for chunk in chunks
            if (digest := _hash_chunk(chunk)) in assigned_digests
        }
        ids = encode_chunks(tokenizer.value, digest_by_chunk)
        compressed_ids = pa.array(
            (
                compressor.compress(ids[chunk].astype("<i4").tobytes())
                for chunk in digest_by_chunk
            ),
            pa.binary(),
        )
        yield pa.record_batch(
            {
                "digest": pa.array(digest_by_chunk.values(), pa.binary()),
                "ids": compressed_ids,
            }
        )


def _encode_texts(
    batches: Batches, tokenizer: Broadcast, chunk_bytes: int, decode: bool
) -> Batches:
    decompressor = zstandard.ZstdDecompressor()
    for batch, texts in _decompress_and_chunk(batches, chunk_bytes):
        ids_by_digest = dict(
            zip(*(column.to_pylist() for column in batch["lent"].flatten().flatten()))
        )
        token_cache = {
            chunk: np.frombuffer(decompressor.decompress(compressed_ids), "<i4")
            for chunk in {chunk for chunks in texts for chunk in chunks}
            if (compressed_ids := ids_by_digest.get(_hash_chunk(chunk)))
        }
        encoded = encode_chunked(tokenizer.value, texts, token_cache)
        ids = to_list_array(
            np.concatenate(encoded), [len(token_ids) for token_ids in encoded]
        )
        shared_bytes = [
            sum(len(chunk) for chunk in chunks if chunk in token_cache)
            for chunks in texts
        ]
        result = pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": ids, "shared_bytes": shared_bytes}
        )
        yield (
            result.append_column("decoded", tokenizer.value.decode(ids))
            if decode
            else result
        )
