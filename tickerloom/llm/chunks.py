"""Content-defined chunking, and merging of per-chunk token IDs to match full-text tokenization."""

from collections.abc import Iterable, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tickerloom.llm.text_arrays import lengths_to_offsets, runs, mix64
from tickerloom.llm.tokenizer import BatchTokenizer

MIN_CHUNK_BYTES = 128

_GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)
_BATCH_BYTES = 1 << 16
_INITIAL_WINDOW_RADIUS = 12

ChunkBoundary = tuple[bytes, bytes]


class _BoundaryPatch(NamedTuple):
    """Token ``ids`` that replace the last ``left`` tokens of a chunk and the first ``right`` tokens of the next."""

    left: int
    ids: np.ndarray
    right: int


def split_into_chunks(
    texts: Sequence[bytes], avg_chunk_bytes: int
) -> list[list[bytes]]:
    """Split each UTF-8 text into chunks at character boundaries. An empty text produces one empty chunk.

    A chunk ends where the Gear rolling hash of the last 32 bytes is below a threshold, so a passage is split the same
    way in every text that contains it. Hashes for all positions are computed at once by doubling the window.
    """
    chunked_texts = []
    for row_slice in runs(
        np.fromiter(map(len, texts), np.int64, len(texts)), _BATCH_BYTES
    ):
        data = np.frombuffer(b"".join(texts[row_slice]), np.uint8)
        hashes = _GEAR_TABLE.take(data)
        for window in (1, 2, 4, 8, 16):
            hashes[window:] += hashes[:-window] << window
        cuts = np.flatnonzero(hashes[:-1] < 2**32 // avg_chunk_bytes) + 1
        cuts = cuts[data[cuts] & 0xC0 != 0x80]
        offsets = lengths_to_offsets([len(text) for text in texts[row_slice]])
        for text, offset, text_cuts in zip(
            texts[row_slice],
            offsets.tolist(),
            np.split(cuts, cuts.searchsorted(offsets[1:-1])),
        ):
            candidates = [0, *(text_cuts - offset).tolist()]
            valid_cuts = [
                pos
                for prev, pos in pairwise(candidates)
                if min(pos - prev, len(text) - pos) >= MIN_CHUNK_BYTES
            ]
            chunked_texts.append(
                [
                    text[start:end]
                    for start, end in pairwise([0, *valid_cuts, len(text)])
                ]
            )
    return chunked_texts


def encode_chunks(
    tokenizer: BatchTokenizer, chunks: Iterable[bytes]
) -> dict[bytes, np.ndarray]:
    """Encode each distinct chunk independently and return the token IDs keyed by chunk."""
    if not (distinct_chunks := list(set(chunks))):
        return {}
    encoded = tokenizer.encode(pa.array(distinct_chunks, pa.binary()))
    ids = encoded.values.to_numpy()
    return {
        chunk: ids[start:end]
        for chunk, (start, end) in zip(
            distinct_chunks, pairwise(encoded.offsets.to_pylist())
        )
    }


def encode_chunked(
    tokenizer: BatchTokenizer,
    texts: list[list[bytes]],
    token_cache: dict[bytes, np.ndarray],
) -> list[np.ndarray]:
    """Return the full token ID sequence of each chunked text, reusing the encodings in ``token_cache``.

    If a boundary cannot be repaired, its two chunks are merged and re-encoded.
    """
    token_cache, patches = dict(token_cache), {}
    while True:
        token_cache |= encode_chunks(
            tokenizer,
            (chunk for chunks in texts for chunk in chunks if chunk not in token_cache),
        )
        boundaries = {
            boundary
            for chunks in texts
            for boundary in pairwise(chunks)
            if boundary not in patches
        }
        if not boundaries:
            return [_splice_token_ids(chunks, token_cache, patches) for chunks in texts]
        patches |= _repair_boundaries(tokenizer, boundaries, token_cache)
        texts = [_merge_unpatched_chunks(chunks, patches) for chunks in texts]


def _repair_boundaries(
    tokenizer: BatchTokenizer,
    boundaries: set[ChunkBoundary],
    token_cache: dict[bytes, np.ndarray],
) -> dict[ChunkBoundary, _BoundaryPatch]:
    """Encode a window around each boundary, doubling its radius until both ends match the chunks' token IDs."""
    patches, radius = {}, _INITIAL_WINDOW_RADIUS
    while windows := {
        boundary: window
        for boundary in boundaries
        if (window := _boundary_window(*boundary, radius))
    }:
        ids = encode_chunks(
            tokenizer,
            (
                part
                for tail, head in windows.values()
                for part in (tail, head, tail + head)
            ),
        )
        for (left, right), (tail, head) in windows.items():
            tail_ids = ids[tail].tolist()
            head_ids = ids[head].tolist()
            window_ids = ids[tail + head]
            is_aligned = (
                token_cache[left][-len(tail_ids) :].tolist() == tail_ids
                and token_cache[right][: len(head_ids)].tolist() == head_ids
            )
            if (
                tail_ids
                and head_ids
                and is_aligned
                and (window_ids[0], window_ids[-1]) == (tail_ids[0], head_ids[-1])
            ):
                patches[left, right] = _BoundaryPatch(
                    len(tail_ids), window_ids, len(head_ids)
                )
        boundaries, radius = windows.keys() - patches.keys(), 2 * radius
    return patches


def _boundary_window(left: bytes, right: bytes, radius: int) -> ChunkBoundary | None:
    """Return the text on each side up to a space at least ``radius`` bytes away, or None if not within half a chunk."""
    start = left.rfind(b" ", len(left) // 2, max(len(left) - radius, 0))
    end = right.find(b" ", radius, len(right) // 2)
    return (left[start:], right[:end]) if min(start, end) >= 0 else None


def _merge_unpatched_chunks(
    chunks: list[bytes], patches: dict[ChunkBoundary, _BoundaryPatch]
) -> list[bytes]:
    groups = [[chunks[0]]]
    for boundary in pairwise(chunks):
        if boundary in patches:
            groups.append([])
        groups[-1].append(boundary[1])
    return [b"".join(group) for group in groups]


def _splice_token_ids(
    chunks: list[bytes],
    token_cache: dict[bytes, np.ndarray],
    patches: dict[ChunkBoundary, _BoundaryPatch],
) -> np.ndarray:
    parts, start = [], 0
    for boundary in pairwise(chunks):
        patch = patches[boundary]
        parts += [token_cache[boundary[0]][start : -patch.left], patch.ids]
        start = patch.right
    return np.concatenate([*parts, token_cache[chunks[-1]][start:]])
