"""Vectorized helpers that process words, hashes and lists as flat arrays to avoid per-word Python overhead."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MEGABYTE = 1 << 20

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def runs(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split rows into contiguous slices totalling about ``target_size`` each, to bound memory usage."""
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // target_size)) + 1
    )
    bounds = [0, *split_points.tolist(), len(sizes)]
    return (
        slice(start, stop) for start, stop in zip(bounds, bounds[1:]) if stop > start
    )


def text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = MEGABYTE
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``target_bytes`` bytes in their ``text`` column."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in runs(
                pc.binary_length(batch["text"]).to_numpy(), target_bytes
            )
        )
    # Workers are reused across tasks, and Arrow's memory pool would otherwise retain this task's peak allocation.
    pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which each output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def extend_hashes(hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Combine each word sequence's hash with the hash of its next word."""
    return mix64(hashes * _GOLDEN + next_hashes)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all words in order, and the word count of each text.

    Texts are ASCII-lowercased and split on ASCII whitespace.
    """
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    words = word_lists.flatten()
    offsets = np.frombuffer(words.buffers()[1], np.int32, len(words) + 1)
    nonempty_indices = np.flatnonzero(np.diff(offsets))
    n_words = np.diff(np.searchsorted(nonempty_indices, word_lists.offsets.to_numpy()))
    if not len(nonempty_indices):
        return np.empty(0, np.uint64), n_words
    starts = offsets[nonempty_indices]
    sizes = offsets[nonempty_indices + 1] - offsets[nonempty_indices]
    padded = words.buffers()[2].to_pybytes() + bytes(8)
    uint64_windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)

    hashes = mix64(uint64_windows[starts] & _BYTE_MASKS[np.minimum(sizes, 8)])
    if len(long_word_indices := np.flatnonzero(sizes > 8)):
        n_blocks = (sizes[long_word_indices] - 1) // 8
        block_offsets = lengths_to_offsets(n_blocks)[:-1]
        word_indices = np.repeat(long_word_indices, n_blocks)
        byte_offsets = 8 * (
            1 + np.arange(len(word_indices)) - np.repeat(block_offsets, n_blocks)
        )
        blocks = (
            uint64_windows[starts[word_indices] + byte_offsets]
            & _BYTE_MASKS[np.minimum(sizes[word_indices] - byte_offsets, 8)]
        )
        hashes[long_word_indices] += np.add.reduceat(
            extend_hashes(byte_offsets.astype(np.uint64), blocks), block_offsets
        )
    return extend_hashes(sizes.astype(np.uint64), hashes), n_words
