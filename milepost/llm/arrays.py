"""NumPy views of the Arrow batches passed to tasks, and vectorised operations on them."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# SplitMix64 constants.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_CHUNK_BYTES = 1 << 19
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


class Tokens(NamedTuple):
    """The words or lines of a batch of texts, in order. ``counts`` holds the number per text."""

    hashes: np.ndarray
    lengths: np.ndarray
    last_bytes: np.ndarray
    counts: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the final end offset."""
    return np.append(0, np.cumsum(counts, dtype=np.int64))


def group_indices(counts: np.ndarray) -> np.ndarray:
    """Return each element's group index, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(counts)), counts)


def positions_in_group(counts: np.ndarray) -> np.ndarray:
    """Return each element's position within its group, given the sizes of consecutive groups."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_start = np.ones(len(values), dtype=bool)
    is_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(values))


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts, ends and per-text counts of true runs in ``mask``, split at ``offsets``."""
    before = np.append(False, mask)
    after = np.append(mask, False)
    breaks = before != after
    breaks[offsets] = True
    starts = np.flatnonzero(breaks & after)
    ends = np.flatnonzero(breaks & before)
    return starts, ends, np.diff(np.searchsorted(starts, offsets))


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Build a list array from flat ``values`` and the length of each list."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def list_sizes(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each list, or 0 for a null."""
    return pc.list_value_length(column).fill_null(0).to_numpy()


def iter_chunk_slices(
    texts: pa.Array, max_bytes: int = _CHUNK_BYTES, row_bytes: int = 64
) -> Iterator[slice]:
    """Yield column slices of about ``max_bytes``, counting ``row_bytes`` of overhead per row."""
    # Workers are reused across tasks, and Arrow would retain the memory of their largest batch.
    pa.default_memory_pool().release_unused()
    row_sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + row_bytes
    )
    starts, _ = runs(counts_to_offsets(row_sizes)[:-1] // max_bytes)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = _CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``max_bytes`` in its ``text`` column."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in iter_chunk_slices(batch["text"], max_bytes)
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    column = texts.cast(pa.large_binary()).fill_null(b"")
    _, raw_offsets, data = column.buffers()
    offsets = np.frombuffer(raw_offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting ``data`` at the given byte offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the count per text."""
    joined = utf8_bytes(texts)[0].tobytes().decode()
    counts = pc.utf8_length(texts).fill_null(0).to_numpy()
    return np.frombuffer(joined.encode("utf-32-le"), np.uint32), counts


def build_alphabet(codepoints: np.ndarray) -> np.ndarray:
    """Return all characters up to the largest code point (at least ASCII), for lookup tables."""
    return np.arange(codepoints.max(initial=127) + 1, dtype=np.uint32).view("U1")


def hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each byte range, reading eight bytes at a time."""
    padded = np.append(data, np.zeros(8, np.uint8))
    u64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    heads = u64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(heads + lengths.astype(np.uint64) * _GOLDEN_RATIO_64)
    long_idx = np.flatnonzero(lengths > 8)
    if len(long_idx):
        counts = (lengths[long_idx] - 1) // 8
        range_idx = long_idx[group_indices(counts)]
        offsets = 8 * positions_in_group(counts) + 8
        tails = (
            u64_view[starts[range_idx] + offsets]
            & _LOW_BYTE_MASKS[(lengths[range_idx] - offsets).clip(max=8)]
        )
        tail_hashes = mix64(mix64(tails) + offsets.astype(np.uint64))
        hashes[long_idx] = mix64(
            hashes[long_idx]
            + np.add.reduceat(tail_hashes, counts_to_offsets(counts)[:-1])
        )
    return hashes


def split_words(texts: pa.Array) -> Tokens:
    """Split texts into words on ASCII whitespace (space, tab, LF, VT, FF and CR)."""
    data, offsets = utf8_bytes(texts)
    return _split_by_mask(
        data, offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    )


def split_lines(texts: pa.Array) -> Tokens:
    """Split texts into non-empty lines."""
    data, offsets = utf8_bytes(texts)
    return _split_by_mask(data, offsets, (data != 0x0A) & (data != 0x0D))


def hash_word_ngrams(words: Tokens, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word n-gram and the number of hashes per text.

    A text with fewer than ``n`` words gets one hash of all its words; one with no words gets none.
    """
    padding = (n - 1) * np.arange(len(words.counts) + 1)
    padded = np.zeros(len(words.hashes) + padding[-1] + n, dtype=np.uint64)
    padded[np.arange(len(words.hashes)) + np.repeat(padding[:-1], words.counts)] = (
        words.hashes
    )
    ngrams = np.zeros(len(padded) - n, dtype=np.uint64)
    for position, multiplier in enumerate(
        mix64(np.arange(1, n + 1, dtype=np.uint64)) | 1
    ):
        ngrams += padded[position : position + len(ngrams)] * multiplier
    counts = np.maximum(words.counts - n + 1, np.minimum(words.counts, 1))
    starts = (counts_to_offsets(words.counts) + padding)[:-1]
    return mix64(ngrams[np.repeat(starts, counts) + positions_in_group(counts)]), counts


def _split_by_mask(
    data: np.ndarray, offsets: np.ndarray, token_mask: np.ndarray
) -> Tokens:
    starts, ends, counts = find_true_runs(token_mask, offsets)
    return Tokens(
        hash_ranges(data, starts, ends - starts), ends - starts, data[ends - 1], counts
    )
