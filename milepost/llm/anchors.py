"""Partition the suffixes of a corpus into buckets that can be sorted independently.

A *window* is the first ``length`` bytes of a suffix. Its *anchor* is the position, among its first
few, where a shorter substring has the smallest hash (a minimizer). Identical windows have the same
anchor at the same offset, so the anchor's hash serves as a partition key. Adjacent windows usually
share an anchor and are shuffled as a single *segment* of text.

An anchor inside boilerplate occurs in many different contexts, which causes skew. Such a *hot* key
is replaced by the hash of a longer part of the window, or of the whole window if necessary, so that
no key maps to many distinct segments.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from milepost.llm.arrays import mix64, group_indices, positions_in_group
from milepost.llm.suffix_sort import HashedText, PowerCache

MAX_OFFSETS = 64

_WINDOWS_PER_BLOCK = 1 << 16
_POSITION_MASK = np.uint64((1 << 17) - 1)


class Segments(NamedTuple):
    """Runs of ``windows`` consecutive windows that share a key, beginning at byte ``start``."""

    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    key: np.ndarray

    def take(self, indexer: np.ndarray) -> "Segments":
        """Select segments by index array or boolean mask."""
        return Segments(*(column[indexer] for column in self))

    @staticmethod
    def join(parts: list["Segments"]) -> "Segments":
        """Concatenate the segments in ``parts``."""
        empty = Segments(*np.zeros((4, 0), dtype=np.int64))
        return Segments(*map(np.concatenate, zip(empty, *parts)))


def key_widths(length: int) -> list[int]:
    """Return how many windows can share a key, initially and after each hot-key refinement."""
    return [width for width in (MAX_OFFSETS, 16, 4) if 3 * width <= 2 * length] + [1]


def segment_texts(
    data: np.ndarray,
    bounds: np.ndarray,
    length: int,
    hot_keys: np.ndarray,
    powers: PowerCache,
) -> Segments:
    """Assign each window of the texts delimited by ``bounds`` to exactly one segment.

    ``hot_keys`` must be sorted.
    """
    return Segments.join(
        list(_iter_block_segments(data, bounds, length, hot_keys, powers))
    )


def _iter_block_segments(
    data: np.ndarray,
    bounds: np.ndarray,
    length: int,
    hot_keys: np.ndarray,
    powers: PowerCache,
) -> Iterator[Segments]:
    initial_width, *refinement_widths = key_widths(length)
    for offset in range(0, len(data) - length + 1, _WINDOWS_PER_BLOCK):
        text = HashedText(
            data[offset : offset + _WINDOWS_PER_BLOCK + length - 1], powers
        )
        low, high = np.searchsorted(bounds, [offset, offset + len(text.data)])
        segments = _build_anchored_segments(
            text, bounds[low : high + 1] - offset, length, initial_width
        )
        for width in refinement_widths if len(hot_keys) else ():
            is_hot = (
                hot_keys.take(np.searchsorted(hot_keys, segments.key), mode="clip")
                == segments.key
            )
            refined = _refine_segments(text, segments.take(is_hot), length, width)
            segments = Segments.join([segments.take(~is_hot), refined])
        yield segments._replace(
            start=segments.start + offset, anchor=segments.anchor + offset
        )


def _build_anchored_segments(
    text: HashedText, ends: np.ndarray, length: int, width: int
) -> Segments:
    hashes = text.all_hashes(length - width + 1)
    # Pack the position into the low bits, so the minimum also gives its position (leftmost on ties).
    minimizers = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    for step in 1 << np.arange(width.bit_length() - 1):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])

    is_start = np.append(True, minimizers[1:] != minimizers[:-1])
    breaks = np.concatenate([ends, ends - length + 1])
    is_start[breaks[(breaks >= 0) & (breaks < len(minimizers))]] = True
    start = np.flatnonzero(is_start)
    anchor = (minimizers[start] & _POSITION_MASK).astype(np.int64)
    windows = np.diff(start, append=len(minimizers))
    within_one_text = start + length <= ends[np.searchsorted(ends, start, side="right")]
    return Segments(start, windows, anchor, hashes[anchor].view(np.int64)).take(
        within_one_text
    )


def _refine_segments(
    text: HashedText, segments: Segments, length: int, width: int
) -> Segments:
    """Split segments into groups of ``width`` anchor offsets, keyed by each group's shared bytes."""
    max_group = (segments.anchor - segments.start) // width
    min_group = (segments.anchor - segments.start - segments.windows + 1) // width
    counts = max_group - min_group + 1
    parents = segments.take(group_indices(counts))
    offset = (np.repeat(min_group, counts) + positions_in_group(counts)) * width
    key_start = parents.anchor - offset
    start = np.maximum(parents.start, key_start - width + 1)
    end = np.minimum(parents.start + parents.windows, key_start + 1)
    key = text.hashes(key_start, length - width + 1) + mix64(
        (parents.key + offset).view(np.uint64)
    )
    return Segments(start, end - start, parents.anchor, key.view(np.int64))
