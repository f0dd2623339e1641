"""Suffix array construction using mergesort with logarithmic-time comparisons.

Prefix sums of a polynomial hash give the hash of any byte range in constant time. A binary search
over these hashes finds the longest common prefix (LCP) of two suffixes, and the next byte decides
their order. The comparisons in each merge step are vectorized. Since hashes can collide, the result
is verified against the raw bytes.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from milepost.llm.arrays import positions_in_group, runs

HASH_BASE = 0x9FB21C651E98DF25

_VERIFIED_BYTES = 1 << 21


class PowerCache:
    """Cache of the powers of an odd base modulo 2^64 and their inverses, reused across texts."""

    def __init__(self, base: int = HASH_BASE):
        self._factors = np.array([[base], [pow(base, -1, 1 << 64)]], dtype=np.uint64)
        self._table = self._factors

    def first(self, count: int) -> np.ndarray:
        """Return two rows: the powers with exponents 1 to ``count``, and their inverses."""
        if count > self._table.shape[1]:
            self._table = np.cumprod(np.repeat(self._factors, count, axis=1), axis=1)
        return self._table[:, :count]


class HashedText:
    """A byte array with precomputed prefix hashes."""

    def __init__(self, data: np.ndarray, power_cache: PowerCache):
        self.data = data
        powers, self._falling = power_cache.first(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(data * powers[1:], out=self._sums[1:])

    def hashes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return the hashes of the given byte ranges."""
        return (self._sums[starts + lengths] - self._sums[starts]) * self._falling[
            starts
        ]

    def all_hashes(self, length: int) -> np.ndarray:
        """Return the hash of every sliding window of ``length`` bytes."""
        return (self._sums[length:] - self._sums[:-length]) * self._falling[:-length]

    def hashed_extension(self, a: np.ndarray, b: np.ndarray, limit: int) -> np.ndarray:
        """Estimate the LCP lengths of suffixes ``a`` and ``b`` from hashes, capped at ``limit``."""
        sum_a, scale_a = self._sums[a], self._falling[a]
        sum_b, scale_b = self._sums[b], self._falling[b]
        lcp = np.zeros(len(a), dtype=np.int64)
        for bit in reversed(range(limit.bit_length())):
            candidate_lcp = np.minimum(lcp + (1 << bit), limit)
            hash_a = (self._sums.take(a + candidate_lcp) - sum_a) * scale_a
            hash_b = (self._sums.take(b + candidate_lcp) - sum_b) * scale_b
            lcp = np.where(hash_a == hash_b, candidate_lcp, lcp)
        return lcp

    def exact_extension(self, a: np.ndarray, b: np.ndarray, limit: int) -> np.ndarray:
        """Return the exact LCP lengths of suffixes ``a`` and ``b``, capped at ``limit``."""
        lcp = np.full(len(a), limit)
        if limit and len(a):
            windows = sliding_window_view(self.data, limit)
            chunk_size = _VERIFIED_BYTES // limit + 1
            for chunk in (
                slice(start, start + chunk_size)
                for start in range(0, len(a), chunk_size)
            ):
                mismatches = windows[a[chunk]] != windows[b[chunk]]
                first_diff = mismatches.argmax(axis=1)
                lcp[chunk] = np.where(
                    mismatches[np.arange(len(first_diff)), first_diff],
                    first_diff,
                    limit,
                )
        return lcp


def sort_suffixes(
    text: HashedText, starts: np.ndarray, buckets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort the suffixes in each run of equal ``buckets`` by their first ``depth`` bytes.

    Every suffix must have at least ``depth`` bytes. Returns the sort order and each sorted suffix's
    LCP length with its predecessor, which is 0 at the start of a bucket. If a hash collision
    produces the wrong order, the sort is retried with exact byte comparisons.
    """

    def is_ordered(lcp_fn: Callable, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        a, b = starts[left], starts[right]
        lcp = lcp_fn(a, b, depth - 1)
        return text.data[a + lcp] <= text.data[b + lcp]

    non_first = np.flatnonzero(buckets[1:] == buckets[:-1]) + 1
    for lcp_fn in (text.hashed_extension, text.exact_extension):
        order = _mergesort(runs(buckets)[1], partial(is_ordered, lcp_fn))
        a, b = starts[order[non_first - 1]], starts[order[non_first]]
        lcp_array = np.zeros(len(starts), dtype=np.int64)
        lcp_array[non_first] = text.exact_extension(a, b, depth)
        compare_offsets = np.minimum(lcp_array[non_first], depth - 1)
        is_ascending = text.data[a + compare_offsets] < text.data[b + compare_offsets]
        if np.where(
            lcp_array[non_first] == depth,
            order[non_first - 1] < order[non_first],
            is_ascending,
        ).all():
            break
    return order, lcp_array


def _mergesort(sizes: np.ndarray, is_ordered: Callable) -> np.ndarray:
    """Run a bottom-up mergesort within each contiguous bucket, vectorized across buckets."""
    bucket_pos = positions_in_group(sizes)
    bucket_size = np.repeat(sizes, sizes)
    order = np.arange(len(bucket_pos))
    slots = np.arange(len(bucket_pos))
    run_length = 1
    while len(slots := slots[bucket_size[slots] > run_length]):
        is_right = (bucket_pos[slots] & run_length) > 0
        right_slots = slots[is_right]
        run_pos = bucket_pos[right_slots] & (run_length - 1)
        left_starts = right_slots - run_pos - run_length
        n_following = (
            np.minimum(
                run_length - run_pos, bucket_size[right_slots] - bucket_pos[right_slots]
            )
            - 1
        )
        ranks = _ranks(
            order,
            left_starts,
            right_slots,
            run_pos,
            n_following,
            run_length,
            is_ordered,
        )

        targets = left_starts + run_pos + ranks
        is_free = np.ones(len(order), dtype=bool)
        is_free[targets] = False
        order[targets], order[slots[is_free[slots]]] = (
            order[right_slots],
            order[slots[~is_right]],
        )
        run_length *= 2
    return order


def _ranks(
    order: np.ndarray,
    left_starts: np.ndarray,
    right_slots: np.ndarray,
    run_pos: np.ndarray,
    n_following: np.ndarray,
    run_length: int,
    is_ordered: Callable,
) -> np.ndarray:
    """For each element of a right run, count the elements of the left run that sort before it.

    Elements are ranked at halving strides, with each binary search bounded by two known ranks. This
    takes a linear number of comparisons, like a sequential merge, but only a few vectorized steps.
    """
    ranks = np.zeros(len(right_slots), dtype=np.int64)
    stride = run_length
    while stride:
        pending = np.flatnonzero((run_pos + 1) & (2 * stride - 1) == stride)
        low = np.where(
            run_pos[pending] >= stride, ranks.take(pending - stride, mode="clip"), 0
        )
        high = np.where(
            n_following[pending] >= stride,
            ranks.take(pending + stride, mode="clip"),
            run_length,
        )
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) // 2
            indices = pending[active]
            is_before = is_ordered(
                order[left_starts[indices] + mid], order[right_slots[indices]]
            )
            low[active[is_before]], high[active[~is_before]] = (
                mid[is_before] + 1,
                mid[~is_before],
            )
        ranks[pending] = low
        stride //= 2
    return ranks
