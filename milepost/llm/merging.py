"""Vectorized byte-pair encoding (BPE) merges, with pieces batched as rows of padded matrices.

Pieces are bucketed by length. Each bucket has a matrix of token ids and a matrix with the merge
rank of each adjacent pair. On every iteration each row merges its leftmost lowest-rank pair, both
matrices shrink by one column, and rows with no mergeable pair are removed.
"""

from collections.abc import Mapping
from functools import cache
from itertools import count

import numpy as np
import pyarrow as pa

from milepost.llm.arrays import to_binary_array, to_list_array, utf8_bytes

# Merge cost is quadratic in row width, so longer pieces are split into chunks of this many bytes.
MAX_WIDTH = 512

# Padding sentinel for both matrices, greater than any valid rank.
_NO_RANK = np.iinfo(np.int32).max
_SLOTS_PER_PAIR = 8
# Fibonacci hashing multiplier: 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class PairTable:
    """An open-addressing hash table mapping a pair of token ids to the merged token's rank."""

    def __init__(self, left: np.ndarray, right: np.ndarray, ranks: np.ndarray):
        size = 1 << (_SLOTS_PER_PAIR * len(ranks)).bit_length()
        self._keys = np.zeros(size, np.uint64)
        self._ranks = np.full(size, _NO_RANK, np.int32)
        keys, slots = self._locate(left, right)
        while len(keys):
            insertable = np.flatnonzero(self._ranks[slots] == _NO_RANK)
            inserted = insertable[np.unique(slots[insertable], return_index=True)[1]]
            self._keys[slots[inserted]], self._ranks[slots[inserted]] = (
                keys[inserted],
                ranks[inserted],
            )
            keys, ranks, slots = (
                np.delete(a, inserted) for a in (keys, ranks, (slots + 1) % size)
            )

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or ``_NO_RANK`` if it is not in the vocabulary."""
        keys, slots = self._locate(left, right)
        found = self._ranks.take(slots)
        probing = np.flatnonzero((found != _NO_RANK) & (self._keys.take(slots) != keys))
        while len(probing):
            slots[probing] = next_slots = (slots[probing] + 1) % len(self._keys)
            found[probing] = self._ranks[next_slots]
            probing = probing[
                (found[probing] != _NO_RANK) & (self._keys[next_slots] != keys[probing])
            ]
        return found

    def _locate(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.uint64) << 32 | right.astype(np.uint64)
        return keys, (
            keys * _HASH_MULTIPLIER >> 65 - len(self._keys).bit_length()
        ).view(np.int64)


class BytePairMerger:
    """Applies BPE merges using a vocabulary's ``ranks``, which also serve as token ids."""

    def __init__(self, ranks: Mapping[bytes, int], max_width: int = MAX_WIDTH):
        self._max_width = max_width
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merge_rules = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        self._pairs = PairTable(*np.array(merge_rules, np.int32).reshape(-1, 3).T)

    def merge(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of each piece. Pieces must be non-empty."""
        data, offsets = utf8_bytes(pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)
        # Each piece's token ids are written at the start of its byte range.
        ids = np.full(len(data), _NO_RANK, np.int32)
        counts = np.zeros(len(pieces), np.int64)

        widths = np.where(
            lengths <= self._max_width, 2 << np.frexp((lengths - 1) // 2)[1], 0
        )
        for width in np.unique(widths[widths > 0]).tolist():
            rows = np.flatnonzero(widths == width)
            byte_idx = starts[rows, None] + np.arange(width)
            in_piece = byte_idx < offsets[rows + 1, None]
            matrix = np.where(
                in_piece, self._byte_ids[data.take(byte_idx, mode="clip")], _NO_RANK
            )
            merged = self._merge_rows(matrix)
            ids[byte_idx[in_piece]], counts[rows] = merged[in_piece], (
                merged != _NO_RANK
            ).sum(axis=1)
        for row in np.flatnonzero(widths == 0).tolist():
            merged = self._merge_long(data[starts[row] : offsets[row + 1]])
            ids[starts[row] : starts[row] + len(merged)], counts[row] = merged, len(
                merged
            )
        return to_list_array(ids[ids != _NO_RANK], counts)

    def _merge_rows(self, ids: np.ndarray) -> np.ndarray:
        result, source_rows = np.full_like(ids, _NO_RANK), np.arange(len(ids))
        # Pad both ends so every id has two neighbors and the first pair is never mergeable.
        ids = np.pad(ids, ((0, 0), (1, 1)), constant_values=_NO_RANK)
        ranks = np.full_like(ids, _NO_RANK)
        # Use flat indices, because NumPy is slow along rows this short.
        stale_idx = np.flatnonzero(ids != _NO_RANK)
        while len(ids):
            ranks.ravel()[stale_idx] = self._pairs.ranks(
                ids.take(stale_idx), ids.take(stale_idx + 1)
            )
            width, merge_cols = ids.shape[1], ranks.argmin(axis=1)
            if not (can_merge := merge_cols > 0).all():
                result[source_rows[~can_merge], : width - 2] = ids[~can_merge, 1:-1]
                ids, ranks, source_rows, merge_cols = (
                    array.compress(can_merge, axis=0)
                    for array in (ids, ranks, source_rows, merge_cols)
                )
            rows, keep_mask = np.arange(len(ids)), np.ones(ids.size, dtype=bool)
            left = rows * width + merge_cols
            ids.ravel()[left] = ranks.take(left)
            keep_mask[left + 1] = False
            ids, ranks = (
                matrix.ravel()[keep_mask].reshape(-1, width - 1)
                for matrix in (ids, ranks)
            )
            stale_idx = np.append(left - rows - 1, left - rows)
        return result

    def _merge_long(self, data: np.ndarray) -> list[int]:
        """Merge a long piece in independent chunks, then re-merge across each chunk boundary.

        A token sequence is the correct BPE output if and only if every adjacent pair is unchanged
        when re-encoded on its own. It is therefore enough to re-merge a window of tokens around
        each boundary, doubling the window until its outermost tokens are unchanged.
        """

        @cache
        def remerge(*tokens: int) -> list[int]:
            token_bytes = np.frombuffer(
                b"".join(map(self._tokens.get, tokens)), np.uint8
            )
            merged = self._merge_rows(self._byte_ids[token_bytes][None])
            return merged[merged != _NO_RANK].tolist()

        offsets = np.append(np.arange(0, len(data), self._max_width), len(data))
        ids, *chunks = self.merge(to_binary_array(data, offsets)).to_pylist()
        for chunk in chunks:
            for radius in (2 << exponent for exponent in count()):
                boundary_ids = remerge(*ids[-radius:], *chunk[:radius])
                left_stable = radius >= len(ids) or boundary_ids[0] == ids[-radius]
                right_stable = (
                    radius >= len(chunk) or boundary_ids[-1] == chunk[radius - 1]
                )
                if left_stable and right_stable:
                    ids[-radius:] = boundary_ids + chunk[radius:]
                    break
        return ids
