"""Word shingle sets, stored as sorted hash arrays with frequent shingles last.

Prefix filtering is exact under any global token order, and selective if that order puts rare
shingles first. Each token therefore packs a 4-bit frequency level above a 59-bit shingle hash.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, shiftright

from milepost.llm.arrays import (
    counts_to_offsets,
    to_list_array,
    iter_chunk_slices,
    split_words,
    rebatch_by_text_size,
    hash_word_ngrams,
)

# Maximum number of hash slots (1 in 16) that are marked frequent and sorted last.
MAX_FREQUENT = 1 << 18

_HASH_BITS = 59
_SLOT_BITS = 22
# Bytes of text per batch when a task counts shingles.
_COUNTED_BYTES = 1 << 20
# Counts are shuffled as one row per slot range.
_RANGE_BITS = 10
# Minimum corpus-wide document frequency for a shingle to qualify as frequent.
_MIN_DOC_FREQUENCY = 3
_COUNTS_SCHEMA = "range long, holders binary"
_PREFIXES_SCHEMA = """
    doc_id long, size long, set_key binary, group_key binary,
    bitmap array<long>, prefix array<long>"""


def count_shared_shingles(
    texts: pa.Array, a: np.ndarray, b: np.ndarray, width: int
) -> np.ndarray:
    """Count the shingles shared by each pair of rows ``a``, ``b``. The texts must contain words."""
    shingle_sets = list(_iter_shingle_sets(texts, width))

    def intersection_size(i: int, j: int) -> int:
        candidates = shingle_sets[i].take(
            shingle_sets[i].searchsorted(shingle_sets[j]), mode="clip"
        )
        return np.count_nonzero(candidates == shingle_sets[j])

    return np.fromiter(map(intersection_size, a, b), np.int64, len(a))


def build_set_prefixes(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Return each document's shingle set ``size`` and the ``prefix`` any similar set must overlap.

    ``set_key`` is a 128-bit digest of the full set, and ``group_key`` is a digest of its size and
    prefix. ``bitmap`` is the input to :func:`symmetric_difference_lower_bound`.
    """
    levels = docs.sparkSession.sparkContext.broadcast(
        _compute_frequency_levels(docs, width)
    )

    def compute_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            shingle_sets = list(_iter_shingle_sets(batch["text"], width, levels.value))
            prefixes = [
                tokens[: len(tokens) * (100 - percent) // 100 + 1]
                for tokens in shingle_sets
            ]
            sizes = [len(tokens) for tokens in shingle_sets]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": sizes,
                    "set_key": list(map(xxhash.xxh128_digest, shingle_sets)),
                    "group_key": list(map(xxhash.xxh128_digest, prefixes, sizes)),
                    "bitmap": _to_list_array(list(map(_build_bitmap, shingle_sets))),
                    "prefix": _to_list_array(prefixes),
                }
            )

    return docs.select("doc_id", "text").mapInArrow(compute_prefixes, _PREFIXES_SCHEMA)


def is_frequent(token_col: str) -> Column:
    """Return whether a prefix token has a nonzero frequency level and so sorts after rare tokens."""
    return shiftright(token_col, _HASH_BITS) > 0


def symmetric_difference_lower_bound(one: str, other: str) -> Column:
    """Return a lower bound on the size of two sets' symmetric difference, given their bitmaps.

    Shared shingles cancel out when the bitmaps are folded to the same length and XORed (Sandes et
    al., "Bitmap Filter", 2017).
    """
    n_words = f"least(size({one}), size({other}))"
    folded_words = (
        f"aggregate(sequence(word, size({bitmap}) - 1, {n_words}), 0L, (x, at) -> x ^ {bitmap}[at])"
        for bitmap in (one, other)
    )
    differing_bits = f"bit_count({' ^ '.join(folded_words)})"
    return expr(
        f"aggregate(sequence(0, {n_words} - 1), 0, (n, word) -> n + {differing_bits})"
    )


def _compute_frequency_levels(docs: DataFrame, width: int) -> np.ndarray:
    """Compute each hash slot's frequency level from the document frequency of its shingles.

    Rare shingles are spread roughly evenly across slots, so any count above the median is
    attributed to a frequent shingle. Each task emits one count table regardless of its input size.
    """

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slot_counts = np.zeros(1 << _SLOT_BITS, dtype=np.uint32)
        for batch in rebatch_by_text_size(batches, _COUNTED_BYTES):
            hashes = np.concatenate(list(_iter_shingle_sets(batch["text"], width)))
            np.add.at(slot_counts, _hash_to_slot(hashes), np.uint32(1))
        yield _pack_slot_counts(slot_counts)

    counts = (
        docs.select("text")
        .mapInArrow(count_shingles, _COUNTS_SCHEMA)
        .repartition("range")
    )
    totals = counts.mapInArrow(
        lambda batches: iter([_pack_slot_counts(_sum_slot_counts(batches))]),
        _COUNTS_SCHEMA,
    )
    excess_counts = _sum_slot_counts(totals.toArrow().to_batches())
    excess_counts -= int(np.median(excess_counts))
    cutoff = np.partition(excess_counts, -MAX_FREQUENT - 1)[-MAX_FREQUENT - 1]
    frequent_slots = np.flatnonzero(
        excess_counts >= max(_MIN_DOC_FREQUENCY, cutoff + 1)
    )
    levels = np.zeros(1 << _SLOT_BITS, dtype=np.uint8)
    levels[frequent_slots] = np.log2(excess_counts[frequent_slots]).clip(max=15)
    return levels


def _pack_slot_counts(holders: np.ndarray) -> pa.RecordBatch:
    """Pack counts into one row per non-empty slot range, using the smallest dtype that fits."""
    ranges = holders.reshape(1 << _RANGE_BITS, -1)
    range_ids = np.flatnonzero(ranges.any(axis=1))
    packed = [
        ranges[i].astype(np.min_scalar_type(ranges[i].max())).tobytes()
        for i in range_ids
    ]
    return pa.record_batch(
        {"range": range_ids, "holders": pa.array(packed, pa.binary())}
    )


def _sum_slot_counts(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
    totals = np.zeros(
        (1 << _RANGE_BITS, 1 << (_SLOT_BITS - _RANGE_BITS)), dtype=np.int64
    )
    for batch in batches:
        for range_id, packed in zip(*batch.to_pydict().values()):
            counts = np.frombuffer(packed, f"u{len(packed) // totals.shape[1]}")
            totals[range_id] += counts.astype(np.int64)
    return totals.ravel()


def _iter_shingle_sets(
    texts: pa.Array, width: int, levels: np.ndarray | None = None
) -> Iterator[np.ndarray]:
    for chunk in iter_chunk_slices(texts):
        ngram_hashes, counts = hash_word_ngrams(
            split_words(pc.ascii_lower(texts[chunk])), width
        )
        tokens = (ngram_hashes >> (64 - _HASH_BITS)).astype(np.int64)
        if levels is not None:
            tokens |= levels[_hash_to_slot(tokens)].astype(np.int64) << _HASH_BITS
        for start, end in pairwise(counts_to_offsets(counts).tolist()):
            sorted_tokens = np.sort(tokens[start:end])
            is_new = sorted_tokens[1:] != sorted_tokens[:-1]
            yield (
                sorted_tokens
                if is_new.all()
                else sorted_tokens[np.append(True, is_new)]
            )


def _build_bitmap(tokens: np.ndarray) -> np.ndarray:
    """Build a power-of-two-sized bitmap with two to four bits per token. Each token flips one bit."""
    n_bits = max(64, 2 << len(tokens).bit_length())
    return np.packbits(np.bincount(tokens & (n_bits - 1), minlength=n_bits) & 1).view(
        np.int64
    )


def _to_list_array(rows: list[np.ndarray]) -> pa.Array:
    return to_list_array(np.concatenate(rows), np.array([len(row) for row in rows]))


def _hash_to_slot(hashes: np.ndarray) -> np.ndarray:
    return hashes >> (_HASH_BITS - _SLOT_BITS)
