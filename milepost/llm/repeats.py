"""Exact substring deduplication with a partitioned suffix array.

1. Key the suffixes of all texts so that those with the same prefix share a key (``anchors``).
2. Shuffle only the keys at first. Keys that occur once need no sorting.
3. Shuffle the bytes of the remaining segments by key and sort their suffixes (``suffix_sort``).
   A suffix that shares a full window with its predecessor is a duplicate.
4. Join the duplicate spans back to their documents and remove them.

Duplicate texts and segments are collapsed before the shuffle by key. If a key still has too many
segments for one sort, they are exploded into individual windows and repartitioned.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    sequence,
    sha2,
    struct,
    substring,
    transform,
)

from milepost.llm.anchors import MAX_OFFSETS, segment_texts, key_widths
from milepost.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    list_sizes,
    to_list_array,
    group_indices,
    positions_in_group,
    runs,
    rebatch_by_text_size,
    find_true_runs,
    utf8_bytes,
)
from milepost.llm.frames import collect_top_n, deduplicate_by_id, uniform
from milepost.llm.suffix_sort import HashedText, PowerCache, sort_suffixes
from milepost.session import checkpoint_to_parquet, get_shuffle_partitions

MAX_HOT_KEYS = 1 << 19
SEGMENTS_PER_SORT = 1 << 14
# A hash join cannot spill, so use it only up to this many bytes of text per task.
HASH_JOIN_BYTES = 1 << 26

# A key is hot if it has at least _CROWD distinct segments in a _SAMPLED_SHARE sample of text
# blocks. Sampling by block ensures that even a single long text is sampled. Hot key detection only
# affects where suffixes are sorted, not the result.
_CROWD = 16
_SAMPLED_SHARE = 1 / 32
_BLOCK_BYTES = 4_096
_BATCH_BYTES = 1 << 23
_BATCH_SEGMENTS = 1 << 16
# Null ``bytes`` marks a known duplicate. ``offset`` is the anchor's offset within the segment.
_SEGMENT_SCHEMA = (
    "key long, doc_id long, start long, windows long, offset long, bytes binary"
)
_CLEANED_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def remove_duplicate_substrings(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that has an earlier occurrence.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document.
    Occurrences may overlap but never cross document boundaries. Returns ``doc_id``, ``n_bytes``,
    the maximal ``removed`` byte spans, and the ``kept`` bytes, which may be invalid UTF-8 because a
    removal can split a character.

    A null text is treated as empty. Rows with a null id are dropped, and rows that share an id are
    deduplicated by keeping the greatest text.
    """
    if length < 1:
        raise ValueError("length must be positive")
    text = coalesce("text", lit("")).cast("binary").alias("text")
    texts = deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), text), "doc_id", "text"
    )
    by_content = texts.groupBy(sha2("text", 256), F.length("text").alias("size"))
    first_docs = checkpoint_to_parquet(
        by_content.agg(F.min("doc_id").alias("doc_id")).select("doc_id", "size")
    )
    bytes_per_task = (
        first_docs.agg(F.sum("size")).first()[0] or 0
    ) / get_shuffle_partitions(docs.sparkSession)
    join_hint = "shuffle_hash" if bytes_per_task <= HASH_JOIN_BYTES else "merge"
    first_docs = first_docs.select("doc_id", lit(True).alias("is_first"))

    # The three joins reuse one shuffle of the texts.
    distinct_texts = texts.join(first_docs.hint(join_hint), "doc_id").select(
        "doc_id", "text"
    )
    candidates = _with_shared_keys(
        distinct_texts, length, _find_hot_keys(texts, length)
    )
    segments = texts.join(candidates.hint(join_hint), "doc_id").mapInArrow(
        lambda batches: _fetch_segments(batches, length), _SEGMENT_SCHEMA
    )
    spans = collect_list(struct("start", "end")).alias("repeats")
    duplicate_spans = (
        _find_duplicate_spans(segments, length).groupBy("doc_id").agg(spans)
    )
    dedup_results = first_docs.join(duplicate_spans, "doc_id", "left").hint(join_hint)
    return texts.join(dedup_results, "doc_id", "left").mapInArrow(
        lambda batches: _remove_repeated_spans(batches, length), _CLEANED_SCHEMA
    )


def _find_hot_keys(texts: DataFrame, length: int) -> np.ndarray:
    block_starts = sequence(lit(1), F.length("text") + 1, lit(_BLOCK_BYTES))
    sampled_starts = F.filter(
        block_starts, lambda start: uniform("doc_id", start) < _SAMPLED_SHARE
    )
    blocks = transform(
        sampled_starts,
        lambda start: substring("text", start, _BLOCK_BYTES + length - 1),
    )
    sample = checkpoint_to_parquet(texts.select(explode(blocks).alias("text")))
    hot_keys = np.zeros(0, dtype=np.int64)

    def hash_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = PowerCache()
        for docs in rebatch_by_text_size(batches):
            data, offsets = utf8_bytes(docs["text"])
            segments = segment_texts(data, offsets, length, hot_keys, powers)
            hashes = HashedText(data, powers).hashes(
                segments.start, segments.windows + length - 1
            )
            yield pa.record_batch(
                {"key": segments.key, "content": hashes.view(np.int64)}
            )

    for _ in key_widths(length)[1:]:
        distinct_segments = sample.mapInArrow(
            hash_segments, "key long, content long"
        ).distinct()
        hot_key_counts = (
            distinct_segments.groupBy("key").count().filter(col("count") >= _CROWD)
        )
        keys = collect_top_n(hot_key_counts, MAX_HOT_KEYS, desc("count"), "key")[
            "key"
        ].to_numpy()
        if not len(keys):
            break
        hot_keys = np.union1d(hot_keys, keys)
    return hot_keys


def _with_shared_keys(texts: DataFrame, length: int, hot_keys: np.ndarray) -> DataFrame:
    """Collect each document's segments whose key occurs more than once into ``wanted``."""
    hot_keys_bc = texts.sparkSession.sparkContext.broadcast(hot_keys)

    def extract_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = PowerCache()
        for docs in rebatch_by_text_size(batches, _BATCH_BYTES):
            data, offsets = utf8_bytes(docs["text"])
            segments = segment_texts(data, offsets, length, hot_keys_bc.value, powers)
            doc_idx = np.searchsorted(offsets, segments.start, side="right") - 1
            positions = _pack_segment_position(
                segments.start - offsets[doc_idx],
                segments.windows,
                segments.anchor - segments.start,
            )
            keys, inverse, counts = np.unique(
                segments.key, return_inverse=True, return_counts=True
            )
            # A key repeated within this batch needs no global count. Salt its rows to avoid skew,
            # and emit one unsalted placeholder so occurrences in other batches count as shared.
            salt = np.where(counts[inverse] > 1, segments.start + 1, 0)
            doc_ids = docs["doc_id"].take(doc_idx)
            yield pa.record_batch(
                {
                    "key": segments.key,
                    "salt": salt,
                    "doc_id": doc_ids,
                    "place": positions,
                }
            )
            keys = keys[counts > 1]
            salt = np.zeros_like(keys)
            nulls = pa.nulls(len(keys), pa.int64())
            yield pa.record_batch(
                {"key": keys, "salt": salt, "doc_id": nulls, "place": nulls}
            )

    keys = texts.mapInArrow(
        extract_keys, "key long, salt long, doc_id long, place long"
    )
    key_counts = keys.withColumn(
        "holders", count("*").over(Window.partitionBy("key", "salt"))
    )
    shared_keys = key_counts.filter("doc_id is not null and (salt != 0 or holders > 1)")
    return shared_keys.groupBy("doc_id").agg(
        collect_list(struct("key", "place")).alias("wanted")
    )


def _pack_segment_position(
    start: np.ndarray, windows: np.ndarray, offset: np.ndarray
) -> np.ndarray:
    """Pack three fields into one integer, since the largest shuffle has one row per segment."""
    return (start * MAX_OFFSETS + windows - 1) * MAX_OFFSETS + offset


def _unpack_segment_position(
    place: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    quotient, offset = np.divmod(place, MAX_OFFSETS)
    return quotient // MAX_OFFSETS, quotient % MAX_OFFSETS + 1, offset


def _fetch_segments(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    max_size = length + MAX_OFFSETS - 1
    for docs in rebatch_by_text_size(batches, _BATCH_BYTES):
        data, offsets = utf8_bytes(docs["text"])
        padded = sliding_window_view(
            np.append(data, np.zeros(max_size, np.uint8)), max_size
        )
        candidates = docs["wanted"].flatten()
        doc_idx = group_indices(list_sizes(docs["wanted"]))
        for chunk_start in range(0, len(doc_idx), _BATCH_SEGMENTS):
            chunk = slice(chunk_start, chunk_start + _BATCH_SEGMENTS)
            start, windows, anchor_offset = _unpack_segment_position(
                candidates[chunk].field("place").to_numpy()
            )
            sizes = windows + length - 1
            segment_bytes = padded[offsets[doc_idx[chunk]] + start][
                np.arange(max_size) < sizes[:, None]
            ]
            columns = {
                "key": candidates[chunk].field("key"),
                "doc_id": docs["doc_id"].take(doc_idx[chunk]),
            }
            columns |= {"start": start, "windows": windows, "offset": anchor_offset}
            segments = pa.record_batch(
                columns
                | {"bytes": to_binary_array(segment_bytes, counts_to_offsets(sizes))}
            )
            yield from _collapse_duplicate_segments(segments)


def _collapse_duplicate_segments(segments: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield the distinct segments, then their duplicates with null bytes and salted keys."""
    distinct, duplicates = _split_duplicate_segments(segments)
    yield distinct
    salted_keys = pc.bit_wise_xor(duplicates["doc_id"], duplicates["key"])
    duplicates = duplicates.set_column(0, "key", salted_keys).drop_columns("bytes")
    yield duplicates.append_column("bytes", pa.nulls(len(duplicates), pa.binary()))


def _find_duplicate_spans(segments: DataFrame, length: int) -> DataFrame:
    """Find duplicate spans per key, first counting segments to detect oversized keys.

    Segments of oversized keys are exploded into windows and re-keyed by content hash, so each new
    key holds only copies of a single window.
    """
    segment_count = count("bytes").over(Window.partitionBy("key"))
    flagged = segments.withColumn("is_large", segment_count > SEGMENTS_PER_SORT)
    regular, oversized = (
        flagged.filter(condition).drop("is_large")
        for condition in ("not is_large", "is_large")
    )
    window_expr = f"substring(bytes, int(step) + 1, {length})"
    exploded_windows = (
        oversized.mapInArrow(
            lambda batches: chain.from_iterable(
                map(_collapse_duplicate_segments, batches)
            ),
            _SEGMENT_SCHEMA,
        )
        .selectExpr(
            "*", "explode(sequence(0, if(bytes is null, 0, windows - 1))) as step"
        )
        .selectExpr(
            f"if(bytes is null, key, xxhash64({window_expr})) as key",
            "doc_id",
            "start + step as start",
            "if(bytes is null, windows, 1) as windows",
            "0L as offset",
            f"{window_expr} as bytes",
        )
    )

    def sort_and_scan(partitioned: DataFrame) -> DataFrame:
        return partitioned.sortWithinPartitions("key").mapInArrow(
            lambda batches: _scan_sorted_segments(batches, length),
            "doc_id long, start long, end long",
        )

    return sort_and_scan(regular).union(
        sort_and_scan(exploded_windows.repartition("key"))
    )


def _split_duplicate_segments(
    segments: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Sort segments by key and position, and split them into first occurrences and duplicates."""
    segments = segments.sort_by(
        [(name, "ascending") for name in ("key", "doc_id", "start")]
    )
    # Dictionary codes are assigned in order of first appearance.
    codes = segments["bytes"].dictionary_encode().indices.fill_null(-1).to_numpy()
    is_first = codes > np.maximum.accumulate(np.append(-1, codes))[:-1]
    return segments.filter(is_first), segments.filter(~is_first)


def _scan_sorted_segments(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Scan key-sorted segments for duplicates, buffering the last key as it may span batches."""
    powers, pending = PowerCache(), []
    for batch in batches:
        distinct, duplicates = _split_duplicate_segments(
            pa.concat_batches([*pending, batch])
        )
        doc_ids, start, windows = (
            duplicates[name].to_numpy() for name in ("doc_id", "start", "windows")
        )
        yield _ranges_to_spans(doc_ids, start, start + windows, length)
        last_key_start = int(
            np.searchsorted(distinct["key"].to_numpy(), batch["key"][-1].as_py())
        )
        yield _find_duplicate_windows(distinct[:last_key_start], length, powers)
        pending = [distinct[last_key_start:]]
    yield from (
        _find_duplicate_windows(remaining, length, powers) for remaining in pending
    )


def _find_duplicate_windows(
    segments: pa.RecordBatch, length: int, powers: PowerCache
) -> pa.RecordBatch:
    _, key_counts = runs(segments["key"].to_numpy())
    segments = segments.filter(np.repeat(key_counts > 1, key_counts))
    data, offsets = utf8_bytes(segments["bytes"])
    doc_ids, start, windows, anchor_offset = (
        segments[name].to_numpy() for name in ("doc_id", "start", "windows", "offset")
    )
    segment_idx = group_indices(windows)
    window_idx = positions_in_group(windows)
    # Equal windows share a key and anchor offset. Both sorts are stable, so the earliest is first.
    bucket = (group_indices(key_counts[key_counts > 1]) * MAX_OFFSETS + anchor_offset)[
        segment_idx
    ] - window_idx
    bucket_order = np.argsort(bucket, kind="stable")
    suffixes = (offsets[segment_idx] + window_idx)[bucket_order]
    order, lcp = sort_suffixes(
        HashedText(data, powers), suffixes, bucket[bucket_order], length
    )

    is_duplicate = np.zeros(len(segment_idx), dtype=bool)
    is_duplicate[bucket_order[order]] = lcp == length
    segment_idx = segment_idx[is_duplicate]
    window_idx = window_idx[is_duplicate]
    return _ranges_to_spans(
        doc_ids[segment_idx],
        start[segment_idx] + window_idx,
        start[segment_idx] + window_idx + 1,
        length,
    )


def _ranges_to_spans(
    doc_ids: np.ndarray, first: np.ndarray, after: np.ndarray, length: int
) -> pa.RecordBatch:
    """Convert window ranges ``[first, after)`` to byte spans, merging back-to-back ranges."""
    is_boundary = np.ones(len(doc_ids) + 1, dtype=bool)
    is_boundary[1:-1] = (doc_ids[1:] != doc_ids[:-1]) | (first[1:] != after[:-1])
    start = first[is_boundary[:-1]]
    end = after[is_boundary[1:]] + length - 1
    return pa.record_batch(
        {"doc_id": doc_ids[is_boundary[:-1]], "start": start, "end": end}
    )


def _remove_repeated_spans(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for docs in rebatch_by_text_size(batches):
        data, offsets = utf8_bytes(docs["text"])
        sizes = np.diff(offsets)
        duplicate_spans = docs["repeats"].flatten()
        is_duplicate_doc = docs["is_first"].is_null().to_numpy(zero_copy_only=False) & (
            sizes >= length
        )
        doc_starts = np.repeat(offsets[:-1], list_sizes(docs["repeats"]))
        coverage_deltas = np.zeros(len(data) + 1, dtype=np.int32)
        for field, doc_bounds, delta in (
            ("start", offsets[:-1], 1),
            ("end", offsets[1:], -1),
        ):
            positions = np.append(
                duplicate_spans.field(field).to_numpy() + doc_starts,
                doc_bounds[is_duplicate_doc],
            )
            np.add.at(coverage_deltas, positions, np.int32(delta))
        is_removed = coverage_deltas.cumsum(dtype=np.int32)[:-1] > 0

        starts, ends, counts = find_true_runs(is_removed, offsets)
        doc_starts = np.repeat(offsets[:-1], counts)
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], names=["start", "end"]
        )
        kept_bytes = to_binary_array(
            data[~is_removed],
            offsets - counts_to_offsets(ends - starts)[counts_to_offsets(counts)],
        )
        removed_spans = to_list_array(spans, counts)
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "n_bytes": sizes,
                "removed": removed_spans,
                "kept": kept_bytes,
            }
        )
