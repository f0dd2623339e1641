"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import os
from collections.abc import Iterator
from functools import reduce
from itertools import chain
from operator import or_
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from milepost.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    list_sizes,
    to_list_array,
    group_indices,
    positions_in_group,
    iter_chunk_slices,
    utf8_bytes,
)

MAX_CACHE_BYTES = 48 << 20

_BATCH_BYTES = 1 << 22
_ENCODED_BYTES = 1 << 19
_PROBE_TEXT = (
    "It's  a\ttest:\n\nTwo lines, 12 345 words... — très bien . Oui!! No?, 日本 語 "
)


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, separator: int = 0
) -> DataFrame:
    """Tokenize each text, append ``separator`` and split the ids into chunks of up to ``capacity``.

    Returns ``doc_id``, the zero-based chunk index ``piece``, ``start``, ``length`` and ``ids``
    packed as little-endian uint32. Null or empty text produces one chunk containing only the
    separator. Every row is treated as a document, including duplicates and rows with a null id.

    The ``tokenizers`` file is read on the driver and broadcast, so executors need no local copy.
    """
    worker_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so the encoder's word cache is reused too.
        state = worker_state.value
        if "encoder" not in state:
            state["encoder"] = _CachingEncoder(state["definition"])
        for batch in batches:
            for row_slice in iter_chunk_slices(batch["text"], _BATCH_BYTES):
                ids, counts = state["encoder"].encode(
                    batch["text"][row_slice].fill_null("")
                )
                ids = np.insert(ids, counts_to_offsets(counts)[1:], separator).astype(
                    "<u4", copy=False
                )
                yield _build_chunks(
                    batch["doc_id"][row_slice], ids, counts + 1, capacity
                )

    texts = docs.select(col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def _build_chunks(
    doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray, capacity: int
) -> pa.RecordBatch:
    n_chunks = -(-counts // capacity)
    doc_idx = group_indices(n_chunks)
    chunk_idx = positions_in_group(n_chunks)
    lengths = np.minimum(counts[doc_idx] - chunk_idx * capacity, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": chunk_idx.astype(np.int32),
            "start": chunk_idx * capacity,
            "length": lengths,
            "ids": to_binary_array(
                ids.view(np.uint8), ids.itemsize * counts_to_offsets(lengths)
            ),
        }
    )


def _words(texts: pa.Array) -> pa.ListArray:
    """Split on whitespace, and between an ASCII letter and trailing punctuation (``.,!?``)."""
    data, offsets = utf8_bytes(texts)
    punct_pos = np.flatnonzero(reduce(or_, (data[1:] == char for char in b".,!?"))) + 1
    prev_char = data[punct_pos - 1] | 0x20
    punct_pos = punct_pos[(prev_char >= ord("a")) & (prev_char <= ord("z"))]
    spaced = to_binary_array(
        np.insert(data, punct_pos, ord(" ")),
        offsets + np.searchsorted(punct_pos, offsets),
    )
    return pc.ascii_split_whitespace(spaced.view(pa.string()))


class _CachingEncoder:
    """Tokenizer wrapper that caches token ids so each distinct word is encoded once.

    Falls back to encoding whole texts unless the tokenizer treats whitespace only as a separator.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        probe = pa.array([_PROBE_TEXT])
        full_text_ids = self._ids(probe)
        per_word_ids = self._ids(_words(probe).flatten())
        self._drops_white_space = full_text_ids.flatten().equals(per_word_ids.flatten())
        self._cache: list[tuple[pa.Array, pa.ListArray]] = []
        self._cache_bytes = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if not self._drops_white_space:
            encoded = self._ids(texts)
            return encoded.flatten().to_numpy(), list_sizes(encoded).astype(np.int64)
        word_lists = _words(texts)
        words = word_lists.flatten().dictionary_encode()
        encoded = self._cached_ids(words.dictionary).take(words.indices)
        text_offsets = counts_to_offsets(list_sizes(encoded))[
            counts_to_offsets(list_sizes(word_lists))
        ]
        return encoded.flatten().to_numpy(), np.diff(text_offsets)

    def _cached_ids(self, words: pa.Array) -> pa.ListArray:
        cached_words = pa.chunked_array([keys for keys, _ in self._cache], words.type)
        cached_ids = pa.chunked_array(
            [ids for _, ids in self._cache], pa.list_(pa.uint32())
        )
        matches = pc.index_in(cached_words, words)
        hits = matches.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        new_words = words.take(misses)
        new_ids = self._ids(new_words)
        if len(new_words) and self._cache_bytes < MAX_CACHE_BYTES:
            self._cache.append((new_words, new_ids))
            self._cache_bytes += new_words.nbytes + new_ids.nbytes
        ids = pa.concat_arrays([*cached_ids.filter(matches.is_valid()).chunks, new_ids])
        return ids.take(np.argsort(np.append(hits, misses)))

    def _ids(self, texts: pa.Array) -> pa.ListArray:
        ids, counts = [np.zeros(0, dtype=np.uint32)], []
        for row_slice in iter_chunk_slices(texts, _ENCODED_BYTES):
            batch = texts[row_slice].to_numpy(zero_copy_only=False).tolist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_lists = (encoding.ids for encoding in encodings)
            ids.append(np.fromiter(chain.from_iterable(id_lists), np.uint32))
            counts += map(len, encodings)
        return to_list_array(np.concatenate(ids), np.array(counts, dtype=np.int64))
