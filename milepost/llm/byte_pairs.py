"""Byte-level BPE encoding and decoding with a ranked vocabulary.

Both directions work row by row without a shuffle. Only the vocabulary is broadcast, and each worker
builds its lookup tables from it once.
"""

import base64
from collections.abc import Callable, Iterator, Mapping
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from milepost.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    list_sizes,
    to_list_array,
    iter_chunk_slices,
    runs,
    rebatch_by_text_size,
    utf8_bytes,
)
from milepost.llm.merging import BytePairMerger
from milepost.llm.pretokens import chunk_texts, pretokenize

Ranks = Mapping[bytes, int]

_ENCODE_BATCH_BYTES = 1 << 20
_DECODE_BATCH_IDS = 1 << 17


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` vocabulary file, which has one base64 token and its rank per line."""
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some byte")
    return ranks


def encode(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """Tokenize each row and return its ``doc_id`` and token ``ids``, matching tiktoken's output.

    Texts are pretokenized with :data:`milepost.llm.pretokens.SPLIT_PATTERN`. A pretoken in the
    vocabulary becomes a single token. Otherwise its lowest-ranked pair (leftmost on ties) is merged
    until no merges remain. There are no special tokens. Null or empty texts produce an empty list.
    Every row is encoded, including duplicates and rows with a null id. Texts and pretokens may be
    any length; long texts are encoded in chunks, so they need little more memory than their ids.
    """
    get_codec = _broadcast_codec(docs, ranks)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": get_codec().encode(batch["text"])}
            )

    texts = docs.select(col("doc_id").cast("long"), "text")
    return texts.mapInArrow(encode_batches, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` column, replacing any column of that name.

    The result is null if the list is null or contains a null or out-of-vocabulary id. The column
    is binary rather than string because a truncated list may end in the middle of a character.
    """
    get_codec = _broadcast_codec(encoded, ranks)

    @arrow_udf("binary")
    def decode_ids(ids: pa.Array) -> pa.Array:
        starts, _ = runs(counts_to_offsets(list_sizes(ids))[:-1] // _DECODE_BATCH_IDS)
        batch_ranges = pairwise([0, *starts[1:].tolist(), len(ids)])
        return pa.concat_arrays(
            [get_codec().decode(ids[start:end]) for start, end in batch_ranges]
        )

    return encoded.withColumn("decoded", decode_ids("ids"))


class _Codec:
    def __init__(self, ranks: Ranks):
        self._ranks = ranks
        id_to_token = {rank: token for token, rank in ranks.items()}
        # The entry after the last token is a null sentinel for unknown ids.
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 2)), pa.binary()
        )

    @cached_property
    def _merger(self) -> BytePairMerger:
        return BytePairMerger(self._ranks)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        chunks, counts = chunk_texts(texts, _ENCODE_BATCH_BYTES)
        encoded = [
            self._encode_at_once(chunks[batch])
            for batch in iter_chunk_slices(chunks, _ENCODE_BATCH_BYTES)
        ]
        return _concat_lists(pa.concat_arrays(encoded), counts)

    def _encode_at_once(self, texts: pa.Array) -> pa.ListArray:
        pretokens, counts = pretokenize(texts)
        pretokens = pretokens.dictionary_encode()
        vocab_ids = pc.index_in(pretokens.dictionary, self._tokens)
        tokens = to_list_array(
            vocab_ids.drop_null(),
            np.ones(len(vocab_ids) - vocab_ids.null_count, dtype=np.int64),
        )
        merged = self._merger.merge(pretokens.dictionary.filter(vocab_ids.is_null()))
        positions = np.argsort(pc.sort_indices(vocab_ids.is_null()).to_numpy())
        ids = pa.concat_arrays([tokens, merged]).take(
            positions[pretokens.indices.to_numpy()]
        )
        return _concat_lists(ids, counts)

    def decode(self, ids: pa.Array) -> pa.Array:
        offsets = counts_to_offsets(list_sizes(ids))
        flat_ids = ids.flatten().fill_null(-1).to_numpy().astype(np.uint64)
        tokens = self._tokens.take(
            flat_ids.clip(max=len(self._tokens) - 1, out=flat_ids)
        )
        unknown_idx = pc.indices_nonzero(tokens.is_null()).to_numpy().astype(np.int64)
        all_known = pa.array(np.diff(np.searchsorted(unknown_idx, offsets)) == 0)
        data, byte_offsets = utf8_bytes(tokens)
        decoded = to_binary_array(data, byte_offsets[offsets])
        return pc.if_else(pc.and_(ids.is_valid(), all_known), decoded, None)


def _concat_lists(ids: pa.ListArray, counts: np.ndarray) -> pa.ListArray:
    """Concatenate each group of consecutive lists, with group sizes given by ``counts``."""
    return to_list_array(
        ids.flatten(),
        np.diff(counts_to_offsets(list_sizes(ids))[counts_to_offsets(counts)]),
    )


def _broadcast_codec(df: DataFrame, ranks: Ranks) -> Callable[[], _Codec]:
    """Broadcast the vocabulary and return a getter that builds the codec once per worker.

    Workers keep broadcast values across tasks, so the codec is cached inside the broadcast value.
    """
    broadcast = df.sparkSession.sparkContext.broadcast({"ranks": dict(ranks)})

    def get_codec() -> _Codec:
        if "codec" not in broadcast.value:
            broadcast.value["codec"] = _Codec(broadcast.value["ranks"])
        return broadcast.value["codec"]

    return get_codec
