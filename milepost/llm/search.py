"""Exact top-k inner product search with term-at-a-time scoring.

Queries are partitioned into blocks and candidates into shards. Each (block, shard) pair runs in one
task of bounded size, so neither side is broadcast. The task builds an inverted index of its shard,
accumulates the postings of each query term into dense score arrays, and selects the top k with a
partial sort. Spark then merges the per-shard results.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from milepost.llm.arrays import list_sizes, group_indices, positions_in_group, runs
from milepost.llm.frames import get_parallelism, deduplicate_by_id
from milepost.llm.vectors import is_finite
from milepost.session import checkpoint_to_parquet

ENTRIES_PER_TASK = 1_000_000

# Number of scores accumulated at once; they should fit in the CPU cache.
_MAX_SCORE_MATRIX_CELLS = 1 << 16
# A posting list that covers at least this fraction of a shard is stored as a dense array.
_DENSE_POSTING_LIST_RATIO = 1 / 8
_INT64_INFO = np.iinfo(np.int64)
_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantize(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each ``embedding`` to sparse ``terms`` and ``weights`` using ``floor(scale * x)``.

    Vectors that are null, contain null or non-finite components, or have a null id are dropped.
    Rows that share an id are deduplicated by keeping the greatest vector. Dimensions may differ: a
    shorter vector simply has fewer terms.
    """
    valid_vectors = vectors.select(col("vec_id").cast("long"), "embedding").where(
        is_finite("embedding")
    )
    dense = transform("embedding", lambda x: floor(x.cast("double") * scale))
    terms = transform("dense", lambda weight, term: when(weight != 0, term))
    quantized = deduplicate_by_id(valid_vectors, "vec_id", "embedding").select(
        "vec_id", dense.alias("dense")
    )
    return checkpoint_to_parquet(
        quantized.select(
            "vec_id",
            array_compact(terms).alias("terms"),
            array_remove("dense", 0).alias("weights"),
        )
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    entries_per_task: int = ENTRIES_PER_TASK,
) -> DataFrame:
    """Return each query's top ``k`` hits: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs use the format produced by :func:`quantize`: a unique ``vec_id``, distinct integer
    ``terms`` and their integer ``weights``. A query never matches its own id. Ties go to the
    smaller id, and candidates that share no term with the query score 0. Scores are clamped to the
    int64 range.
    """
    n_blocks = _count_partitions(queries, entries_per_task)
    n_shards = max(
        _count_partitions(candidates, entries_per_task),
        math.ceil(get_parallelism(candidates) / n_blocks),
    )
    query_groups = _partition_and_replicate(
        queries, "block", n_blocks, "shard", n_shards
    ).groupBy("block", "shard")
    candidate_groups = _partition_and_replicate(
        candidates, "shard", n_shards, "block", n_blocks
    ).groupBy("block", "shard")

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        hit_batches = (
            _search_shard(block, shard.sort_by("vec_id"), k) if len(shard) else []
        )
        return pa.Table.from_batches(hit_batches, _HITS_SCHEMA).combine_chunks()

    hits = query_groups.cogroup(candidate_groups).applyInArrow(
        search_shard, from_arrow_schema(_HITS_SCHEMA)
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _count_partitions(vectors: DataFrame, entries_per_task: int) -> int:
    n_entries = vectors.agg(F.sum(F.size("terms") + 1)).first()[0]
    return math.ceil((n_entries or 1) / entries_per_task)


def _partition_and_replicate(
    vectors: DataFrame,
    partition_col: str,
    n_partitions: int,
    replica_col: str,
    n_replicas: int,
) -> DataFrame:
    return vectors.select(
        "vec_id",
        "terms",
        "weights",
        pmod(xxhash64("vec_id"), lit(n_partitions)).cast("int").alias(partition_col),
        explode(sequence(lit(0), lit(n_replicas - 1))).alias(replica_col),
    )


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> Iterator[pa.RecordBatch]:
    candidate_ids = shard["vec_id"].to_numpy()
    dtype = _select_score_dtype(block, shard)
    postings = {}
    for term, candidate_idx, weights in _iter_posting_lists(shard, dtype):
        if len(candidate_idx) >= _DENSE_POSTING_LIST_RATIO * len(candidate_ids):
            dense_weights = np.zeros(len(candidate_ids), dtype=dtype)
            dense_weights[candidate_idx] = weights
            candidate_idx, weights = None, dense_weights
        postings[term] = candidate_idx, weights

    for batch in block.to_batches(
        max(1, _MAX_SCORE_MATRIX_CELLS // len(candidate_ids))
    ):
        scores = np.zeros((len(batch), len(candidate_ids)), dtype=dtype)
        for term, query_idx, query_weights in _iter_posting_lists(batch, dtype):
            if term in postings:
                candidate_idx, weights = postings[term]
                score_idx = (
                    query_idx
                    if candidate_idx is None
                    else np.ix_(query_idx, candidate_idx)
                )
                scores[score_idx] += query_weights[:, None] * weights
        if dtype is object:
            scores = scores.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
        yield _select_top_k(scores, batch["vec_id"].to_numpy(), candidate_ids, k)


def _select_score_dtype(block: pa.Table, shard: pa.Table) -> type:
    """Return the narrowest integer dtype in which no weight or inner product can overflow."""
    upper_bound = int(list_sizes(block["terms"]).max(initial=1))
    for table in (block, shard):
        weights = pc.list_flatten(table["weights"]).to_numpy()
        upper_bound *= max(int(weights.max(initial=1)), -int(weights.min(initial=0)))
    return (
        np.int32
        if upper_bound < 1 << 31
        else np.int64 if upper_bound < 1 << 63 else object
    )


def _iter_posting_lists(
    vectors: pa.Table | pa.RecordBatch, dtype: type
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield a (term, row indices, weights) posting list for each term in the sparse vectors."""
    terms = pc.list_flatten(vectors["terms"]).to_numpy()
    order = np.argsort(terms, kind="stable")
    row_idx = group_indices(list_sizes(vectors["terms"]))[order]
    weights = pc.list_flatten(vectors["weights"]).to_numpy()[order].astype(dtype)
    for start, size in zip(*runs(terms[order])):
        yield terms[order[start]], row_idx[start : start + size], weights[
            start : start + size
        ]


def _select_top_k(
    scores: np.ndarray, query_ids: np.ndarray, candidate_ids: np.ndarray, k: int
) -> pa.RecordBatch:
    """Return the top ``k`` hits per query, preselecting ``k + 1`` in case one is a self-match."""
    kth = max(len(candidate_ids) - k - 1, 0)
    thresholds = np.partition(scores, kth, axis=1)[:, kth, None]
    query_idx, candidate_idx = np.nonzero(
        (scores >= thresholds) & (query_ids[:, None] != candidate_ids)
    )
    hit_scores = scores[query_idx, candidate_idx].astype(np.int64)
    top_idx = np.lexsort((candidate_idx, ~hit_scores, query_idx))[
        positions_in_group(runs(query_idx)[1]) < k
    ]
    return pa.record_batch(
        [
            query_ids[query_idx[top_idx]],
            candidate_ids[candidate_idx[top_idx]],
            hit_scores[top_idx],
        ],
        schema=_HITS_SCHEMA,
    )
