"""Test top-k search and near-duplicate vector detection against all-pairs references."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from milepost.llm.embedding_dedup import _assign_tiles, find_near_duplicate_vectors
from milepost.llm.queries import embedding_classes, exact_top_k, get_reference_sql
from milepost.llm.search import quantize, top_k
from tests.llm.corpus import (
    query_duckdb,
    make_embeddings,
    collect_sorted,
    reference_components,
)

INVALID_VECTORS = [None, [1.0, None], [math.nan, 1.0], [1.0, -math.inf]]


def reference_top_k(vectors: dict[int, list], k: int) -> list[tuple]:
    quantized = {
        n: [math.floor(256 * x) for x in vector] for n, vector in vectors.items()
    }
    results = []
    for query_id, query in quantized.items():
        dot_products = {
            n: sum(map(int.__mul__, query, quantized[n]))
            for n in quantized
            if n != query_id
        }
        scores = {
            n: max(-(2**63), min(score, 2**63 - 1)) for n, score in dot_products.items()
        }
        top_ids = sorted(scores, key=lambda n: (-scores[n], n))[:k]
        results += [(query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, 1)]
    return sorted(results)


def reference_similarity_clusters(
    vectors: dict[int, np.ndarray], threshold: float
) -> list[tuple]:
    ids = list(vectors)
    matrix = np.array(list(vectors.values()))
    norms = np.linalg.norm(matrix, axis=1)
    adjacency = matrix @ matrix.T / np.outer(norms, norms) >= threshold
    np.fill_diagonal(adjacency, False)
    component = reference_components(
        ids, [(ids[a], ids[b]) for a, b in zip(*adjacency.nonzero())]
    )
    return sorted(
        (n, row.sum(), component[n], component[n] == n)
        for n, row in zip(ids, adjacency)
    )


@pytest.mark.parametrize("entries_per_task", [1_000_000, 400])
def test_search_matches_brute_force(spark, entries_per_task):
    rng = np.random.default_rng(1)
    sparse = rng.normal(size=(120, 40)) * (
        rng.random((120, 40)) < np.linspace(0.02, 0.9, 40)
    )
    rows = [
        *sparse.tolist(),
        *[sparse[0].tolist()] * 12,
        [0.0] * 40,
        [],
        [-0.001],
        [3e3, -2e4],
    ]
    vectors = dict(zip(rng.permutation(500).tolist(), rows))
    invalid_rows = [(1_000 + n, vector) for n, vector in enumerate(INVALID_VECTORS)]
    null_and_duplicate_id_rows = [(None, [1.0]), *list(vectors.items())[:3]]
    quantized = quantize(
        make_embeddings(
            spark, [*vectors.items(), *invalid_rows, *null_and_duplicate_id_rows]
        )
    )
    actual = top_k(quantized, quantized, 5, entries_per_task)
    assert collect_sorted(actual) == reference_top_k(vectors, 5)


def test_returns_all_candidates_when_fewer_than_k_and_clamps_overflow(spark):
    vectors = {1: [1e12, 1.0], 2: [1e12, -1.0], 3: [-1e12, 0.5], 4: [0.0, 2.0]}
    quantized = quantize(make_embeddings(spark, vectors.items()))
    assert collect_sorted(top_k(quantized, quantized)) == reference_top_k(vectors, 5)


def test_search_query_matches_reference_sql(spark, large_fleet):
    expected = query_duckdb(large_fleet, get_reference_sql("exact_top_k"))
    assert collect_sorted(exact_top_k(spark, large_fleet)) == expected


@pytest.mark.parametrize(
    "width, numbers_per_block", [(24, 2_000_000), (24, 4_000), (3, 300)]
)
def test_clusters_match_brute_force(spark, width, numbers_per_block):
    rng = np.random.default_rng(2)
    centers = rng.normal(size=(700, width)) * np.linspace(3, 0.5, width)
    neighbors = centers[rng.integers(0, 60, 300)] + rng.normal(size=(300, width)) * 0.45
    dense_cluster = centers[0] + rng.normal(size=(300, width)) * 0.01
    matrix = np.vstack(
        [
            centers,
            neighbors,
            dense_cluster,
            np.tile(centers[1], (50, 1)),
            centers[:5] * 1e6,
        ]
    )
    vectors = dict(zip(rng.permutation(5_000).tolist(), matrix))
    embeddings = make_embeddings(
        spark, [(n, vector.tolist()) for n, vector in vectors.items()]
    )
    actual = find_near_duplicate_vectors(embeddings, 0.95, numbers_per_block)
    assert collect_sorted(actual) == reference_similarity_clusters(vectors, 0.95)


def test_threshold_is_precise_and_invalid_or_zero_vectors_are_singletons(spark):
    def make_unit_vector(cosine: float, sign: int) -> list[float]:
        return [cosine, sign * math.sqrt(1 - cosine**2), 0.0]

    rows = [
        (1, [1e200]),
        (2, make_unit_vector(0.95 + 1e-12, 1)),
        (3, make_unit_vector(0.95 - 1e-12, -1)),
        (1, [1e200]),
    ]
    singletons = dict(enumerate([*INVALID_VECTORS, [], [0.0, 0.0]] * 2, 10))
    actual = find_near_duplicate_vectors(
        make_embeddings(spark, [*rows, (None, [1.0]), *singletons.items()])
    )
    expected_cluster = [(1, 1, 1, True), (2, 1, 1, False)]
    assert collect_sorted(actual) == expected_cluster + [
        (n, 0, n, True) for n in (3, *singletons)
    ]


def test_prunes_tiles_for_blocks_far_apart_on_first_axis(spark):
    angles = np.linspace(0, math.pi, 400)
    embeddings = make_embeddings(
        spark, [(n, [math.cos(a), math.sin(a)]) for n, a in enumerate(angles)]
    )
    distinct = embeddings.selectExpr("vec_id as node", "1L as copies", "embedding")
    tiles = (
        _assign_tiles(distinct, np.array([1.0, 0.0]), 0.95, 20)
        .groupBy("first", "second")
        .count()
    )
    assert tiles.count() < 20 * 21 / 2 / 2
    assert max(row["count"] for row in tiles.collect()) < 60


def test_empty_tables(spark):
    empty_df = make_embeddings(spark, [])
    assert collect_sorted(find_near_duplicate_vectors(empty_df)) == []
    assert collect_sorted(top_k(quantize(empty_df), quantize(empty_df))) == []


def test_cluster_query_matches_brute_force_on_injected_near_duplicates(
    spark, fleet, tmp_path
):
    table = pq.read_table(f"{fleet}/embeddings.parquet")
    rng = np.random.default_rng(9)
    vectors = {row["vec_id"]: np.array(row["embedding"]) for row in table.to_pylist()}
    for vec_id, vector in list(vectors.items())[:60]:
        vectors[-1 - vec_id] = vector + rng.normal(0, 0.32 * vector.std(), len(vector))
    embeddings = make_embeddings(
        spark, [(vec_id, vector.tolist()) for vec_id, vector in vectors.items()]
    )
    embeddings.write.parquet(str(tmp_path / "embeddings.parquet"))
    actual = collect_sorted(embedding_classes(spark, str(tmp_path)))
    assert actual == sorted(reference_similarity_clusters(vectors, 0.95))
    assert 0 < sum(n_links > 0 for vec_id, n_links, *_ in actual if vec_id < 0) < 60
