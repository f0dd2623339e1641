"""Tests for the grouped prefix-filter join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest

from milepost.llm import frames, jaccard, shingles
from milepost.llm.jaccard import (
    count_links,
    drop_near_duplicates,
    find_near_duplicate_documents,
    similarity_join,
)
from milepost.llm.queries import jaccard_classes, get_reference_sql
from tests.llm.corpus import (
    make_documents,
    query_duckdb,
    generate_text,
    collect_sorted,
    reference_components,
)


def build_shingle_sets(texts: dict[int, str | None], width: int) -> dict[int, set]:
    sets = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, min(len(words), 1)))
        sets[doc_id] = {tuple(words[start : start + width]) for start in starts}
    return sets


def find_similar_pairs(sets: dict[int, set], percent: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(sorted(sets), 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]


def reference_jaccard_clusters(
    texts: dict[int, str | None], width: int = 5, percent: int = 80
) -> list[tuple]:
    sets = build_shingle_sets(texts, width)
    components = reference_components(sets, find_similar_pairs(sets, percent))
    return sorted((doc_id, len(sets[doc_id]), components[doc_id]) for doc_id in sets)


def assert_join_matches_reference(
    spark, texts: dict, width: int = 5, percent: int = 80
) -> None:
    sets = build_shingle_sets(texts, width)
    pairs = find_similar_pairs(sets, percent)
    duplicate_ids = {b for a, b in pairs if sets[a] == sets[b]}
    degrees = Counter(doc_id for pair in pairs for doc_id in pair)
    rows = [*texts.items(), *[*texts.items()][:3], (None, "no id")]
    result = similarity_join(make_documents(spark, rows), width, percent)
    assert collect_sorted(result.pairs) == [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in pairs
        if not {a, b} & duplicate_ids
    ]
    assert collect_sorted(count_links(result)) == [
        (doc_id, size, degrees[doc_id], component)
        for doc_id, size, component in reference_jaccard_clusters(texts, width, percent)
    ]


def numbered(start: int, stop: int) -> str:
    return " ".join(f"w{n}" for n in range(start, stop))


def edited(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def make_edge_case_texts() -> dict[int, str | None]:
    rng = random.Random(1)
    long_text = generate_text(rng, 120_000)
    base = generate_text(rng, 120)
    texts = [
        None,
        None,
        "",
        "",
        " \t\n",
        "One",
        "one",
        "ONE\x0b",
        "a b",
        "b a",
        "É x",
        "é x",
    ]
    texts += [
        "a\xa0b",
        "a b c d e",
        "a b c d e f",
        "go " * 50,
        "go " * 5,
        "go " * 4,
        "x" * 3_000,
    ]
    # Pairs exactly at and just below the threshold, then a transitive chain with dissimilar ends.
    texts += [numbered(0, 104), numbered(0, 84), numbered(200, 304), numbered(200, 283)]
    texts += [numbered(1_000 + 10 * step, 1_104 + 10 * step) for step in range(15)]
    texts += [edited(rng, base, rng.randint(0, 4)) for _ in range(60)]
    texts += [long_text, edited(rng, long_text, 300), long_text[:400_000]]
    return dict(zip(rng.sample(range(-100, 10**12), len(texts)), texts))


def test_edge_case_clusters_match_brute_force(spark):
    texts = make_edge_case_texts()
    assert collect_sorted(
        find_near_duplicate_documents(make_documents(spark, texts.items()))
    ) == reference_jaccard_clusters(texts)


def test_join_finds_and_counts_all_pairs_for_edge_cases(spark):
    assert_join_matches_reference(spark, make_edge_case_texts())


@pytest.mark.parametrize("percent", [60, 80, 100])
def test_join_finds_pairs_across_blocks_within_a_group(spark, monkeypatch, percent):
    monkeypatch.setattr(jaccard, "_BLOCK", 3)
    rng = random.Random(percent)
    texts = {
        n: " ".join(rng.sample("abcdefghijkl", rng.randint(3, 10))) for n in range(300)
    }
    assert_join_matches_reference(spark, texts, 1, percent)


def test_heterogeneous_groups_and_long_posting_lists_match_brute_force(
    spark, monkeypatch
):
    """Tiny sets from a small vocabulary share prefixes by chance, so pivots resolve few pairs."""
    monkeypatch.setattr(jaccard, "_BLOCK", 4)
    monkeypatch.setattr(jaccard, "_PAIRS_PER_POSTING", 0)
    monkeypatch.setattr(jaccard, "_SHINGLES_PER_BATCH", 100)
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    rng = random.Random(2)
    texts = {
        n: " ".join(rng.sample("abcdefghijklmn", rng.randint(3, 9))) for n in range(300)
    }
    result = find_near_duplicate_documents(
        make_documents(spark, texts.items()), width=1
    )
    assert collect_sorted(result) == reference_jaccard_clusters(texts, width=1)


def test_heterogeneous_group_matches_singleton_on_first_token(spark, monkeypatch):
    """Documents 1 and 3 are exactly at the threshold, so the pair is pruned at any later token."""
    monkeypatch.setattr(shingles, "MAX_FREQUENT", 0)
    texts = {1: numbered(0, 84), 2: numbered(0, 83) + " other", 3: numbered(0, 104)}
    docs = make_documents(spark, texts.items())
    groups = dict(
        collect_sorted(
            shingles.build_set_prefixes(docs, 5, 80).select("doc_id", "group_key")
        )
    )
    assert groups[1] == groups[2] != groups[3]
    assert collect_sorted(
        find_near_duplicate_documents(docs)
    ) == reference_jaccard_clusters(texts)
    assert_join_matches_reference(spark, texts)


def test_large_cluster_avoids_all_pairs_verification(spark, monkeypatch):
    verified_counts = []
    original_verify = jaccard._GroupJoin._verified

    def count_and_verify(join, pairs):
        verified_counts.append(pairs.count())
        return original_verify(join, pairs)

    monkeypatch.setattr(jaccard._GroupJoin, "_verified", count_and_verify)
    rng = random.Random(3)
    base = generate_text(rng, 150)
    docs = make_documents(spark, [(n, edited(rng, base, n % 2)) for n in range(3_000)])
    assert {
        row.component_id for row in find_near_duplicate_documents(docs).collect()
    } == {0}
    assert sum(verified_counts) < 3_000


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = numbered(0, 50)
    rows = [
        (5, text),
        *[(3, text + " more")] * 2,
        (None, "no id"),
        (8, None),
        (9, None),
    ]
    docs = (
        make_documents(spark, rows)
        .select("lang", "*")
        .toDF("first", *make_documents(spark, []).columns)
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted(deduplicated) == collect_sorted(
        docs.filter("doc_id in (3, 8, 9)").distinct()
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted(find_near_duplicate_documents(make_documents(spark, []))) == []
    )
    assert collect_sorted(count_links(similarity_join(make_documents(spark, [])))) == []


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError):
        find_near_duplicate_documents(make_documents(spark, []), percent=0)


def test_query_matches_reference_sql(spark, fleet):
    expected = query_duckdb(fleet, get_reference_sql("jaccard_classes"))
    assert collect_sorted(jaccard_classes(spark, fleet)) == expected
