"""Tests for data mixing: per-source targets, repetition rates and sampling."""

from collections import Counter
from itertools import cycle

import pyarrow.parquet as pq
import pytest

from milepost.llm import frames
from milepost.llm.mixing import MixConfig, allocate_copies, mix
from milepost.llm.queries import source_mix
from tests.llm.corpus import make_documents, collect_sorted


def make_documents_with_sizes(spark, sizes: dict[str | None, int]):
    rows = [
        (n, "w " * size, None, source) for n, (source, size) in enumerate(sizes.items())
    ]
    return make_documents(spark, rows)


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    # The budget is 1,500. Weights by code point: B 3, a 1, é 2, 😀 3, null 1. B and 😀 are capped
    # first; their excess then brings é to its cap, and a and null split the remaining 680.
    sizes = {"a": 290, None: 300, "B": 10, "😀": 100, "é": 300}
    allocations = {
        row.source: row
        for row in allocate_copies(make_documents_with_sizes(spark, sizes)).collect()
    }
    targets = {"B": 20, "a": 340, "é": 600, "😀": 200, None: 340}
    assert {source: row.target for source, row in allocations.items()} == pytest.approx(
        targets
    )
    assert {source: row.source_size for source, row in allocations.items()} == sizes
    assert [allocations[source].copies for source in ("B", "é", "😀")] == [2, 2, 2]


def test_words_are_split_on_ascii_whitespace_only(spark):
    texts = [None, "", " \t\n\x0b\x0c\r", "a\xa0b c\x1cd", "w " * 300_000]
    rows = [
        *((n, text, None, "s") for n, text in enumerate(texts)),
        (9, None, None, "wordless"),
    ]
    allocations = collect_sorted(
        allocate_copies(make_documents(spark, rows)).select(
            "doc_id", "size", "target", "copies"
        )
    )
    assert [row[1] for row in allocations] == [0, 0, 0, 2, 300_000, 0]
    assert allocations[-1] == (9, 0, 0.0, 0)


def test_mix_approximates_targets_regardless_of_partitioning(spark, monkeypatch):
    rows = [
        (n, "w " * (1 + n % 7), None, "hot" if n % 4 else "rare") for n in range(6_000)
    ]
    rows += [rows[0], (None, "no id", None, "rare"), (-1, "left out", None, "unlisted")]
    config = MixConfig({"hot": 1, "rare": 1}, budget=0.9)
    allocations = allocate_copies(make_documents(spark, rows), config).collect()
    for source, expected_copies in (
        ("hot", {0, 1}),
        ("rare", {1, 2}),
        ("unlisted", {0}),
    ):
        source_rows = [row for row in allocations if row.source == source]
        assert {row.copies for row in source_rows} == expected_copies
        assert sum(row.size * row.copies for row in source_rows) == pytest.approx(
            source_rows[0].target, rel=0.04
        )

    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    docs = make_documents(spark, rows[::-1], partitions=7)
    mixed = mix(docs, config)
    assert mixed.dtypes == docs.dtypes and set(mixed.collect()) <= set(docs.collect())
    expected = Counter(row.doc_id for row in allocations for _ in range(row.copies))
    assert Counter(row.doc_id for row in mixed.collect()) == expected


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted(allocate_copies(make_documents(spark, []))) == []


def test_query_allocates_150_percent_of_corpus_size(spark, fleet):
    rows = source_mix(spark, fleet).collect()
    targets = {(row.source_size, row.target) for row in rows}
    budget = 1.5 * sum(row.size for row in rows)
    assert sum(target for _, target in targets) == pytest.approx(budget)
    assert sum(row.taken for row in rows) == pytest.approx(budget, rel=0.05)
    assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)


def test_query_matches_binary_search_reference(spark, fleet):
    docs = pq.read_table(f"{fleet}/documents.parquet").to_pylist()
    totals = Counter()
    sizes = {
        doc["doc_id"]: (doc["source"], len(doc["text"].encode().split()))
        for doc in docs
    }
    for source, size in sizes.values():
        totals[source] += size

    def compute_targets(scale: float) -> dict:
        return {
            s: min(2 * totals[s], w * scale)
            for s, w in zip(sorted(totals), cycle((3, 1, 2)))
        }

    scale, step = 0.0, 2.0 * totals.total()
    for _ in range(80):
        scale += step * (
            sum(compute_targets(scale + step).values()) <= 1.5 * totals.total()
        )
        step /= 2
    rows = source_mix(spark, fleet).collect()
    assert len(rows) == len(docs)
    for row in rows:
        source, size = sizes[row.doc_id]
        assert (row.size, row.source_size, row.taken) == (
            size,
            totals[source],
            size * row.copies,
        )
        assert row.target == pytest.approx(compute_targets(scale)[source])
        assert abs(row.copies - row.target / row.source_size) < 1
