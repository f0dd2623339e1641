"""Test exact substring deduplication against a brute-force sliding-window reference."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from milepost.llm import repeats
from milepost.llm.anchors import segment_texts
from milepost.llm.arrays import counts_to_offsets
from milepost.llm.queries import repeated_passages
from milepost.llm.repeats import remove_duplicate_substrings
from milepost.llm.suffix_sort import HASH_BASE, HashedText, PowerCache, sort_suffixes
from milepost.session import settings
from tests.llm.corpus import make_documents, generate_text, collect_sorted


def reference_remove_repeats(
    texts: dict[int, str | None], length: int
) -> dict[int, tuple]:
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data, spans = (texts[doc_id] or "").encode(), []
        for pos in range(len(data) - length + 1):
            if data[pos : pos + length] in seen:
                start = spans.pop()[0] if spans and pos <= spans[-1][1] else pos
                spans.append((start, pos + length))
            seen.add(data[pos : pos + length])
        bounds = [0, *(offset for span in spans for offset in span), len(data)]
        cleaned = b"".join(
            data[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )
        result[doc_id] = len(data), spans, cleaned
    return result


def collect_cleaned_docs(docs, length: int) -> dict[int, tuple]:
    rows = remove_duplicate_substrings(docs, length).collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {
        row.doc_id: (row.n_bytes, list(map(tuple, row.removed)), row.kept)
        for row in rows
    }


def make_edge_case_texts() -> dict[int, str | None]:
    rng = random.Random(1)
    passage = generate_text(rng, 80)
    other = generate_text(rng, 80)
    texts = [None, "", "short", "short", passage, passage, passage[:99], passage[:100]]
    texts += [
        passage[1:102],
        other[:150],
        other[150:],
        other,
        "a" * 5_000,
        "ab" * 300,
        "é日😀" * 90,
    ]
    texts += [
        generate_text(rng, 30) + passage[pos : pos + 140] + generate_text(rng, 9)
        for pos in range(40)
    ]
    texts += [passage[:pos] + "#" + passage[pos + 1 :] for pos in range(0, 400, 23)]
    long_text = generate_text(rng, 40_000)
    texts += [long_text, "é" + long_text[65_000:140_000] + "è" + long_text[-120:]]
    return dict(zip(rng.sample(range(-50, 10**12), len(texts)), texts))


@pytest.mark.parametrize("length", [100, 30, 7])
def test_edge_case_texts_match_brute_force(spark, length):
    texts = make_edge_case_texts()
    assert collect_cleaned_docs(
        make_documents(spark, texts.items()), length
    ) == reference_remove_repeats(texts, length)


def test_hot_keys_and_small_batches_do_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(repeats, "_CROWD", 2)
    monkeypatch.setattr(repeats, "_SAMPLED_SHARE", 0.7)
    texts = make_edge_case_texts()
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert collect_cleaned_docs(
            make_documents(spark, texts.items()), 100
        ) == reference_remove_repeats(texts, 100)


@pytest.mark.parametrize("per_sort", [0, 3])
def test_hot_keys_missed_by_sampling_are_split_correctly(spark, monkeypatch, per_sort):
    monkeypatch.setattr(repeats, "_SAMPLED_SHARE", 0)
    monkeypatch.setattr(repeats, "SEGMENTS_PER_SORT", per_sort)
    texts = make_edge_case_texts()
    assert collect_cleaned_docs(
        make_documents(spark, texts.items()), 100
    ) == reference_remove_repeats(texts, 100)


def test_falls_back_to_sort_merge_join_for_large_texts(spark, monkeypatch, capsys):
    monkeypatch.setattr(repeats, "HASH_JOIN_BYTES", 0)
    texts = make_edge_case_texts()
    remove_duplicate_substrings(make_documents(spark, texts.items())).explain()
    assert "ShuffledHashJoin" not in capsys.readouterr().out
    assert collect_cleaned_docs(
        make_documents(spark, texts.items()), 100
    ) == reference_remove_repeats(texts, 100)


def test_drops_null_ids_and_deduplicates_by_id(spark):
    text = generate_text(random.Random(2), 60)
    rows = [(None, text), (4, text), (4, text), (4, None), (9, text)]
    assert collect_cleaned_docs(
        make_documents(spark, rows), 100
    ) == reference_remove_repeats({4: text, 9: text}, 100)


def test_empty_table(spark):
    assert collect_cleaned_docs(make_documents(spark, []), 100) == {}


def test_query_on_sample_corpus(spark, small_fleet):
    table = pq.read_table(f"{small_fleet}/documents.parquet").to_pydict()
    expected = reference_remove_repeats(dict(zip(table["doc_id"], table["text"])), 100)
    assert collect_sorted(repeated_passages(spark, small_fleet)) == [
        (
            doc_id,
            size,
            size - len(cleaned),
            len(spans),
            hashlib.sha256(cleaned).hexdigest(),
        )
        for doc_id, (size, spans, cleaned) in expected.items()
    ]


@given(
    st.text("ab", min_size=12, max_size=90),
    st.integers(1, 12),
    st.integers(1, 90),
    st.sampled_from([HASH_BASE, 1]),
)
def test_suffix_sort_is_stable_under_hash_collisions(text, depth, bucket_size, base):
    """Base 1 forces a hash collision between any two substrings that are anagrams."""
    starts = np.arange(len(text) - depth + 1)
    hashed = HashedText(np.frombuffer(text.encode(), np.uint8), PowerCache(base))
    order, lcp = sort_suffixes(hashed, starts, starts // bucket_size, depth)
    keys = [(pos // bucket_size, text[pos : pos + depth]) for pos in starts]
    assert order.tolist() == sorted(starts, key=keys.__getitem__)
    assert (lcp[1:] == depth).tolist() == [
        keys[a] == keys[b] for a, b in zip(order, order[1:])
    ]


def test_hashed_extension_matches_exact_extension():
    rng = np.random.default_rng(0)
    hashed = HashedText((rng.random(5_000) < 0.02).astype(np.uint8), PowerCache())
    a, b = rng.integers(0, 4_900, (2, 2_000))
    assert (hashed.hashed_extension(a, b, 99) == hashed.exact_extension(a, b, 99)).all()


def test_refinement_splits_hot_key_from_common_line():
    rng = random.Random(3)
    line = generate_text(rng, 14)
    texts = [
        (generate_text(rng, 25) + line + generate_text(rng, 25)).encode()
        for _ in range(400)
    ]
    data = b"".join(texts)
    offsets = counts_to_offsets([len(text) for text in texts])
    hot_keys = np.zeros(0, dtype=np.int64)
    max_group_sizes = []
    for _ in range(4):
        segments = segment_texts(
            np.frombuffer(data, np.uint8), offsets, 100, hot_keys, PowerCache()
        )
        assert segments.windows.sum() == sum(len(text) - 99 for text in texts)
        distinct_by_key = defaultdict(set)
        for start, windows, _, key in zip(*segments):
            distinct_by_key[key].add(data[start : start + windows + 99])
        max_group_sizes.append(max(map(len, distinct_by_key.values())))
        new_hot_keys = [
            key for key, group in distinct_by_key.items() if len(group) > 20
        ]
        hot_keys = np.union1d(hot_keys, np.array(new_hot_keys, dtype=np.int64))
    assert max_group_sizes[0] > 200 and max_group_sizes[-1] <= 20


@pytest.mark.parametrize("doc_id", [1, 2])
def test_splits_hot_keys_in_long_log_regardless_of_doc_id(spark, doc_id):
    # Synthetic log whose lines differ only in their numeric prefix.
    line = "{:07d} INFO the connection to the primary storage node was checked and found in order\n"
    text = "".join(line.format(7_919 * i % 10**7) for i in range(20_000))
    docs = make_documents(spark, [(doc_id, text)])
    data = np.frombuffer(text.encode(), np.uint8)
    hot_keys = repeats._find_hot_keys(
        docs.selectExpr("doc_id", "binary(text) as text"), 100
    )
    segments = segment_texts(
        data, np.array([0, len(data)]), 100, hot_keys, PowerCache()
    )
    contents = (
        text[start : start + n + 99]
        for start, n in zip(segments.start, segments.windows)
    )
    counts_by_key = Counter(key for key, _ in set(zip(segments.key, contents)))
    assert max(counts_by_key.values()) < 2_000
    assert collect_cleaned_docs(docs, 100) == reference_remove_repeats(
        {doc_id: text}, 100
    )
