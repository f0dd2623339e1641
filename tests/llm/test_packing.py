"""Tests for tokenization, chunking and sequence packing: round trips and packing efficiency."""

import os
import random
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from milepost.llm import tokens
from milepost.llm.packing import assemble_sequences, pack_pieces
from milepost.llm.packing_plan import (
    Placement,
    plan_packing,
    sequences_in,
    find_best_plan,
)
from milepost.llm.queries import TOKENIZER_FILE, packed_sequences
from milepost.llm.tokens import tokenize_and_chunk
from tests.llm.corpus import (
    make_documents,
    generate_text,
    collect_sorted,
    with_conflicting_columns,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n ",
    "It's 42°C\x1c!",
    "ΟΔΟΣ İ J̌ e ́",
    "a<|endoftext|> b\xa0c　日本",
]


def tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_chunks(rows: list[tuple], path: str, capacity: int) -> list[tuple]:
    tokenizer, chunks = Tokenizer.from_file(path), []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            chunks.append((doc_id, chunk_index, start, len(chunk), chunk.tobytes()))
    return chunks


def validate_and_count_sequences(
    placements: list[tuple[int, int, int]], capacity: int
) -> int:
    """Check ``(sequence, offset, length)`` rows for gaps or overflow; return the sequence count."""
    used = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == used[sequence]
        used[sequence] += length
    assert all(size <= capacity for size in used.values())
    return len(used)


def count_planned_sequences(
    plan: list[Placement], lengths: list[int], capacity: int
) -> int:
    placements = {
        rank
        + i: (sequence + i // per_sequence, offset + i % per_sequence * length, length)
        for length, rank, count, sequence, offset, per_sequence in plan
        for i in range(count)
    }
    assert sum(p.count for p in plan) == len(lengths)
    assert [placements[rank][2] for rank in range(len(lengths))] == sorted(
        lengths, reverse=True
    )
    return validate_and_count_sequences(list(placements.values()), capacity)


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        idx = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(idx) if idx < len(free_space) else capacity) - length,
        )
    return len(free_space)


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_chunks_round_trip_through_packed_sequences(spark, name):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, rng.randint(1, 60)) for _ in range(150)),
        generate_text(rng, 30_000),
    ]
    rows = [
        *enumerate(texts),
        (7, texts[7]),
        (7, "another"),
        (None, "no id"),
        (500, "a " * 63),
    ]
    chunks = tokenize_and_chunk(
        make_documents(spark, rows), tokenizer_path(name), capacity=64
    )
    packed = pack_pieces(chunks, capacity=64)
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    packed_rows = packed.collect()

    placements = [(p.sequence_id, p.offset, p.length) for p in packed_rows]
    assert validate_and_count_sequences(placements, 64) == len(sequences)
    assert all(4 * sum(row.lengths) == len(row.ids) for row in sequences.values())
    unpacked = [
        (*p[:4], sequences[p.sequence_id].ids[4 * p.offset :][: 4 * p.length])
        for p in packed_rows
    ]
    assert Counter(unpacked) == Counter(
        reference_chunks(rows, tokenizer_path(name), 64)
    )


@pytest.mark.parametrize("cache_bytes", [1, 1 << 20])
def test_word_cache_does_not_change_token_ids(monkeypatch, cache_bytes):
    monkeypatch.setattr(tokens, "MAX_CACHE_BYTES", cache_bytes)
    tokenizer = Tokenizer.from_file(tokenizer_path())
    rng = random.Random(2)
    encoder = tokens._CachingEncoder(tokenizer.to_str())
    for text in [
        *(generate_text(rng, 300) for _ in range(5)),
        *EDGE_CASE_TEXTS[1:],
    ] * 2:
        ids, counts = encoder.encode(pa.array([text, "", text]))
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert (ids.tolist(), counts.tolist()) == (
            2 * expected,
            [len(expected), 0, len(expected)],
        )


def test_per_word_encoding_matches_full_text_encoding():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    rng = random.Random(3)
    fragments = [*"aZs.,!?' \n7é[@`{\u0301", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(5_000)]
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    ids, counts = tokens._CachingEncoder(tokenizer.to_str()).encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, counts.cumsum()[:-1])] == expected


@given(st.lists(st.integers(1, 30), max_size=120), st.integers(1, 12))
def test_plan_assigns_each_chunk_exactly_once(lengths, n_groups):
    plan = plan_packing(Counter(lengths), 30, n_groups, 1 / 5)
    assert (
        count_planned_sequences(plan, lengths, 30)
        <= 2 * sum(lengths) / 30 + len(lengths) / n_groups + 1
    )


def test_best_plan_beats_best_fit_decreasing_on_adversarial_input():
    lengths = [510, 270, 260, 230, 230] * 600
    assert best_fit_decreasing(lengths, 1_000) == 1_100
    assert (
        count_planned_sequences(find_best_plan(Counter(lengths), 1_000), lengths, 1_000)
        == 900
    )


def test_plan_for_trillions_of_chunks_is_compact_and_near_optimal():
    histogram = {length: 10**12 // (length + 200) for length in range(1, 2_049)}
    plan = find_best_plan(histogram, 2_048)
    assert len(plan) < 20_000 and sum(p.count for p in plan) == sum(histogram.values())
    assert (
        sequences_in(plan)
        < 1.01 * sum(length * n for length, n in histogram.items()) / 2_048
    )


def test_preserves_extra_columns_and_rejects_oversized_chunks(spark):
    chunks = with_conflicting_columns(spark.range(5), 2).withColumnRenamed(
        "id", "doc_id"
    )
    chunks = chunks.drop("length").selectExpr("*", "0 as piece", "4L as length")
    packed = pack_pieces(chunks, capacity=8)
    assert (
        validate_and_count_sequences(
            collect_sorted(packed.select("sequence_id", "offset", "length")), 8
        )
        == 3
    )
    assert collect_sorted(packed.drop("sequence_id", "offset")) == collect_sorted(
        chunks.drop("offset")
    )
    with pytest.raises(ValueError):
        pack_pieces(chunks, capacity=3)


def test_empty_table(spark):
    assert (
        collect_sorted(
            pack_pieces(tokenize_and_chunk(make_documents(spark, []), tokenizer_path()))
        )
        == []
    )


def test_query_on_sample_corpus(spark, fleet):
    table = pq.read_table(f"{fleet}/documents.parquet").to_pydict()
    expected = reference_chunks(
        list(zip(table["doc_id"], table["text"])), tokenizer_path(), 2_048
    )
    actual = collect_sorted(packed_sequences(spark, fleet))
    assert [row[:5] for row in actual] == sorted(
        (*p[:4], zlib.crc32(p[4])) for p in expected
    )
    n_sequences = validate_and_count_sequences(
        [(*row[5:], row[3]) for row in actual], 2_048
    )
    assert n_sequences <= 1.005 * best_fit_decreasing([row[3] for row in actual], 2_048)
