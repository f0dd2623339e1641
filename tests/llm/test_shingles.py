"""Tests for the document frequency counts used to order shingles."""

import numpy as np
import pyarrow as pa
import pytest

from milepost.llm import shingles
from tests.llm.corpus import make_documents


@pytest.mark.parametrize("batch_bytes", [1, 300, 1 << 23])
def test_frequency_levels_are_independent_of_batch_size(
    spark, monkeypatch, batch_bytes
):
    monkeypatch.setattr(shingles, "_COUNTED_BYTES", batch_bytes)
    doc_freqs = {"one": 1, "two": 2, "three": 3, "seven": 7, "eight": 8, "many": 32}
    texts = [f"{word} {word}" for word, n in doc_freqs.items() for _ in range(n)]
    levels = shingles._compute_frequency_levels(
        make_documents(spark, enumerate([*texts, None, ""])), 1
    )
    hashes = np.concatenate(
        list(shingles._iter_shingle_sets(pa.array(list(doc_freqs)), 1))
    )
    assert levels[shingles._hash_to_slot(hashes)].tolist() == [0, 0, 1, 2, 3, 5]


def test_detects_frequent_shingles_when_rare_shingles_saturate_slots(spark):
    n_docs = 600
    n_rare_words = 7_000
    doc_freqs = {"often": 300, "always": 600}
    rare_sql = f"transform(sequence(1, {n_rare_words}), n -> concat(id, 'x', n))"
    frequent_sql = ", ".join(
        f"if(id < {n}, '{word}', null)" for word, n in doc_freqs.items()
    )
    docs = spark.range(0, n_docs, 1, 4).selectExpr(
        f"concat_ws(' ', {rare_sql}, {frequent_sql}) as text"
    )
    levels = shingles._compute_frequency_levels(docs, 1)
    hashes = np.concatenate(
        list(shingles._iter_shingle_sets(pa.array(list(doc_freqs)), 1))
    )
    assert levels[shingles._hash_to_slot(hashes)].tolist() == [8, 9]
    assert np.count_nonzero(levels > 4) == 2
    assert np.count_nonzero(levels) <= shingles.MAX_FREQUENT


def test_packed_slot_counts_round_trip_for_all_integer_widths():
    counts = {0: 255, 5_000: 256, 70_000: 1 << 16, (1 << 22) - 1: 1 << 40}
    slot_counts = np.zeros(1 << 22, dtype=np.int64)
    slot_counts[list(counts)] = list(counts.values())
    packed = shingles._pack_slot_counts(slot_counts)
    assert len(packed) == len(counts)
    assert (shingles._sum_slot_counts([packed, packed]) == 2 * slot_counts).all()
