"""Test spelling variant detection against brute-force comparison. All words are synthetic."""

import random
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from milepost.llm import spelling
from milepost.llm.arrays import code_points
from milepost.llm.automata import build_minimal_acceptor, find_one_edit_pairs
from milepost.llm.spelling import (
    count_words,
    group_variants,
    near_words,
    extract_word_occurrences,
)
from milepost.session import settings
from tests.llm.corpus import make_documents, collect_sorted, with_conflicting_columns

WORD_LISTS = st.lists(
    st.sets(st.text("abé", max_size=5), min_size=1).map(sorted), min_size=1
)


def is_one_edit_apart(left: str, right: str) -> bool:
    left, right = sorted((left, right), key=len)
    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right)) == 1
    return len(right) == len(left) + 1 and any(
        right[:pos] + right[pos + 1 :] == left for pos in range(len(right))
    )


def reference_variants(counts: dict[str, int]) -> list[tuple]:
    alphabet = {"", *"".join(counts)}

    def generate_edits(word: str) -> set[str]:
        edits = product(range(len(word) + 1), alphabet, (0, 1))
        return {
            word[:pos] + char + word[pos + deleted :] for pos, char, deleted in edits
        } - {word}

    neighbors = {word: generate_edits(word) & counts.keys() for word in counts}
    best = {
        w: min(candidates, key=lambda c: (-counts[c], c))
        for w, candidates in neighbors.items()
        if candidates
    }
    forms = {
        word: form for word, form in best.items() if counts[form] >= 5 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(forms[word]) if word in forms else word

    return [
        (
            word,
            forms.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(forms.get(word)),
        )
        for word, n in sorted(counts.items())
    ]


def build_acceptor(word_lists: list[list[str]]):
    words = pa.array([word for words in word_lists for word in words])
    return build_minimal_acceptor(
        *code_points(words), np.array(list(map(len, word_lists)))
    )


def make_vocabulary(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "word string, n long"), 3
    )


@given(WORD_LISTS)
def test_acceptor_has_one_state_per_suffix_set(word_lists):
    suffix_sets = {
        frozenset(other[pos:] for other in words if other.startswith(word[:pos]))
        for words in word_lists
        for word in words
        for pos in range(len(word) + 1)
    }
    n_states = len(build_acceptor(word_lists).bounds) - 1
    assert n_states == len(suffix_sets) + 1


@given(WORD_LISTS)
def test_finds_each_one_edit_pair_once_per_word_list(word_lists):
    words = [
        (list_id, word)
        for list_id, word_list in enumerate(word_lists)
        for word in word_list
    ]
    left, right, _ = find_one_edit_pairs(build_acceptor(word_lists))
    actual = sorted(tuple(sorted((words[a], words[b]))) for a, b in zip(left, right))
    same_list_pairs = ((a, b) for a, b in combinations(words, 2) if a[0] == b[0])
    assert actual == [
        (a, b) for a, b in same_list_pairs if is_one_edit_apart(a[1], b[1])
    ]


@pytest.mark.parametrize("partition_words", [3, 10_000])
def test_dense_vocabulary_matches_brute_force_for_any_partition_size(
    spark, partition_words
):
    rng = random.Random(2)
    words = {"".join(rng.choices("aabé🙂", k=rng.randint(1, 9))) for _ in range(900)}
    counts = {word: 5 ** rng.randint(0, 6) for word in sorted(words)}
    vocabulary = make_vocabulary(spark, counts.items())
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        assert collect_sorted(
            group_variants(vocabulary, 5, partition_words)
        ) == reference_variants(counts)
        pairs = collect_sorted(near_words(vocabulary, partition_words))
    sorted_words = sorted(words, key=lambda word: (len(word), word))
    assert pairs == sorted(
        pair for pair in combinations(sorted_words, 2) if is_one_edit_apart(*pair)
    )


def test_long_common_prefix_does_not_skew_partitions(spark):
    words = [(f"internationalisation{i:04d}", 1) for i in range(3_000)]
    partitions = spelling._assign_partitions(
        make_vocabulary(spark, words).select("word", "n"), 100
    )
    assert (
        max(size for _, size in partitions.groupBy("outside").count().collect()) <= 100
    )


def test_variants_resolve_transitively_and_ties_break_lexicographically(spark):
    counts = {"colour": 625, "color": 125, "colon": 26, "colo": 25, "col": 5}
    counts |= {"cut": 5, "cot": 5, "cat": 1}
    actual = group_variants(make_vocabulary(spark, counts.items())).select(
        "word", "form", "root"
    )
    assert collect_sorted(actual) == [
        ("cat", "cot", "cot"),
        ("col", "colo", "colour"),
        ("colo", "color", "colour"),
        ("colon", None, "colon"),
        ("color", "colour", "colour"),
        ("colour", None, "colour"),
        ("cot", None, "cot"),
        ("cut", None, "cut"),
    ]


def test_vocabulary_edge_cases(spark):
    long_word = "ab" * 1_500
    rows = [
        (None, 9),
        ("", 9),
        ("x", None),
        ("y", 0),
        (long_word, 3),
        (long_word, 2),
        (long_word[1:], 1),
    ]
    assert collect_sorted(group_variants(make_vocabulary(spark, rows))) == [
        (long_word, None, long_word, 5, 1, None),
        (long_word[1:], long_word, long_word, 1, 1, 5),
    ]
    with pytest.raises(ValueError, match="ratio"):
        group_variants(make_vocabulary(spark, rows), ratio=1)


def test_counts_words_in_every_row_and_lowercases_ascii_only(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "ÉCOLES1écoles"),
        (3, "ÉCOLES1écoles"),
        (None, "Écoles, short"),
    ]
    rows.append((4, "LONGER " * 300_000))
    counts = count_words(
        extract_word_occurrences(make_documents(spark, rows)), min_count=2
    )
    assert collect_sorted(counts) == [("longer", 300_000), ("Écoles", 3), ("écoles", 2)]


def test_min_length_drops_short_words_without_truncating_long_words(spark):
    docs = make_documents(spark, [(1, "Five1 SIXSIX-ÀÉÎÕÜ×X İSTANBUL")])
    assert collect_sorted(extract_word_occurrences(docs, 6)) == [
        (1, "sixsix"),
        (1, "stanbul"),
        (1, "ÀÉÎÕÜ×x"),
    ]


def test_empty_table_produces_no_rows(spark):
    assert (
        group_variants(
            count_words(extract_word_occurrences(make_documents(spark, [])))
        ).collect()
        == []
    )
