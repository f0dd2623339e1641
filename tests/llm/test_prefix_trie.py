"""Test the prefix trie and list ranking against naive references. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict
from itertools import accumulate

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit, size, split

from milepost.llm import frames
from milepost.llm.list_ranking import prefix_sums
from milepost.llm.prefix_trie import number_turns, build_prefix_trie, with_last_turns
from tests.llm.corpus import collect_sorted, with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def group_turns_by_conversation(rows: list[tuple]) -> dict[int, list[tuple[str, str]]]:
    conversations = defaultdict(list)
    normalized = [
        (c, t is not None, t or 0, r or "", x or "")
        for c, t, r, x in rows
        if c is not None
    ]
    for conv_id, _, _, role, text in sorted(normalized):
        conversations[conv_id].append((role, text))
    return conversations


def reference_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            children[tuple(turns[:depth])].update(turns[depth : depth + 1])
    leaf_counts = defaultdict(int)
    saved_tokens = defaultdict(int)
    for node, ids in members.items():
        for depth in range(len(node) + 1):
            leaf_counts[node[:depth]] += not children[node]
            saved_tokens[node[:depth]] += (
                (len(ids) - 1) * len(node[-1][1]) if node else 0
            )

    def build_row(node: tuple, ids: list[int]) -> tuple:
        terminal_ids = ",".join(
            str(conv_id) for conv_id in ids if len(conversations[conv_id]) == len(node)
        )
        parent = members[node[:-1]][0] if node else None
        stats = len(ids), len(children[node]), leaf_counts[node], saved_tokens[node]
        return (
            ids[0],
            len(node),
            parent,
            *stats,
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        )

    return sorted(build_row(node, ids) for node, ids in members.items())


def numbered(spark, rows, **options):
    return number_turns(
        with_conflicting_columns(spark.createDataFrame(rows, TURNS_SCHEMA), 3),
        **options,
    )


def test_ranks_linked_lists_much_larger_than_one_task(spark):
    rng = random.Random(3)
    ids = rng.sample(range(-(10**12), 10**12), 400)
    rows = []
    expected = []
    for chain in (ids[:390], ids[390:399], ids[399:]):
        weights = [rng.randint(-9, 9) for _ in chain]
        rows += zip(chain, [*chain[1:], None], [1] * len(chain), weights)
        expected += zip(chain, range(len(chain)), accumulate(weights, initial=0))
    elements = spark.createDataFrame(rows, "id long, next long, one long, weight long")
    assert collect_sorted(
        prefix_sums(elements, ["one", "weight"], per_task=60)
    ) == sorted(expected)


def test_prefix_sums_rejects_cycles(spark):
    elements = spark.createDataFrame(
        [(1, 2, 1), (2, 1, 1)], "id long, next long, one long"
    )
    with pytest.raises(PythonException, match="circle"):
        prefix_sums(elements, ["one"])


def test_small_trie_matches_hand_computed_result(spark):
    conversations = {1: ["hi", "yes"], 2: ["hi", "no"], 3: ["hi"], 4: ["hi", "yes"]}
    rows = [
        (c, turn, "user", text)
        for c, texts in conversations.items()
        for turn, text in enumerate(texts)
    ]
    trie = build_prefix_trie(
        numbered(spark, rows), spark.createDataFrame([(0,), (1,)], "conv_id long")
    )
    assert collect_sorted(trie.drop("ends_sha256", "tour_enter", "tour_exit")) == [
        (0, 0, None, 5, 1, 2, 9),
        (1, 1, 0, 4, 2, 2, 9),
        (1, 2, 1, 2, 0, 1, 3),
        (2, 2, 1, 1, 0, 1, 0),
    ]
    assert collect_sorted(trie.select("tour_enter", "tour_exit")) == [
        (0, 7),
        (1, 6),
        (2, 3),
        (4, 5),
    ]


def test_malformed_long_and_skewed_conversations_match_brute_force(spark, split_keys):
    rng = random.Random(4)
    roles = ["user", "", None, "a"]
    texts = ["", None, "b", "🙂é", " b"]
    rows = [
        (
            conv_id,
            rng.choice([turn, turn, 0, None]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id in range(-20, 60)
        for turn in range(rng.randint(1, 5))
    ]
    rows += rows[:15] + [(None, 0, "user", "nobody's")]
    rows += [
        (conv_id, turn, "user", "again") for conv_id in (70, 71) for turn in range(150)
    ]
    rows += [(conv_id, 0, "user", "hello") for conv_id in range(1_000, 90_000, 1_000)]
    rows += [(conv_id, 0, "user", "long " * 400_000) for conv_id in (80, 81)]
    rows += [(90, 0, "a", "x"), (90, 1, "a", "y"), (91, 0, "a", "y"), (91, 1, "a", "x")]
    trie = build_prefix_trie(numbered(spark, rows), arcs_per_task=100)
    assert collect_sorted(trie.drop("tour_enter", "tour_exit")) == reference_trie(
        group_turns_by_conversation(rows)
    )


@pytest.mark.parametrize("broadcast_rows", [0, frames.BROADCAST_ROWS])
def test_tiebreak_text_is_stored_only_for_tied_turns(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    rows = [
        (1, 0, "user", "untied"),
        (1, 1, "b", "x"),
        (1, 1, "a", "zz"),
        (1, 1, "a", "yyy"),
    ]
    rows += [(2, None, "a", "twice"), (2, None, "a", "twice"), (2, -1, "a", "last")]
    turns = numbered(spark, rows)
    assert [tokens for *_, tokens in collect_sorted(turns)] == [6, 3, 2, 1, 5, 5, 4]
    tiebreak_texts = (
        spark.read.parquet(*turns.inputFiles()).select("tiebreak.text").dropna()
    )
    assert collect_sorted(tiebreak_texts) == [("twice",), ("x",), ("yyy",), ("zz",)]


def test_node_turns_reconstruct_each_prefix_exactly_once(spark):
    rng = random.Random(5)
    rows = [
        (conv_id, *map(rng.choice, ([turn, None], ["user", None], ["a", "é", None])))
        for conv_id in range(40)
        for turn in range(rng.randint(1, 4))
    ]
    turns = with_conflicting_columns(
        spark.createDataFrame(rows + rows[:5], TURNS_SCHEMA), 3
    )
    trie = build_prefix_trie(number_turns(turns)).withColumn("text", lit("clash"))
    actual = with_last_turns(trie, turns).collect()
    nodes = {(node.conv_id, node.depth): node for node in actual}

    def reconstruct_prefix(node) -> tuple:
        if not node.depth:
            assert (node.role, node.text) == (None, None)
            return ()
        return *reconstruct_prefix(nodes[node.parent_conv_id, node.depth - 1]), (
            node.role,
            node.text,
        )

    conversations = group_turns_by_conversation(rows + rows[:5]).values()
    expected = {
        tuple(turns[:depth])
        for turns in conversations
        for depth in range(len(turns) + 1)
    }
    assert sorted(map(reconstruct_prefix, actual)) == sorted(expected)


def test_supports_custom_token_count_expression(spark):
    rows = [(conv_id, 0, "user", "two words") for conv_id in range(3)]
    trie = build_prefix_trie(numbered(spark, rows, tokens=size(split("text", " "))))
    assert collect_sorted(trie.select("depth", "saved_tokens")) == [(0, 4), (1, 4)]


def test_empty_table_produces_no_root_node(spark):
    assert build_prefix_trie(numbered(spark, [])).collect() == []
