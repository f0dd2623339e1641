"""Build a trie of conversation prefixes and measure the tokens saved by deduplicating them.

Subtree aggregates are computed with an Euler tour (Tarjan and Vishkin, 1985). Every node has an
entry arc and an exit arc, and each arc points to its successor. List ranking gives the prefix sums
at every arc, and a subtree's total is the difference between the sums at its exit and entry arcs.
The number of passes is therefore independent of the trie's depth.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    length,
    lit,
    md5,
    min_by,
    sha2,
    shiftright,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from milepost.llm.frames import broadcast_if_small
from milepost.llm.list_ranking import ELEMENTS_PER_TASK, prefix_sums
from milepost.scale.joins import join_skewed
from milepost.scale.timeline import (
    Timeline,
    first_per_key,
    next_row,
    sum_per_key,
    running_sum,
)
from milepost.session import checkpoint_to_parquet

_PREFIX_SUM_COLUMNS = ("position", "leaves", "saved")
# Conversation ids that differ only in this many low bits are collected into the same chunk.
_LISTED_BITS = 12
_DIGESTS_PER_BATCH = 10_000


def number_turns(turns: DataFrame, tokens: Column | None = None) -> DataFrame:
    """Return each turn's ``conv_id``, 1-based ``depth``, role and text ``digest``, and ``tokens``.

    Turns are ordered by ``turn`` (nulls first), then by role and text. A null role or text is
    treated as empty, duplicate rows count as separate turns, and rows with a null ``conv_id`` are
    dropped. ``tokens`` defaults to the text length in code points. Texts are sorted only when
    needed to break a tie.
    """
    rows = _clean_turns(turns).select(
        col("conv_id").cast("long"),
        "turn",
        "role",
        "text",
        _turn_digest(),
        (length("text") if tokens is None else tokens).cast("long").alias("tokens"),
    )
    # Hash collisions are harmless here: they only cause some texts to be sorted unnecessarily.
    turn_key = xxhash64("conv_id", "turn").alias("slot")
    tied_keys = checkpoint_to_parquet(
        rows.groupBy(turn_key).count().filter("count > 1")
    )
    if n_tied := tied_keys.count():
        rows = join_skewed(
            rows.select("*", turn_key),
            broadcast_if_small(tied_keys, n_tied),
            "slot",
            "left",
        )
        tiebreak = when(col("count").isNotNull(), struct("role", "text")).alias(
            "tiebreak"
        )
        grouped = rows.groupBy("conv_id", "turn", tiebreak, "digest")
        rows = grouped.agg(F.max("tokens").alias("tokens"), count("*").alias("copies"))
        rows = checkpoint_to_parquet(rows)
        order_cols = ["turn", "tiebreak"]
    else:
        rows = rows.withColumn("copies", lit(1))
        order_cols = ["turn"]
    timeline = Timeline(rows, ["conv_id"], order_cols)
    depths = explode(expr("sequence(so_far - copies + 1, so_far)")).alias("depth")
    numbered_turns = timeline.scan(rows, so_far=running_sum(col("copies")))
    return numbered_turns.select("conv_id", depths, "digest", "tokens")


def build_prefix_trie(
    numbered_turns: DataFrame,
    conversations: DataFrame | None = None,
    arcs_per_task: int = ELEMENTS_PER_TASK,
) -> DataFrame:
    """Return one row per distinct conversation prefix, including the empty prefix.

    ``numbered_turns`` is the output of :func:`number_turns`; ``conversations`` may list additional
    conversations that have no turns. A node's members are the conversations that start with its
    prefix. Each node is identified by ``conv_id`` (its smallest member id) and ``depth``.

    ``parent_conv_id`` is null for the root. ``n_convs``, ``n_children`` and ``n_leaves`` count the
    node's members, its children, and the leaves of its subtree. ``saved_tokens`` is the subtree sum
    of each node's last-turn tokens times ``n_convs - 1``. ``ends_sha256`` hashes the ascending,
    comma-separated ids of the members that end at the node. A node is a descendant of another if
    and only if its ``tour_enter`` is between the other's ``tour_enter`` and ``tour_exit``.

    With no conversations, the result has no root either. Prefixes are compared by 128-bit hash.
    Long conversations and nodes with very many children or members are split across tasks.
    """
    prefixes = checkpoint_to_parquet(_build_prefixes(numbered_turns, conversations))
    nodes = checkpoint_to_parquet(
        prefixes.groupBy("key", "parent", "depth").agg(
            min_by("node", "conv_id").alias("node"),
            F.min("conv_id").alias("conv_id"),
            count("*").alias("n_convs"),
            ((count("*") - 1) * F.max("tokens")).alias("saved"),
        )
    )
    arcs = checkpoint_to_parquet(_build_euler_tour(nodes))
    is_exit = col("id") % 2 == 1
    node_id = shiftright("id", 1).alias("node")
    ranked_arcs = prefix_sums(arcs, _PREFIX_SUM_COLUMNS, arcs_per_task)
    arc_metadata = arcs.select("id", "head_conv_id", "n_children")
    subtrees = (
        ranked_arcs.unionByName(arc_metadata, allowMissingColumns=True)
        .groupBy(node_id)
        .agg(
            F.min("position").alias("tour_enter"),
            F.max("position").alias("tour_exit"),
            F.max(when(is_exit, col("head_conv_id"))).alias("parent_conv_id"),
            F.max(when(~is_exit, col("n_children"))).alias("n_children"),
            *(
                F.sum(when(is_exit, col(c)).otherwise(-col(c))).alias(c)
                for c in _PREFIX_SUM_COLUMNS[1:]
            ),
        )
    )
    return (
        nodes.drop("saved")
        .join(_hash_ending_ids(prefixes.filter("is_last")), "key", "left")
        .join(subtrees, "node")
        .selectExpr(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "leaves as n_leaves",
            "saved as saved_tokens",
            "coalesce(ends_sha256, sha2('', 256)) as ends_sha256",
            "tour_enter",
            "tour_exit",
        )
    )


def with_last_turns(nodes: DataFrame, turns: DataFrame) -> DataFrame:
    """Add the ``role`` and ``text`` of each node's last turn.

    ``nodes`` may be any subset of the trie built from ``turns``. Both columns are null for the root
    and replace existing columns of the same name. The full trie then stores each shared turn once,
    and the path from the root to a node reconstructs its prefix.
    """
    # Include conv_id in the join key so that a very common turn does not become a hot key.
    turn_texts = _clean_turns(turns).select(
        col("conv_id").cast("long"), _turn_digest(), "role", "text"
    )
    digests = number_turns(turns).selectExpr("conv_id", "depth", "digest as _digest")
    nodes_with_digest = nodes.drop("role", "text").join(
        digests, ["conv_id", "depth"], "left"
    )
    text_lookup = turn_texts.withColumnRenamed("digest", "_digest").distinct()
    return join_skewed(
        nodes_with_digest, text_lookup, ["conv_id", "_digest"], "left"
    ).drop("_digest")


def _clean_turns(turns: DataFrame) -> DataFrame:
    return turns.filter("conv_id is not null").fillna("", ["role", "text"])


def _turn_digest() -> Column:
    serialized = concat_ws(" ", length("role"), "role", "text")
    return unhex(sha2(serialized, 256)).substr(1, 16).alias("digest")


def _build_prefixes(
    numbered_turns: DataFrame, conversations: DataFrame | None
) -> DataFrame:
    """Return every prefix of every conversation, with its ``key`` and its ``parent`` key.

    Keys are derived from a running sum of (turn, depth) hashes, so slices of a conversation can be
    hashed independently. ``node`` ids follow row order, which preserves locality between nodes that
    are adjacent in the Euler tour.
    """
    turns = checkpoint_to_parquet(
        numbered_turns.select("conv_id", "depth", "digest", "tokens")
    )
    conv_ids = turns.select("conv_id")
    if conversations is not None:
        conv_ids = conv_ids.union(conversations.select("conv_id").dropna())
    empty_prefixes = conv_ids.distinct().selectExpr(
        "conv_id", "0L as depth", "0L as tokens"
    )
    rows = turns.unionByName(empty_prefixes, allowMissingColumns=True)

    salted_digest = unhex(
        md5(concat(col("digest"), col("depth").cast("string").cast("binary")))
    )
    hash_halves = {
        half: xxhash64(substring(salted_digest, start, 8)).cast("decimal(20, 0)")
        for half, start in (("high", 1), ("low", 9))
    }
    running_sums = {f"{half}_sum": running_sum(col(half)) for half in hash_halves}
    timeline = Timeline(turns, ["conv_id"], ["depth"])
    scanned = timeline.scan(
        rows.withColumns(hash_halves), later=next_row("depth"), **running_sums
    )
    return scanned.selectExpr(
        "conv_id",
        "depth",
        "coalesce(tokens, 0) as tokens",
        "later is null as is_last",
        "unhex(md5(concat_ws(' ', high_sum, low_sum))) as key",
        "if(depth > 0, unhex(md5(concat_ws(' ', high_sum - high, low_sum - low))), null) as parent",
        "monotonically_increasing_id() as node",
    )


def _build_euler_tour(nodes: DataFrame) -> DataFrame:
    """Return each node's entry arc (``2 * node``) and exit arc (``2 * node + 1``) with weights.

    Each ``family`` group holds a node's entry arc followed by its children's exit arcs. An arc's
    successor is the next child's entry arc; the last arc's successor is the node's own exit arc.
    """
    entry_arcs = nodes.selectExpr(
        "key as family", "false as is_child", "conv_id", "node", "saved"
    )
    arcs = entry_arcs.union(nodes.selectExpr("parent", "true", "conv_id", "node", "0L"))
    timeline = Timeline(arcs, ["family"], ["is_child", "node"])
    parent = first_per_key(struct("node", "conv_id"))
    n_children = sum_per_key(col("is_child").cast("long"))
    return timeline.scan(
        arcs, child=next_row("node"), head=parent, n_children=n_children
    ).selectExpr(
        "2 * node + int(is_child) as id",
        "if(family is null, null, coalesce(2 * child.node, 2 * head.node + 1)) as next",
        "1 as position",
        "int(not is_child and child is null) as leaves",
        "saved",
        "if(family is null, null, head.conv_id) as head_conv_id",
        "n_children",
    )


def _hash_ending_ids(terminal_prefixes: DataFrame) -> DataFrame:
    """Return the SHA-256 of the sorted conversation ids for each ``key``.

    The id lists are serialized in chunks across all tasks. SHA-256 cannot be parallelized, so each
    key's chunks are then streamed through a single hasher, one chunk at a time.
    """

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, str]]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for key, chunks in groupby(rows, itemgetter(0)):
            hasher = hashlib.sha256(next(chunks)[1])
            for _, ids in chunks:
                hasher.update(b"," + ids)
            yield key, hasher.hexdigest()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests = iter_digests(batches)
        while rows := list(islice(digests, _DIGESTS_PER_BATCH)):
            yield pa.record_batch(
                list(map(pa.array, zip(*rows))), ["key", "ends_sha256"]
            )

    ids = array_join(sort_array(collect_list("conv_id")).cast("array<string>"), ",")
    return (
        terminal_prefixes.groupBy(
            "key", shiftright("conv_id", _LISTED_BITS).alias("stretch")
        )
        .agg(ids.cast("binary").alias("ids"))
        .repartition("key")
        .sortWithinPartitions("key", "stretch")
        .drop("stretch")
        .mapInArrow(hash_partition, "key binary, ends_sha256 string")
    )
