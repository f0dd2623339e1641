"""Near-duplicate detection by exact Jaccard similarity, using a grouped prefix join on shingles.

Two sets of word shingles can be similar only if their prefixes share a token. Documents with the
same prefix and size pass or fail every such filter together, so they are indexed once, as a *group*
(Bouros, Ge and Mamoulis, "Spatio-Textual Similarity Joins", 2012). Group pairs are filtered by size
and position, expanded to their *members* (the distinct sets), and verified on the full sets.

:func:`similarity_join` returns every similar pair of distinct sets. Connected components need far
fewer edges, and must not enumerate all pairs in a cluster of a million near duplicates. So in
:func:`find_near_duplicate_documents` each posting list first pairs its groups with a single pivot,
which connects most of a cluster with one verification per member. All remaining candidate pairs
across *different* components are then verified, so that no component is left split.
"""

import math
from collections.abc import Callable
from itertools import count
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from milepost.llm.frames import (
    broadcast_if_small,
    get_parallelism,
    deduplicate_by_id,
    smallest_linked,
)
from milepost.llm.shingles import (
    is_frequent,
    symmetric_difference_lower_bound,
    count_shared_shingles,
    build_set_prefixes,
)
from milepost.scale.joins import join_skewed
from milepost.session import checkpoint_to_parquet

# Posting lists and groups above this size are joined in blocks of roughly this size.
_BLOCK = 256
# Resample pivots while the remaining pairs per posting exceed this, unless progress stalls.
_PAIRS_PER_POSTING = 64
_SHINGLES_PER_BATCH = 100_000


class SimilarityJoinResult(NamedTuple):
    """Similarity join output. Documents with identical shingle sets share one representative."""

    pairs: DataFrame
    """Each similar pair of representatives ``a`` < ``b``, with their Jaccard ``similarity``."""
    membership: DataFrame
    """``doc_id``, ``n_shingles`` and ``representative`` (the smallest id with the same set)."""


def similarity_join(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> SimilarityJoinResult:
    """Find all similar pairs, using the matching rules of :func:`find_near_duplicate_documents`.

    A document with null text or no words is its own representative. Exact duplicates add no pairs,
    but a cluster of distinct near duplicates yields quadratically many, generated in blocks.
    """
    join = _GroupJoin(docs, width, percent)
    membership = join_skewed(
        join.sets, join.members.select("set_key", "member"), "set_key", "left"
    )
    return SimilarityJoinResult(
        join.links().selectExpr(
            "least(a, b) as a", "greatest(a, b) as b", "similarity"
        ),
        membership.selectExpr(
            "doc_id", "size as n_shingles", "coalesce(member, doc_id) as representative"
        ),
    )


def count_links(result: SimilarityJoinResult) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``n_links`` and ``component_id`` for each document.

    ``n_links`` is the number of other documents it matches directly, including exact duplicates.
    """
    documents = result.membership.withColumnRenamed("representative", "node")
    counts = checkpoint_to_parquet(
        documents.groupBy("node").agg(F.count("*").alias("copies"))
    )
    directed_edges = result.pairs.selectExpr("stack(2, a, b, b, a) as (holder, node)")
    neighbors = join_skewed(directed_edges, counts, "node").selectExpr(
        "holder as node", "copies"
    )
    degrees = (
        neighbors.union(counts)
        .groupBy("node")
        .agg((F.sum("copies") - 1).alias("n_links"))
    )
    nodes = degrees.join(smallest_linked(result.pairs), "node", "left")
    return join_skewed(documents, nodes, "node").selectExpr(
        "doc_id",
        "n_shingles",
        "n_links",
        "coalesce(component_id, node) as component_id",
    )


def find_near_duplicate_documents(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in the component).

    Each document is a set of ``width``-word shingles, with A-Z lowercased; a shorter text forms a
    single shingle. Two documents match if their Jaccard similarity is at least ``percent`` / 100.
    A text that is null or has no words matches nothing. Rows with a null id are dropped, and
    duplicate ids are resolved by keeping the text that sorts last.
    """
    join = _GroupJoin(docs, width, percent)
    components = join.labelled_members(join.classes()).select("set_key", "component_id")
    return join_skewed(join.sets, components, "set_key", "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest id per component of :func:`find_near_duplicate_documents`."""
    components = find_near_duplicate_documents(docs, width, percent)
    duplicates = checkpoint_to_parquet(
        components.filter("component_id != doc_id").select("doc_id")
    )
    duplicates = broadcast_if_small(duplicates, duplicates.count())
    docs = deduplicate_by_id(docs, "doc_id", "text")
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "anti")


class _GroupJoin:
    """Grouped prefix join. ``member`` is a set's smallest doc id, and ``leader`` is a group's."""

    def __init__(self, docs: DataFrame, width: int, percent: int):
        if not 0 < percent <= 100:
            raise ValueError("percent must lie between 1 and 100")
        texts = deduplicate_by_id(
            docs.select(col("doc_id").cast("long"), "text"), "doc_id", "text"
        )
        self.texts = texts
        self.width = width
        self.percent = percent
        self.sets = checkpoint_to_parquet(build_set_prefixes(texts, width, percent))
        nonempty_sets = self.sets.filter("size > 0")
        members = nonempty_sets.groupBy("group_key", "set_key").agg(
            F.min("doc_id").alias("member")
        )
        leaders = nonempty_sets.groupBy("group_key").agg(
            F.min("doc_id").alias("leader")
        )
        self.members = checkpoint_to_parquet(
            join_skewed(members, leaders, "group_key").drop("group_key")
        )
        self.postings = checkpoint_to_parquet(_shared_postings(nonempty_sets, percent))

    def links(self) -> DataFrame:
        """Return each similar pair of members exactly once."""
        n_blocks = self.members.groupBy("leader").agg(
            ceil(F.count("*") / _BLOCK).alias("blocks")
        )
        # Treat each block of a group as its own component so it is paired with all other blocks.
        block_window = Window.partitionBy(
            "leader", pmod(xxhash64("member"), col("blocks"))
        )
        joined = join_skewed(self.members, n_blocks, "leader")
        members = checkpoint_to_parquet(
            joined.withColumn("component_id", F.min("member").over(block_window))
        )
        cells = _build_cells(members)
        cell_postings = join_skewed(self.postings, cells, "leader")
        inter_cell = self._cell_pairs(
            checkpoint_to_parquet(
                _cross_component_postings(cell_postings, col("position"))
            )
        )
        cell_key = struct("leader", "component_id")
        intra_cell = _expand_cell_pairs(
            cells.select(cell_key.alias("a"), cell_key.alias("b")), members
        ).filter("a < b")
        return self._verified(
            _expand_cell_pairs(inter_cell, members).unionByName(intra_cell)
        )

    def classes(self) -> DataFrame:
        """Return the ``component_id`` of each ``node`` (a member with at least one match)."""
        group_postings = self.postings.selectExpr(
            "*", "leader as delegate", "leader as component_id"
        )
        leader_pairs = self.members.filter("member != leader").selectExpr(
            "member as a", "leader as b"
        )
        pivot_pairs = self._pivot_pairs(
            _cross_component_postings(group_postings, col("position"))
        )
        edges = self._verified(pivot_pairs.union(leader_pairs))
        remaining_history = []
        for iteration in count():
            components = checkpoint_to_parquet(smallest_linked(edges))
            members = self.labelled_members(components)
            cell_postings = join_skewed(self.postings, _build_cells(members), "leader")
            postings = checkpoint_to_parquet(
                _cross_component_postings(
                    cell_postings, xxhash64("delegate", lit(iteration))
                )
            )
            # Estimate the remaining pairs by extrapolating from each posting list's random pivot.
            pair_estimate = (
                _is_outside_pivot_component() & _passes_candidate_filter("pivot")
            ).cast("int") * col("list_length")
            n_postings, remaining_pairs = postings.agg(
                F.count("*"), F.sum(pair_estimate)
            ).first()
            if not n_postings:
                return components
            stalled = iteration >= 2 and remaining_pairs > remaining_history[-2] / 2
            if stalled or remaining_pairs <= _PAIRS_PER_POSTING * n_postings:
                break
            remaining_history.append(remaining_pairs)
            edges = edges.union(self._verified(self._pivot_pairs(postings)))

        new_edges = self._verified(
            _expand_cell_pairs(self._cell_pairs(postings), members)
        )
        return (
            components
            if new_edges.isEmpty()
            else smallest_linked(edges.union(new_edges))
        )

    def labelled_members(self, components: DataFrame) -> DataFrame:
        """Return all members with their ``component_id``, which defaults to the member's own id."""
        joined = self.members.join(
            components.withColumnRenamed("node", "member"), "member", "left"
        )
        return joined.withColumn("component_id", coalesce("component_id", "member"))

    def _is_enough(self, overlap: Column, total_size: Column) -> Column:
        return (
            overlap.cast("long") * (100 + self.percent)
            >= total_size.cast("long") * self.percent
        )

    def _pivot_pairs(self, postings: DataFrame) -> DataFrame:
        """Pair each cell with the pivot of its longest posting list that passes the filter."""
        candidates = postings.filter(
            _is_outside_pivot_component() & _passes_candidate_filter("pivot")
        )
        by_cell = candidates.groupBy(col("delegate").alias("a"))
        return by_cell.agg(
            max_by("pivot.delegate", struct("list_length", "token")).alias("b")
        )

    def _cell_pairs(self, postings: DataFrame) -> DataFrame:
        """Return all cross-component cell pairs that share a token and pass the filter."""
        prev_token = lag("token").over(Window.partitionBy("delegate").orderBy("token"))
        postings = postings.withColumns(
            {"earlier": prev_token, "is_outsider": _is_outside_pivot_component()}
        )
        n_blocks = ceil(col("list_length") / _BLOCK)
        salted = postings.withColumn("block", pmod(xxhash64("delegate"), n_blocks))
        replicated = postings.filter("is_outsider").select(
            "token",
            struct("leader", "component_id", "size", "reach", "earlier").alias("other"),
            explode(sequence(lit(0), n_blocks - 1)).alias("block"),
        )
        pairs = salted.join(replicated, ["token", "block"]).filter(
            (~col("is_outsider") | (col("component_id") < col("other.component_id")))
            & _passes_candidate_filter("other")
            # Cells that also share the previous token were already paired on that token.
            & coalesce(col("earlier") != col("other.earlier"), lit(True))
        )
        # Posting lists with different pivots can emit the same pair in either order.
        keys = struct("leader", "component_id"), struct(
            "other.leader", "other.component_id"
        )
        return pairs.select(
            least(*keys).alias("a"), greatest(*keys).alias("b")
        ).distinct()

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the member pairs ``a``, ``b`` that meet the threshold, with their ``similarity``.

        A bitmap filter prunes nearly all non-matches, so few texts are shuffled and re-shingled.
        """
        for side in ("a", "b"):
            signatures = self.sets.selectExpr(
                f"doc_id as {side}", f"struct(size, bitmap) as of_{side}"
            )
            pairs = join_skewed(pairs, signatures, side)
        pairs = pairs.withColumn("both_sizes", expr("of_a.size + of_b.size"))
        total_size = col("both_sizes")
        max_overlap = shiftright(
            total_size - symmetric_difference_lower_bound("of_a.bitmap", "of_b.bitmap"),
            1,
        )
        candidates = pairs.filter(self._is_enough(max_overlap, total_size))
        pairs = checkpoint_to_parquet(candidates.select("a", "b", total_size))
        n_pairs, n_shingles = pairs.agg(F.count("*"), F.sum(total_size)).first()
        if not n_pairs:
            return pairs.selectExpr("a", "b", "double(null) as similarity")

        n_batches = max(
            get_parallelism(pairs), math.ceil(n_shingles / _SHINGLES_PER_BATCH)
        )
        batch = pmod(xxhash64("a", "b"), lit(n_batches))
        doc_ids = pairs.select(
            batch.alias("batch"), explode(array("a", "b")).alias("doc_id")
        )
        texts = self.texts.join(
            broadcast_if_small(doc_ids.distinct(), 2 * n_pairs), "doc_id"
        )
        overlaps = (
            pairs.withColumn("pair_batch", batch)
            .groupBy("pair_batch")
            .cogroup(texts.groupBy("batch"))
            .applyInArrow(
                _make_similarity_fn(self.width),
                "a long, b long, both_sizes long, overlap long",
            )
        )
        matches = overlaps.filter(self._is_enough(col("overlap"), total_size))
        similarity = expr("overlap / (both_sizes - overlap) as similarity")
        return checkpoint_to_parquet(matches.select("a", "b", similarity))


def _make_similarity_fn(width: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def compute_overlap(pairs: pa.Table, docs: pa.Table) -> pa.Table:
        a, b = (
            pc.index_in(pairs[side], docs["doc_id"]).to_numpy() for side in ("a", "b")
        )
        overlap = count_shared_shingles(docs["text"].combine_chunks(), a, b, width)
        return pairs.select(["a", "b", "both_sizes"]).append_column(
            "overlap", pa.array(overlap)
        )

    return compute_overlap


def _shared_postings(sets: DataFrame, percent: int) -> DataFrame:
    """Build postings for each group's prefix tokens, pruning those that cannot yield a match."""
    set_hash = xxhash64("set_key")
    groups = sets.groupBy("size", "prefix").agg(
        F.min("doc_id").alias("leader"),
        (F.min(set_hash) != F.max(set_hash)).alias("is_mixed"),
    )
    postings = groups.select("*", posexplode("prefix").alias("position", "token"))
    # Frequent tokens are kept unconditionally, so they can be salted to avoid a skewed partition.
    salt = when(is_frequent("token"), col("leader"))
    # Members of a mixed group pair up on its first token, so other groups must find it there too.
    must_keep = is_frequent("token") | (col("is_mixed") & (col("position") == 0))
    token_window = Window.partitionBy("token", "salt")
    size_window = token_window.orderBy("size")
    # Maximum size of a matching set, assuming this is the first token the two sets share.
    size_limit = expr(f"(size - position) * {100 + percent} div {percent} - size")
    max_prev_limit = F.max(size_limit).over(
        size_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    can_match = (lead("size").over(size_window) <= size_limit) | (
        col("size") <= max_prev_limit
    )
    return (
        postings.withColumns({"salt": salt, "is_kept": must_keep})
        .withColumn("holders", F.count("*").over(token_window))
        .filter("is_kept or holders > 1")
        .withColumn("may_meet", can_match)
        .filter("is_kept or may_meet")
        .select("token", "leader", "size", "position", size_limit.alias("reach"))
    )


def _build_cells(members: DataFrame) -> DataFrame:
    """Build one cell per group and component, represented by its smallest member (``delegate``)."""
    return members.groupBy("leader", "component_id").agg(
        F.min("member").alias("delegate")
    )


def _cross_component_postings(postings: DataFrame, pivot_order: Column) -> DataFrame:
    """Return postings of tokens spanning multiple components, with each list's pivot and length."""
    posting = struct(
        pivot_order.alias("order"), "delegate", "component_id", "size", "reach"
    )
    token_stats = postings.groupBy("token").agg(
        F.min(posting).alias("pivot"),
        F.count("*").alias("list_length"),
        expr("named_struct('size', min(size), 'reach', max(reach)) as easiest"),
        (F.min("component_id") != F.max("component_id")).alias("is_open"),
    )
    joined = join_skewed(postings, token_stats.filter("is_open"), "token")
    return joined.filter(_passes_candidate_filter("easiest")).drop(
        "easiest", "is_open", "position"
    )


def _is_outside_pivot_component() -> Column:
    return col("component_id") != col("pivot.component_id")


def _passes_candidate_filter(other_col: str) -> Column:
    """Apply the size and position filter to a posting and the one in the struct ``other_col``."""
    return expr(f"size <= {other_col}.reach and {other_col}.size <= reach")


def _expand_cell_pairs(cell_pairs: DataFrame, members: DataFrame) -> DataFrame:
    pairs = cell_pairs
    for side in ("a", "b"):
        by_cell = members.select(struct("leader", "component_id").alias(side), "member")
        pairs = (
            join_skewed(pairs, by_cell, side)
            .withColumn(side, col("member"))
            .drop("member")
        )
    return pairs
