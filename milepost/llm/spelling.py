"""Spelling variant detection: map each word to a much more frequent word at edit distance 1.

Neighbouring words are the pairs accepted by composing the vocabulary's minimal acceptor with a
one-edit transducer and with itself. No task holds the full acceptor. Two neighbours match before
and after their edit, so for each segment that may contain the edit, the words that match outside it
form a partition. Each partition is one initial state, from which the acceptor reads only that
segment.

Segments start as the two halves of a word. Those of an oversized partition are halved again, down
to a single letter if necessary. Every pair belongs to exactly one partition.
"""

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    expr,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    struct,
    translate,
    when,
    xxhash64,
)

from milepost.llm.arrays import code_points, runs
from milepost.llm.automata import build_minimal_acceptor, find_one_edit_pairs
from milepost.scale.joins import join_skewed
from milepost.session import checkpoint_to_parquet, get_shuffle_partitions

# Latin-1 letters. The range also includes the multiplication and division signs.
LETTER = "[A-Za-zÀ-ÿ]"
MIN_LENGTH = 6
WORDS_PER_PARTITION = 10_000

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

PairCallback = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], pa.RecordBatch]


def extract_word_occurrences(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every run of at least ``min_length`` letters.

    Only A-Z are lowercased. Null or empty text produces no rows. All input rows are processed,
    including duplicates and rows with a null id.
    """
    words = regexp_extract_all("text", lit(f"{LETTER}{{{max(min_length, 1)},}}"), 0)
    # lower() is much faster than translate(), but would also lowercase accented capitals.
    is_ascii = octet_length("word") == length("word")
    translated = translate("word", _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    occurrences = docs.select("doc_id", explode(words).alias("word"))
    return occurrences.withColumn(
        "word", when(is_ascii, lower("word")).otherwise(translated)
    )


def count_words(
    occurrences: DataFrame, min_length: int = MIN_LENGTH, min_count: int = 5
) -> DataFrame:
    """Return each ``word`` that meets ``min_length`` and ``min_count``, with its count ``n``."""
    counts = occurrences.filter(length("word") >= min_length).groupBy("word").count()
    return counts.toDF("word", "n").filter(col("n") >= min_count)


def near_words(
    vocabulary: DataFrame, words_per_partition: int = WORDS_PER_PARTITION
) -> DataFrame:
    """Return ``word``, ``other`` pairs one code point insertion, deletion or substitution apart.

    Each pair appears once, shorter word first, with ties broken lexicographically. Null and empty
    words are dropped, and repeated words are deduplicated.
    """

    def build_pairs(
        words: pa.RecordBatch, one: np.ndarray, other: np.ndarray
    ) -> pa.RecordBatch:
        return pa.record_batch(
            [words["word"].take(indices) for indices in (one, other)], ["word", "other"]
        )

    words = _merge_word_counts(vocabulary.select("word", lit(1).alias("n")))
    return _map_word_pairs(
        words, words_per_partition, build_pairs, "word string, other string"
    )


def group_variants(
    vocabulary: DataFrame,
    ratio: float = 5,
    words_per_partition: int = WORDS_PER_PARTITION,
) -> DataFrame:
    """Map each ``word``, with its count ``n``, to its canonical spelling.

    ``n_near`` is its number of neighbours (see :func:`near_words`). The most frequent neighbour,
    with ties broken in code point order, becomes its ``form`` if ``form_n`` is at least ``ratio``
    times ``n``; otherwise both are null. ``root`` is the end of the chain of forms, which may be
    the word itself.

    Rows with no word or no positive count are dropped, and counts for the same word are summed.
    Time and memory are linear in word length. The pairs are never shuffled.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1, or forms could lead in a circle")
    words = _merge_word_counts(vocabulary)
    schema = "word string, n long, n_near long, best string, best_n long"
    neighbour_stats = _map_word_pairs(
        words, words_per_partition, _summarize_neighbours, schema
    )
    top_neighbour = F.min(
        when(col("best_n") >= ratio * col("n"), struct(-col("best_n"), "best"))
    )
    forms = (
        neighbour_stats.unionByName(
            words.withColumn("n_near", lit(0)), allowMissingColumns=True
        )
        .groupBy("word", "n")
        .agg(F.sum("n_near").alias("n_near"), top_neighbour.alias("top"))
        .selectExpr("word", "top.best as form", "n", "n_near", "-top.col1 as form_n")
    )
    forms = checkpoint_to_parquet(forms)
    forms_with_roots = forms.join(_resolve_roots(forms), "word", "left")
    return forms_with_roots.selectExpr(
        "word", "form", "coalesce(root, word) as root", "n", "n_near", "form_n"
    )


def _merge_word_counts(vocabulary: DataFrame) -> DataFrame:
    grouped = vocabulary.filter("word != '' and n > 0").groupBy("word")
    return checkpoint_to_parquet(grouped.agg(F.sum("n").cast("long").alias("n")))


def _assign_partitions(words: DataFrame, words_per_partition: int) -> DataFrame:
    """Return one row per word and partition, with ``start`` and ``end`` bounding the edit position.

    ``span`` is the length of the shorter word in a pair, so each word appears under two spans. A
    partition hash collision only causes those partitions to be split earlier or to share a task.
    """
    pending = words.selectExpr(
        "*", "explode(array(length(word), length(word) - 1)) as span"
    )
    pending = pending.filter("span > 0").selectExpr("*", "0 as start", "span as end")
    assigned = []
    midpoint = "int((start + end) div 2)"
    split_expr = f"stack(2, start, {midpoint}, {midpoint}, end) as (start, end)"
    prefix_and_suffix = expr("left(word, start) || right(word, span - end)")
    partition_key = concat_ws(" ", prefix_and_suffix, "span", "start", "end")
    while True:
        pending = pending.selectExpr("word", "n", "span", split_expr).filter(
            "start < end"
        )
        pending = pending.withColumn("outside", partition_key).withColumn(
            "part", xxhash64("outside")
        )
        sizes = pending.filter("end - start > 1").groupBy("part").count()
        oversized = checkpoint_to_parquet(
            sizes.filter(col("count") > words_per_partition)
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, assigned, pending)
        pending = checkpoint_to_parquet(join_skewed(pending, oversized, "part", "left"))
        assigned.append(pending.filter("count is null").drop("count"))
        pending = pending.filter("count is not null")


def _map_word_pairs(
    words: DataFrame, words_per_partition: int, callback: PairCallback, schema: str
) -> DataFrame:
    """Apply ``callback`` to each batch of words and the row indices of its one-edit pairs."""

    def find_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sizes in _rebatch_by_partition(batches):
            chars, lengths = code_points(batch["stretch"])
            one, other, prefix_lengths = find_one_edit_pairs(
                build_minimal_acceptor(chars, lengths, sizes)
            )
            is_owned = prefix_lengths < batch["owned"].to_numpy()[one]
            yield callback(batch, one[is_owned], other[is_owned])

    # An insertion right after the segment belongs to the next segment, and a pair whose words are
    # both longer than the span belongs to the next span.
    owned_expr = "if(length(word) > span, 0, end - start + int(end = span)) as owned"
    segment_expr = (
        "substr(word, start + 1, end - start + length(word) - span) as stretch"
    )
    return (
        _assign_partitions(words, words_per_partition)
        .selectExpr("outside", segment_expr, owned_expr, "word", "n")
        .repartition(get_shuffle_partitions(words.sparkSession), "outside")
        .sortWithinPartitions("outside", "stretch")
        .mapInArrow(find_pairs, schema)
    )


def _rebatch_by_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Align sorted batches to partition boundaries and drop single-word partitions."""
    batch = next(batches, None)
    while batch is not None:
        next_batch = next(batches, None)
        sizes = runs(batch["outside"].dictionary_encode().indices.to_numpy())[1]
        sizes = sizes if next_batch is None else sizes[:-1]
        if (sizes > 1).any():
            yield batch[: sizes.sum()].filter(np.repeat(sizes > 1, sizes)), sizes[
                sizes > 1
            ]
        batch = (
            None
            if next_batch is None
            else pa.concat_batches([batch[sizes.sum() :], next_batch])
        )


def _summarize_neighbours(
    words: pa.RecordBatch, one: np.ndarray, other: np.ndarray
) -> pa.RecordBatch:
    """Return the neighbour count and most frequent neighbour of each word that has neighbours."""
    frequency_order = pc.sort_indices(
        words, [("n", "descending"), ("word", "ascending")]
    ).to_numpy()
    sources = np.append(one, other)
    neighbours = np.append(other, one)
    counts = np.bincount(sources)
    min_ranks = np.full(len(words), len(words))
    np.minimum.at(min_ranks, sources, np.argsort(frequency_order)[neighbours])
    row_indices = np.flatnonzero(counts)
    words = words.select(["word", "n"])
    top_neighbours = words.take(frequency_order[min_ranks[row_indices]])
    columns = [
        *words.take(row_indices).columns,
        counts[row_indices],
        *top_neighbours.columns,
    ]
    return pa.record_batch(columns, ["word", "n", "n_near", "best", "best_n"])


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Find the ``root`` of each word with a form by pointer jumping, halving the chains each pass."""
    pointers = forms.filter("form is not null").selectExpr("word", "form as root")
    while True:
        joined = checkpoint_to_parquet(
            join_skewed(pointers, pointers.toDF("root", "further"), "root", "left")
        )
        pointers = joined.selectExpr("word", "coalesce(further, root) as root")
        if joined.filter("further is not null").isEmpty():
            return pointers
