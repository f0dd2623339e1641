"""Read the elements of arbitrarily large JSON arrays as unparsed strings.

Spark's JSON reader processes an entire array in one task, and one malformed element invalidates all
of it. This module splits files on commas instead. A comma's meaning depends on everything before
it, so a first pass computes two end states for each split: one assuming it starts inside a string
and one assuming it does not. Chaining these gives each split's actual start state, and a second
pass extracts elements in parallel. Only elements that cross a split boundary are shuffled.
"""

import re
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from itertools import groupby, islice, pairwise
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count_if,
    explode,
    sort_array,
    struct,
    udf,
)
from pyspark.sql.types import StructType

from milepost.session import settings

# A newline also terminates a string, so a missing quote corrupts at most one line.
_STRING_PREFIX_PATTERN = r'"(?:[^"\\\n]|\\.)*+'
_CLOSED_STRING_PATTERN = re.compile(_STRING_PREFIX_PATTERN + r'["\n]')
_TOKEN_PATTERN = re.compile(_STRING_PREFIX_PATTERN + r'"?|[][{},:]')
_ROWS_PER_BATCH = 10_000

_Split = tuple[str, int]


class _Place(NamedTuple):
    """Parser state at a comma. Braces are not counted, as a malformed element may lack one."""

    in_string: bool = False
    open_lists: int = 0

    def after(self, fragment: str) -> "_Place":
        """Return the parser state at the next comma, after consuming ``fragment``."""
        unquoted, quote, _ = _CLOSED_STRING_PATTERN.sub(
            "", '"' * self.in_string + fragment
        ).partition('"')
        return _Place(
            bool(quote), self.open_lists + unquoted.count("[") - unquoted.count("]")
        )

    def starts_object(self, fragment: str) -> bool:
        """Return whether the fragment after this comma starts an object in the top-level array."""
        return (
            not self.in_string
            and self.open_lists <= 1
            and fragment.lstrip().startswith("{")
        )


def fixed_splits(spark: SparkSession) -> AbstractContextManager:
    """Keep file splits stable across passes in this context, even if the executor count changes."""
    min_partitions = str(spark.sparkContext.defaultParallelism)
    return settings(spark, {"spark.sql.files.minPartitionNum": min_partitions})


def read_elements(spark: SparkSession, path: str, is_array: Column) -> DataFrame:
    """Return one ``value`` row per element of the files whose ``_metadata`` satisfies ``is_array``.

    A missing brace or comma in one element does not affect the others. Each task buffers one object
    at a time, plus any non-object values that follow it. Call this function and materialize its
    result inside the same :func:`fixed_splits` block.
    """
    text_df = spark.read.text(path, lineSep=",").filter(is_array)
    fragments_df = text_df.select(
        "_metadata.file_path", "_metadata.file_block_start", "value"
    )
    start_states = _compute_split_start_states(fragments_df)

    def build_segments(
        split: _Split, fragments: Iterator[str]
    ) -> Iterator[tuple[bool, bool, str]]:
        state = start_states[split]
        buffer = []
        has_start = False
        for fragment in fragments:
            if state.starts_object(fragment):
                if buffer:
                    yield has_start, True, ",".join(buffer)
                buffer, has_start = [], True
            buffer.append(fragment)
            state = state.after(fragment)
        yield has_start, False, ",".join(buffer)

    segments_df = _map_splits(
        fragments_df, build_segments, "opens boolean, closes boolean, text string"
    )
    is_complete = col("opens") & col("closes")
    group_id = count_if("opens").over(
        Window.partitionBy("file").orderBy("start", "opens")
    )
    sorted_texts = sort_array(collect_list(struct("start", "text")))["text"]
    partial_groups = (
        segments_df.filter(~is_complete)
        .withColumn("number", group_id)
        .groupBy("file", "number")
    )
    merged_df = partial_groups.agg(array_join(sorted_texts, ",").alias("text"))
    elements = explode(
        udf(_split_elements, "array<string>", useArrow=True)("text")
    ).alias("value")
    return (
        segments_df.filter(is_complete)
        .select("text")
        .union(merged_df.select("text"))
        .select(elements)
    )


def _compute_split_start_states(fragments_df: DataFrame) -> dict[_Split, _Place]:
    """Return the parser state at the start of each split.

    Collects one small row per split to the driver, which already plans a read for each split.
    """

    def compute_end_states(_: _Split, fragments: Iterator[str]) -> Iterator[tuple]:
        unquoted_state = _Place(False)
        quoted_state = _Place(True)
        for fragment in fragments:
            unquoted_state = unquoted_state.after(fragment)
            quoted_state = quoted_state.after(fragment)
        yield ([unquoted_state._asdict(), quoted_state._asdict()],)

    schema = "ends array<struct<in_string boolean, open_lists bigint>>"
    start_states, state_by_file = {}, {}
    for file, offset, end_states in sorted(
        _map_splits(fragments_df, compute_end_states, schema).collect()
    ):
        start_states[file, offset] = state = state_by_file.get(file, _Place())
        end_state = end_states[state.in_string]
        state_by_file[file] = _Place(
            end_state.in_string, state.open_lists + end_state.open_lists
        )
    return start_states


def _map_splits(
    fragments_df: DataFrame,
    func: Callable[[_Split, Iterator[str]], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each split's fragments, prefixing its rows with ``file`` and ``start``."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for split, split_rows in groupby(rows, itemgetter(0, 1)):
            output_rows = (
                (*split, *row) for row in func(split, map(itemgetter(2), split_rows))
            )
            while batch_rows := list(islice(output_rows, _ROWS_PER_BATCH)):
                yield pa.record_batch(
                    list(map(pa.array, zip(*batch_rows))), output_schema.names
                )

    output_schema = StructType.fromDDL(f"file string, start bigint, {schema}")
    return fragments_df.mapInArrow(map_batches, output_schema)


def _split_elements(stretch: str) -> list[str]:
    """Split a segment of a JSON array on the commas between elements, without parsing them.

    An opening brace where a key is expected starts a new element.
    """
    content = stretch.lstrip().removeprefix("[")
    boundaries = [0]
    bracket_stack = []
    prev_token = ""
    for match in _TOKEN_PATTERN.finditer(content):
        token = match[0]
        if token == "{" and prev_token != ":" and bracket_stack[-1:] == ["{"]:
            bracket_stack.clear()
        if not bracket_stack:
            boundaries.append(match.start())
        if token in ("{", "["):
            bracket_stack.append(token)
        elif token in ("}", "]"):
            del bracket_stack[-1:]
        prev_token = token
    elements = (
        content[start:end].strip(", \t\r\n")
        for start, end in pairwise([*boundaries, None])
    )
    return [element for element in elements if element not in ("", "]")]
