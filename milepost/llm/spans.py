"""Helpers for returning text matches as a column of spans and for redacting them."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce

SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"
SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class Span(NamedTuple):
    """A text range in code point offsets; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


SpanFinder = Callable[[pa.Array], Iterable[tuple[int, list[Span]]]]
"""Given texts, yields the rows that may have findings, each with its spans ordered by start."""


def iter_matching_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """Yield the index and text of rows matching an RE2 pattern, converting only those to Python."""
    for row_idx in pc.indices_nonzero(
        pc.match_substring_regex(texts, pattern)
    ).to_pylist():
        yield row_idx, texts[row_idx].as_py()


def spans_in(text: Column | str, finder: SpanFinder) -> Column:
    """Return a column of the spans reported by ``finder``. Null text gives an empty array."""

    @arrow_udf(SPANS_SCHEMA)
    def find_spans(texts: pa.Array) -> pa.Array:
        spans_by_row = dict(finder(texts))
        return pa.array(
            [spans_by_row.get(row_idx, []) for row_idx in range(len(texts))],
            SPANS_ARROW_TYPE,
        )

    return find_spans(text)


def redact(docs: DataFrame, finder: SpanFinder, placeholder: str) -> DataFrame:
    """Replace every span with ``placeholder``, merging overlapping spans.

    All rows and columns are preserved. ``n_chars``, if present, is recomputed for redacted rows.
    """

    @arrow_udf("string")
    def redact_spans(texts: pa.Array) -> pa.Array:
        redacted_texts = [None] * len(texts)
        for row_idx, spans in finder(texts):
            if spans:
                redacted_texts[row_idx] = placeholder.join(
                    _split_around_spans(texts[row_idx].as_py(), spans)
                )
        return pa.array(redacted_texts, pa.string())

    redacted_col = redact_spans("text")
    columns = {"text": coalesce(redacted_col, "text")}
    if "n_chars" in docs.columns:
        length = F.length(redacted_col).cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = coalesce(length, "n_chars")
    return docs.withColumns(columns)


def _split_around_spans(text: str, spans: list[Span]) -> Iterator[str]:
    offset = 0
    for span in spans:
        if span.start >= offset:
            yield text[offset : span.start]
        offset = max(offset, span.end)
    yield text[offset:]
