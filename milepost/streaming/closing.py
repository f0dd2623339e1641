"""Streams that emit each result once, after the watermark passes it, without dropping late data.

Spark's watermark follows the fastest source. These jobs follow the slowest instead, storing
per-source progress and pending data as regular rows. Rows that still arrive too late are written to
a side table.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)

from milepost.functions.clock import MICROS_PER_SECOND
from milepost.functions.nulls import is_true
from milepost.session import checkpoint
from milepost.sources.tables import Step, Table
from milepost.streaming.runtime import (
    BufferedQuery,
    Output,
    Run,
    Transform,
    get_late_table,
    start,
)

# Later than any possible report timestamp, in microseconds.
_MAX_WATERMARK = 10**18


class FinalizationRule(NamedTuple):
    """Defines what a job buffers and when results are final. Column arguments are the watermark."""

    is_late: Callable[[Column], Column]
    """Whether a new row is too late to process. The watermark is null for the first batch."""
    condense: Transform
    """Converts new rows to their buffered representation."""
    split: Callable[[DataFrame, Column], tuple[DataFrame, DataFrame]]
    """Splits the buffer into finalized results and rows that remain buffered."""


class Clock(NamedTuple):
    """Defines the watermark as the minimum progress of active sources minus ``disorder_seconds``.

    A source's progress is the latest ``ingest_ts`` it has delivered. A source is idle once the
    fastest source has advanced by ``idle_seconds`` since it last delivered data, so one that keeps
    delivering stays active however far it lags.
    """

    disorder_seconds: int
    source: str | None = None
    """The column identifying a row's source. If unset, the whole stream is a single source."""
    idle_seconds: int = 1


def start_finalizing(
    stream_df: DataFrame,
    target: Table,
    late_path: str | None,
    run: Run,
    rule: FinalizationRule,
    policy: Clock,
) -> BufferedQuery:
    """Append finalized results to ``target`` and late rows to a side table."""
    spark = stream_df.sparkSession
    late_table = get_late_table(target, late_path)
    state_table = Table(spark, f"{run.checkpoint}/open")

    def process_batch(batch_df: DataFrame, step: Step) -> None:
        batch_df = checkpoint(batch_df)
        state_df = state_table.read() if state_table.exists() else None
        sources_df, *watermarks = _advance_watermark(batch_df, state_df, policy)
        prev_watermark, watermark = (
            timestamp_micros(lit(micros).cast("bigint"))
            for micros in (
                watermarks[0],
                _MAX_WATERMARK if step == run.end else watermarks[1],
            )
        )
        is_late = is_true(rule.is_late(prev_watermark))
        buffered_df = rule.condense(batch_df.filter(~is_late))
        if state_df is not None:
            buffered_df = buffered_df.unionByName(
                state_df.filter("source is null").drop("source")
            )
        finalized_df, buffered_df = rule.split(buffered_df, watermark)
        late_table.append(batch_df.filter(is_late), step)
        target.append(finalized_df, step)
        # Save state last, so that a retried batch starts from the same state.
        source_state = struct("*", unix_micros(watermark).alias("watermark")).alias(
            "source"
        )
        state_table.replace(
            buffered_df.unionByName(
                sources_df.select(source_state), allowMissingColumns=True
            ),
            step,
        )

    run.require_open(target)
    query = start(stream_df, run, Output(state_table.has, process_batch))
    return BufferedQuery(
        query,
        lambda: process_batch(
            spark.createDataFrame([], stream_df.schema).limit(0), run.end
        ),
    )


def _advance_watermark(
    batch_df: DataFrame, state_df: DataFrame | None, policy: Clock
) -> tuple[DataFrame, int | None, int | None]:
    """Return the active sources and the watermarks before and after the batch."""
    source_name = (col(policy.source) if policy.source else lit("")).alias("name")
    sources_df = batch_df.select(
        source_name, unix_micros("ingest_ts").alias("progress")
    ).selectExpr("*", f"{_MAX_WATERMARK} as heard", "bigint(null) as watermark")
    if state_df is not None:
        sources_df = sources_df.union(
            state_df.filter("source is not null").select("source.*")
        )
    max_exprs = (F.max(column).alias(column) for column in sources_df.columns[1:])
    sources_df = checkpoint(sources_df.groupBy("name").agg(*max_exprs))
    max_progress, prev_watermark = sources_df.agg(
        F.max("progress"), F.max("watermark")
    ).first()

    last_seen = least("heard", lit(max_progress or 0))
    active_df = sources_df.select("name", "progress", last_seen.alias("heard"))
    active_df = active_df.filter(
        col("heard") > (max_progress or 0) - policy.idle_seconds * MICROS_PER_SECOND
    )
    candidate_watermark = (
        F.min("progress") - policy.disorder_seconds * MICROS_PER_SECOND
    )
    return (
        active_df,
        prev_watermark,
        active_df.agg(greatest(candidate_watermark, lit(prev_watermark))).first()[0],
    )
