"""Run streaming queries that write to multiple outputs with exactly-once semantics."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Protocol

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from milepost.session import settings, run_concurrently
from milepost.sources import layouts
from milepost.sources.files import Folder
from milepost.sources.tables import WRITE_SETTINGS, Step, Table

Transform = Callable[[DataFrame], DataFrame]

_POLL_SECONDS = 10
_SLOW_START = "Python worker failed to connect back"
_SLOW_START_RETRIES = 3
# Spark disables adaptive query execution for stateful streams. The writes are regular batch jobs
# and need it to avoid one small file per state partition.
_BATCH_SETTINGS = {"spark.sql.adaptive.enabled": "true", **WRITE_SETTINGS}


@dataclass(frozen=True)
class Run:
    """The checkpoint location and trigger interval of a stream.

    ``every`` is an interval such as "10 seconds". If unset, the stream processes the available data
    and stops.
    """

    checkpoint: str
    every: str | None = None

    def branch(self, name: str) -> "Run":
        """Return a copy with its own checkpoint, for one query of a multi-query job."""
        return Run(f"{self.checkpoint}/{name}", self.every)

    @property
    def end(self) -> Step:
        """The step under which a job flushes its buffered results at end of input."""
        return Step(f"end of {self.checkpoint}", 0)

    def watermark_ms(self, spark: SparkSession) -> int:
        """Return the watermark of the micro-batch that this thread is writing.

        Spark writes it to the offset log before the batch starts and reuses that entry on retry.
        """
        batch_id = spark.sparkContext.getLocalProperty("streaming.sql.batchId")
        offset_entry = Folder(spark, self.checkpoint).read_text(f"offsets/{batch_id}")
        _, metadata, *_ = offset_entry.splitlines()
        return json.loads(metadata)["batchWatermarkMs"]

    def require_open(self, target: Table) -> None:
        """Raise if the job has already been drained, as resuming it would duplicate results."""
        if target.has(self.end):
            raise ValueError(
                f"the job at {self.checkpoint} has ended; use a new checkpoint"
            )


class BufferedQuery(NamedTuple):
    """A running job that buffers results until they are final."""

    query: StreamingQuery
    drain: Callable[[], None]
    """Flushes all buffered results and permanently ends the job. Call after the query stops."""


StartedJob = StreamingQuery | BufferedQuery | Sequence[StreamingQuery]


class Appendable(Protocol):
    """A sink that supports appending rows."""

    def has(self, step: Step) -> bool: ...

    def append(self, rows: DataFrame, step: Step) -> None: ...


def _identity(rows: DataFrame) -> DataFrame:
    return rows


class Output(NamedTuple):
    """A write performed for each micro-batch."""

    is_done: Callable[[Step], bool]
    write: Callable[[DataFrame, Step], None]
    select: Transform = _identity


def append_to(target: Appendable, transform: Transform = _identity) -> Output:
    """Create an output that appends each transformed batch to ``target``."""
    return Output(target.has, target.append, transform)


def append_new_to(table: Table, transform: Transform = _identity) -> Output:
    """Create an output that appends the transformed rows whose key is not yet in ``table``."""
    return Output(table.has, table.append_new, transform)


def upsert_into(target: Table, transform: Transform = _identity) -> Output:
    """Create an output that upserts each transformed batch into ``target``."""
    return Output(target.has, target.upsert, transform)


def get_late_table(target: Table, path: str | None) -> Table:
    """Return the side table for late rows at ``path``, which defaults to ``<target>-late``."""
    return Table(
        target.spark, path or f"{target.path}-late", layouts.INGEST_TIME_LAYOUT
    )


def start(
    stream_df: DataFrame,
    run: Run,
    *outputs: Output,
    mode: str = "append",
    prepare: Transform = _identity,
    after_batch: Callable[[], None] | None = None,
    sequential: bool = True,
) -> StreamingQuery:
    """Apply ``prepare`` to each micro-batch and write the outputs sequentially or concurrently.

    Spark retries an interrupted batch. Outputs that already committed it are skipped, but
    ``after_batch`` is still called.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if query_id is None:
            raise RuntimeError(
                "repeated batches cannot be recognized with PYSPARK_PIN_THREAD off"
            )
        step = Step(query_id, batch_id)
        pending_outputs = [output for output in outputs if not output.is_done(step)]
        if pending_outputs:
            with settings(batch_df.sparkSession, _BATCH_SETTINGS):
                _write_outputs(prepare(batch_df), pending_outputs, step, sequential)
        else:
            # Stateful operators commit their state only if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
        if after_batch:
            after_batch()

    trigger = {"processingTime": run.every} if run.every else {"availableNow": True}
    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", run.checkpoint
    )
    return writer.trigger(**trigger).foreachBatch(write_batch).start()


def finish(job: StartedJob, input_ended: bool = False) -> None:
    """Wait for a job's queries to terminate. If one fails, stop the others and raise its error.

    If ``input_ended`` is set, a buffered job is then drained.
    """
    if isinstance(job, BufferedQuery):
        finish(job.query)
        return job.drain() if input_ended else None
    active_queries = [job] if isinstance(job, StreamingQuery) else job
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in active_queries:
            query.stop()


def retry_on_startup_timeout(run_job: Callable[[], None]) -> None:
    """Run a job, retrying from its checkpoint if Python worker startup times out.

    The Python process that plans a stateful stream has a fixed ten-second startup timeout in Spark,
    which a busy driver can exceed.
    """
    for _ in range(_SLOW_START_RETRIES):
        try:
            return run_job()
        except StreamingQueryException as error:
            if _SLOW_START not in str(error):
                raise
    return run_job()


def _write_outputs(
    rows: DataFrame, outputs: Sequence[Output], step: Step, sequential: bool
) -> None:
    def write_output(output: Output) -> None:
        output.write(output.select(rows), step)

    if len(outputs) > 1:
        rows.persist()
    try:
        if sequential:
            for output in outputs:
                write_output(output)
        else:
            run_concurrently(
                rows.sparkSession, [partial(write_output, output) for output in outputs]
            )
    finally:
        rows.unpersist()
