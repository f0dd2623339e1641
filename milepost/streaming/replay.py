"""Replay historical data through a streaming job to rebuild its tables.

If order does not matter, the job streams the stored files directly. The files are unordered,
however, and some jobs need rows in arrival order. For those, the history is first split into
consecutive batches in one parallel pass. The job then processes one batch at a time, resuming from
its checkpoint as a scheduled run would.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size

from milepost.session import (
    settings,
    get_shared_dir,
    get_shuffle_partitions,
    new_scratch_path,
)
from milepost.sources import inputs
from milepost.sources.landing import Landing
from milepost.sources.tables import Table
from milepost.streaming.runtime import Run, StartedJob, retry_on_startup_timeout, finish

Job = Callable[..., StartedJob]

_BATCH_ROWS_PER_CORE = 2_000_000
_BATCH_BYTES_PER_CORE = 256 * 1024 * 1024
_MIN_ROWS_PER_TASK = 4_000

# On a mounted disk, Spark's default checkpoint file manager spawns several processes per file.
_MOUNTED_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    )
}


@dataclass(frozen=True)
class ReplayInput:
    """The input dataset ``name`` in ``data_dir``, to be replayed as a stream."""

    spark: SparkSession
    data_dir: str
    name: str
    order: Column | None = None
    """Numeric sort key that defines arrival order, if order matters."""
    columns: Sequence[str] = ("*",)
    """The columns to replay; the others may be null in the job's input."""

    @property
    def rows(self) -> DataFrame:
        """The input as a batch DataFrame."""
        return inputs.load(self.spark, self.data_dir, self.name).select(*self.columns)


def replay(job: Job, *sources: ReplayInput, min_batches: int = 2) -> None:
    """Run ``job`` with one stream per source until all rows are processed.

    The job must stop when it runs out of input. Either all sources are ordered or none is. Ordered
    sources are split into at least ``min_batches`` batches. The job is drained after the last one.
    """
    spark = sources[0].spark
    num_cores = spark.sparkContext.defaultParallelism
    total_rows = sum(source.rows.count() for source in sources)

    def process_streams(streams: list[DataFrame], is_last: bool) -> None:
        # Stateful streams cannot coalesce partitions adaptively, so use fewer for a small input.
        target_partitions = max(num_cores, total_rows // _BATCH_ROWS_PER_CORE)
        num_partitions = min(
            get_shuffle_partitions(spark),
            target_partitions,
            2 + total_rows // _MIN_ROWS_PER_TASK,
        )
        conf = {"spark.sql.shuffle.partitions": str(num_partitions)}
        if urlparse(get_shared_dir(spark)).scheme in ("", "file"):
            conf |= _MOUNTED_DISK_SETTINGS

        def run_job() -> None:
            with settings(spark, conf):
                started_job = job(*streams)
            finish(started_job, is_last)

        retry_on_startup_timeout(run_job)

    if all(source.order is None for source in sources):
        batch_bytes = _BATCH_BYTES_PER_CORE * num_cores
        process_streams(
            [
                inputs.read_input_stream(
                    spark, source.data_dir, source.name, batch_bytes
                )
                for source in sources
            ],
            is_last=True,
        )
        return

    num_batches = max(
        min_batches, math.ceil(total_rows / num_cores / _BATCH_ROWS_PER_CORE)
    )
    rows_per_file = max(
        _MIN_ROWS_PER_TASK, math.ceil(total_rows / num_batches / num_cores)
    )
    landing_zones = [
        Landing(spark, new_scratch_path(spark, "replay"), source.name)
        for source in sources
    ]
    staged_inputs = [
        zone.stage(_with_batch_number(source, num_batches), "delivery", rows_per_file)
        for zone, source in zip(landing_zones, sources)
    ]
    for batch_number in range(num_batches):
        is_last = batch_number == num_batches - 1
        for zone, source, staged_batches in zip(landing_zones, sources, staged_inputs):
            if batch_number in staged_batches:
                zone.release(staged_batches[batch_number])
            elif is_last:
                # Produce one batch even for empty input, so that the job creates its tables.
                zone.append(source.rows.limit(0))
        process_streams([zone.follow() for zone in landing_zones], is_last)


def rebuild(job: Job, *sources: ReplayInput, min_batches: int = 2) -> DataFrame:
    """Replay ``sources`` through ``job(*streams, path, run)`` and return the new table's rows."""
    spark = sources[0].spark
    scratch_dir = new_scratch_path(spark, "rebuild")
    path = f"{scratch_dir}/table"
    run = Run(f"{scratch_dir}/checkpoint")
    replay(lambda *streams: job(*streams, path, run), *sources, min_batches=min_batches)
    table = Table(spark, path)
    return table.read().drop(*table.layout.levels())


def _with_batch_number(source: ReplayInput, num_batches: int) -> DataFrame:
    """Add each row's batch number as ``delivery``. Rows with equal sort keys share a batch."""
    df = source.rows
    sort_key = source.order.cast("double")
    probabilities = [i / num_batches for i in range(1, num_batches)]
    sort_keys_df = df.select(sort_key.alias("position"))
    boundaries = (
        sort_keys_df.approxQuantile("position", probabilities, 0.02 / num_batches)
        if probabilities
        else []
    )
    boundaries_below = F.filter(
        lit(boundaries).cast("array<double>"), lambda boundary: sort_key > boundary
    )
    return df.withColumn("delivery", size(boundaries_below))
