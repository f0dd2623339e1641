"""Stateful streams in which each row's result depends on the device's previous rows.

Spark's per-key state sends all rows of a key to one task. To spread a high-volume device across
tasks, these jobs instead store their state as a few regular rows per key. The state rows are
prepended to the next micro-batch, which is then processed by a batch operator that splits hot keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from milepost.sources import layouts
from milepost.sources.tables import Table
from milepost.streaming.runtime import Run, Transform, append_to, start, upsert_into


def start_with_carryover(
    stream_df: DataFrame,
    target: Table,
    run: Run,
    process_batch: Transform,
    carry: Transform,
) -> StreamingQuery:
    """Apply ``process_batch`` to each batch plus its devices' state, as last selected by ``carry``.

    Both functions see a ``carried`` column that flags state rows. New rows that ``process_batch``
    flags with ``passes`` are appended to ``target``. State is saved last, so a retried batch starts
    from the same state.
    """
    state_table = Table(
        stream_df.sparkSession, f"{run.checkpoint}/carryover", layouts.DEVICE_LAYOUT
    )

    def process_with_state(batch_df: DataFrame) -> DataFrame:
        input_df = batch_df.withColumn("carried", lit(False))
        if state_table.exists():
            input_df = input_df.unionByName(
                state_table.matching(batch_df).withColumn("carried", lit(True))
            )
        return process_batch(input_df)

    def select_output_rows(result_df: DataFrame) -> DataFrame:
        return result_df.filter("passes and not carried").select(*stream_df.columns)

    state_output = upsert_into(
        state_table, lambda result_df: carry(result_df).select(*stream_df.columns)
    )
    return start(
        stream_df,
        run,
        append_to(target, select_output_rows),
        state_output,
        prepare=process_with_state,
    )


def get_latest_per_key(df: DataFrame, *key_cols: str) -> DataFrame:
    """Return the row with the highest ``seq`` for each key."""
    return (
        df.groupBy(*key_cols)
        .agg(max_by(struct("*"), "seq").alias("row"))
        .select("row.*")
    )
