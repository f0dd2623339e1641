"""DataFrame utilities shared by the corpus operators."""

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    max_by,
    monotonically_increasing_id,
    shiftright,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from milepost.scale.components import connected_components
from milepost.scale.joins import join_skewed
from milepost.session import checkpoint_to_parquet

BROADCAST_ROWS = 500_000
EDGES_PER_TASK = 500_000

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_ROW_INDEX_BITS = 33


def get_parallelism(df: DataFrame) -> int:
    """Return the cluster's default parallelism (the number of concurrent tasks)."""
    return df.sparkSession.sparkContext.defaultParallelism


def broadcast_if_small(df: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint if ``count`` is at most ``BROADCAST_ROWS``. Assumes fixed-width rows."""
    return broadcast(df) if count <= BROADCAST_ROWS else df


def uniform(*values: Column | str) -> Column:
    """Hash ``values`` to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*values), 11) / float(1 << 53)


def collect_top_n(df: DataFrame, size: int, *order: Column | str) -> pa.Table:
    """Collect the first ``size`` rows sorted by ``order``, which defaults to all columns.

    Filters by rank because a limit would send ``size`` rows from every partition through a single
    task. ``df`` is read twice, so it should be materialized or be the output of a shuffle.
    """
    ranked = with_rank(df, *order or df.columns).filter(col("rank") < size)
    return ranked.toArrow().sort_by("rank").drop_columns("rank")


def deduplicate_by_id(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Keep the row with the greatest ``order_col`` for each ``key``, dropping null keys.

    If there are no duplicates, only the key column is shuffled.
    """
    df = df.filter(col(key).isNotNull())
    if not df.groupBy(key).count().filter("count > 1").count():
        return df
    packed = df.select(key, order_col, struct("*").alias("row"))
    max_row = max_by("row", struct(order_col, to_json("row")))
    return packed.groupBy(key).agg(max_row.alias("row")).select("row.*")


def with_rank(df: DataFrame, *order: Column | str) -> DataFrame:
    """Add ``rank``, a zero-based row number by ``order``, without a single-partition window.

    ``df`` is read twice, so it should be materialized.
    """
    indexed = checkpoint_to_parquet(
        df.orderBy(*order).withColumn("rank", monotonically_increasing_id())
    )
    indexed = indexed.withColumn("_part", shiftright("rank", _ROW_INDEX_BITS))
    row_counts = dict(sorted(indexed.groupBy("_part").count().collect()))
    offsets = accumulate(row_counts.values(), initial=0)
    shifts = [
        offset - (part_id << _ROW_INDEX_BITS)
        for part_id, offset in zip(row_counts, offsets)
    ]
    schema = pa.schema({"_part": pa.int64(), "_shift": pa.int64()})
    shifts_df = df.sparkSession.createDataFrame(
        pa.table([list(row_counts), shifts], schema=schema)
    )
    ranked = indexed.join(broadcast(shifts_df), "_part")
    return ranked.withColumn("rank", col("rank") + col("_shift")).drop(
        "_part", "_shift"
    )


def smallest_linked(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the edges ``a``-``b`` to ``component_id``, its component's lowest id."""
    labels = connected_components(edges.select("a", "b"), EDGES_PER_TASK)
    min_ids = labels.groupBy("component").agg(F.min("node").alias("component_id"))
    return join_skewed(labels, min_ids, "component").select("node", "component_id")
