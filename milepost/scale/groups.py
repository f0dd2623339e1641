"""Grouped pandas functions optimized for large numbers of small groups.

``applyInPandas`` makes one Arrow round trip per group, which dominates the runtime when groups have
only a few rows. Here Spark sorts the groups, and each Arrow batch contains thousands of them.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import StructType

from milepost.session import get_shuffle_partitions

Group = tuple[tuple, pd.DataFrame]


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    func: Callable[[list[Group]], pd.DataFrame],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to lists of complete groups, each a key and its rows sorted by ``order_by``.

    Keys must not be null, and the caller must bound the group size.
    """
    keys = list(keys)

    def map_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return map(func, _iter_complete_groups(batches, keys))

    # Spark skips a shuffle by the keys after a join on them, but AQE may then broadcast or split
    # that join and scatter a group across partitions. A shuffle by the key hash is not skipped.
    partitioned = df.repartition(
        get_shuffle_partitions(df.sparkSession), xxhash64(*keys)
    )
    return partitioned.sortWithinPartitions(*keys, *order_by).mapInPandas(
        map_partition, schema
    )


def _iter_complete_groups(
    batches: Iterator[pd.DataFrame], keys: list[str]
) -> Iterator[list[Group]]:
    """Split sorted batches into groups, buffering the last one as it may span batches."""
    current_key, chunks = None, []

    def build_group() -> Group:
        return current_key, (
            chunks[0] if len(chunks) == 1 else pd.concat(chunks, ignore_index=True)
        )

    for batch in batches:
        key_values = batch[keys].to_numpy(dtype=object)
        boundaries = np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
        groups = []
        for start, end in pairwise([0, *boundaries, len(batch)]):
            key = tuple(key_values[start])
            if chunks and key != current_key:
                groups.append(build_group())
                chunks = []
            current_key = key
            chunks.append(batch.iloc[start:end])
        if groups:
            yield groups
    if chunks:
        yield [build_group()]
