"""Distributed prefix sums over linked lists stored as one row per element.

Each task contracts its adjacent elements into sublists, which form a shorter linked list. Once
that list is ranked, each element's prefix sum is the prefix sum of its sublist plus its local
prefix sum within the sublist.

The first pass partitions elements by id range. Later passes partition each element by either its
``id`` or its ``next``, chosen by hash, so a third of all links are contracted regardless of the
ids. The lists shrink geometrically, so the total shuffle volume is linear in the input size.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, least, lit, pmod, xxhash64

from milepost.scale.joins import join_skewed
from milepost.session import checkpoint_to_parquet

ELEMENTS_PER_TASK = 1 << 18


def prefix_sums(
    elements: DataFrame, weight_cols: Sequence[str], per_task: int = ELEMENTS_PER_TASK
) -> DataFrame:
    """Return the exclusive prefix sums of ``weight_cols`` for each ``id`` along its linked list.

    Ids must be unique integers, and ``next`` is the successor's id, or null at the tail. Weights
    must be integers; a weight of 1 yields each element's rank. Each task processes at most about
    ``per_task`` elements. The job fails if the links contain a cycle.
    """
    columns = ["id", "next", *weight_cols]
    local_cols = [f"_within_{name}" for name in weight_cols]
    schema = ", ".join(f"{name} long" for name in (*columns, "_head", *local_cols))
    df = elements.select(*(col(name).cast("long") for name in columns))
    partition_key = expr(f"id div {per_task}")
    levels = []
    while True:
        grouped = df.withColumn("_task", partition_key).groupBy("_task")
        contracted = grouped.applyInArrow(
            lambda table: _contract_sublists(table, weight_cols), schema
        )
        levels.append(checkpoint_to_parquet(contracted))
        df = levels[-1].filter("id = _head").select(*columns)
        n_sublists, n_links = df.agg(count("id"), count("next")).first()
        if not n_links:
            break
        endpoint_hash = least(
            *(xxhash64(coalesce(c, "id"), lit(len(levels))) for c in columns[:2])
        )
        partition_key = pmod(xxhash64(endpoint_hash), lit(-(-n_sublists // per_task)))

    sums = levels.pop().select("id", *local_cols).toDF("id", *weight_cols)
    for level in reversed(levels):
        offsets = level.select("id", "_head", *local_cols)
        joined = join_skewed(offsets, sums.withColumnRenamed("id", "_head"), "_head")
        sums = joined.selectExpr(
            "id", *(f"{a} + {b} as {a}" for a, b in zip(weight_cols, local_cols))
        )
    return sums


def _contract_sublists(elements: pa.Table, weight_cols: Sequence[str]) -> pa.Table:
    """Compute each element's sublist head and local prefix sums by pointer jumping.

    Each head row also holds the ``next`` pointer and total weights of its sublist.
    """
    ids = elements["id"].to_numpy()
    rows = np.arange(len(elements))
    weights = np.column_stack([elements[name].to_numpy() for name in weight_cols])
    successors = pc.index_in(elements["next"], elements["id"]).fill_null(-1).to_numpy()
    is_tail = successors < 0
    heads, local_sums = rows.copy(), np.zeros_like(weights)
    heads[successors[~is_tail]], local_sums[successors[~is_tail]] = (
        rows[~is_tail],
        weights[~is_tail],
    )
    is_head = heads == rows
    for _ in range(len(rows).bit_length()):
        local_sums, heads = local_sums + local_sums[heads], heads[heads]
    if not is_head[heads].all():
        raise ValueError("the links form a circle")

    tails = rows.copy()
    tails[heads[is_tail]] = rows[is_tail]
    totals = (local_sums + weights)[tails] * is_head[:, None]
    return pa.table(
        {"id": ids, "next": elements["next"].take(pa.array(tails, mask=~is_head))}
        | dict(zip(weight_cols, totals.T))
        | {"_head": ids[heads]}
        | {f"_within_{name}": sums for name, sums in zip(weight_cols, local_sums.T)}
    )
