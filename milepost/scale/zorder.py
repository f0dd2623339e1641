"""An adaptive Z-order key with split points based on the data distribution.

A Z-order key interleaves the bits of several columns, so that rows with nearby keys are close in
every column. With fixed interleaving, a nearly constant column wastes its bits, and equal-sized
files straddle cells. Here every bit halves the rows of its cell, always between two distinct
values, using the column with the least pruning so far. The resulting cells are balanced, and a
point lookup reads only one side of every split on its column.

Split points are chosen from a sample with a fixed size per cell. They affect only the data layout.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    get,
    lit,
    unix_micros,
    xxhash64,
)
from pyspark.sql.types import NumericType, StringType, TimestampType

SAMPLES_PER_CELL = 64
MAX_CELLS = 1 << 15


@dataclass
class _Node:
    """A k-d tree node, which is a leaf (cell) if ``column`` is None.

    Otherwise values >= ``cut`` go to child ``low + 1``, and the rest to child ``low``.
    """

    low: int
    path: str
    column: int | None = None
    cut: Any = None


def with_z_cell(
    df: DataFrame, columns: Sequence[str], max_cells: int, output_col: str
) -> DataFrame:
    """Add ``output_col`` with each row's Z-order cell ID, numbered consecutively from 0.

    There are at most ``max_cells`` cells. Nulls sort first. If rows that are equal in all
    ``columns`` exceed one cell, they are split by a hash of their other numeric, string and
    timestamp columns.
    """
    if not columns or not 0 < max_cells <= MAX_CELLS:
        raise ValueError(f"name at least one column, and from 1 to {MAX_CELLS} cells")
    hashed_types = NumericType | StringType | TimestampType
    tiebreaker = xxhash64(
        *columns, *(f.name for f in df.schema if isinstance(f.dataType, hashed_types))
    )
    key_exprs = [*(_cast_to_comparable(df, column) for column in columns), tiebreaker]
    keys_df = df.select(*(expr.alias(f"key_{i}") for i, expr in enumerate(key_exprs)))

    sample_size = SAMPLES_PER_CELL * max_cells
    sample = keys_df.sample(
        fraction=min(1.0, sample_size / max(df.count(), 1)), seed=0
    ).toArrow()
    nodes = _build_tree(sample, max_cells)

    def get_node_value(values: list, dtype: str) -> Column:
        return get(from_json(lit(json.dumps(values)), f"array<{dtype}>"), output_col)

    split_conditions = [
        expr
        >= get_node_value(
            [node.cut if node.column == i else None for node in nodes], dtype
        )
        for i, (expr, (_, dtype)) in enumerate(zip(key_exprs, keys_df.dtypes))
    ]
    next_bit = coalesce(*split_conditions, lit(False)).cast("int")
    # One projection per bit keeps the generated code small.
    df = df.withColumn(output_col, lit(0))
    for _ in range(max(len(node.path) for node in nodes)):
        df = df.withColumn(
            output_col, get_node_value([node.low for node in nodes], "int") + next_bit
        )
    z_keys = sorted(node.path for node in nodes if node.column is None)
    cell_ids = {path: cell_id for cell_id, path in enumerate(z_keys)}
    return df.withColumn(
        output_col, get_node_value([cell_ids.get(node.path) for node in nodes], "int")
    )


def _cast_to_comparable(df: DataFrame, column: str) -> Column:
    dtype = df.select(column).schema[0].dataType
    if isinstance(dtype, TimestampType):
        return unix_micros(column)
    return col(column).cast("double" if isinstance(dtype, NumericType) else "string")


def _build_tree(sample: pa.Table, max_cells: int) -> list[_Node]:
    ranks = [
        pc.rank(c, null_placement="at_start", tiebreaker="dense").to_numpy()
        for c in sample
    ]
    nodes = [_Node(0, "")]
    tiebreaker_idx = len(ranks) - 1
    # A column's selectivity is the fraction of all rows that a lookup on it still has to read.
    stack = [(0, np.arange(len(sample)), max_cells, np.ones(len(ranks)))]
    while stack:
        node_id, row_ids, budget, selectivity = stack.pop()
        if budget == 1 or len(row_ids) < 2:
            continue
        candidates = sorted(
            range(tiebreaker_idx),
            key=lambda i: (-selectivity[i].round(2), (i + node_id) % tiebreaker_idx),
        )
        col_idx = next(
            (i for i in (*candidates, tiebreaker_idx) if np.ptp(ranks[i][row_ids])),
            None,
        )
        if col_idx is None:
            continue
        row_ids = row_ids[np.argsort(ranks[col_idx][row_ids])]
        boundaries = np.flatnonzero(np.diff(ranks[col_idx][row_ids])) + 1
        split_idx = boundaries[
            np.abs(boundaries - len(row_ids) * (budget // 2) / budget).argmin()
        ]
        left_budget = min(max(round(budget * split_idx / len(row_ids)), 1), budget - 1)

        node = nodes[node_id]
        node.low, node.column = len(nodes), col_idx
        node.cut = sample[col_idx][row_ids[split_idx]].as_py()
        for bit, child_row_ids, child_budget in zip(
            "01", np.split(row_ids, [split_idx]), (left_budget, budget - left_budget)
        ):
            split_fraction = np.where(
                np.arange(len(ranks)) == col_idx, len(child_row_ids) / len(row_ids), 1
            )
            stack.append(
                (len(nodes), child_row_ids, child_budget, selectivity * split_fraction)
            )
            nodes.append(_Node(len(nodes), node.path + bit))
    return nodes
