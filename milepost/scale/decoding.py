"""Distributed Viterbi decoding: the exact minimum-cost state sequence for trips of any length.

The min-plus product of a block's steps is one small cost matrix from each entry state to each exit
state. A trip's block matrices form a shorter instance of the same problem. Decoding it determines
the states at all block boundaries, and the blocks are then decoded in parallel.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from milepost.scale.groups import Group, map_groups


def viterbi_decode(steps: DataFrame) -> DataFrame:
    """Return the decoded ``state`` and ``previous_state`` for each ``trip_id`` and ``sample_no``.

    Each step has ``n_states`` and ``costs``, a row-major matrix of transition costs from the
    previous step's states to its own. The matrix for a trip's first step has a single row.
    ``block`` numbers bounded-size groups of consecutive steps.
    """
    steps = steps.select("trip_id", "block", "sample_no", "n_states", "costs")
    by_block = ["trip_id", "block"], ["sample_no"]
    schema = "trip_id bigint, block bigint, n_states int, costs array<double>"
    block_costs = map_groups(steps, *by_block, _multiply_block_matrices, schema)
    schema = "trip_id bigint, block bigint, entry int, exit int"
    boundaries = map_groups(
        block_costs, ["trip_id"], ["block"], _resolve_boundary_states, schema
    )
    schema = "trip_id bigint, sample_no bigint, previous_state int, state int"
    return map_groups(
        steps.join(boundaries, by_block[0]), *by_block, _decode_blocks, schema
    )


def find_viable_states(matrices: Sequence[np.ndarray]) -> np.ndarray:
    """Return a boolean mask, in step order, of a block's states that may be on the optimal path.

    A state is viable if it is on the minimum-cost path from some entry state to some exit state.
    Pruning the other states does not change the decoded sequence, regardless of the other blocks.
    """
    path_costs, backpointers = matrices[0], []
    for costs in matrices[1:]:
        candidate_costs = path_costs[:, :, None] + costs
        backpointers.append(candidate_costs.argmin(axis=1))
        path_costs = candidate_costs.min(axis=1)
    entry_states, states = np.indices(path_costs.shape)
    viable = [np.zeros(costs.shape[1], bool) for costs in matrices]
    viable[-1][:] = True
    for step in reversed(range(len(backpointers))):
        states = backpointers[step][entry_states, states]
        viable[step][states] = True
    return np.concatenate(viable)


def _iter_cost_matrices(steps: pd.DataFrame) -> Iterable[np.ndarray]:
    return (costs.reshape(-1, n) for costs, n in zip(steps["costs"], steps["n_states"]))


def _multiply_block_matrices(blocks: list[Group]) -> pd.DataFrame:
    rows = []
    for key, steps in blocks:
        product = reduce(
            lambda a, b: (a[:, :, None] + b).min(axis=1), _iter_cost_matrices(steps)
        )
        rows.append((*key, product.shape[1], product.ravel()))
    return pd.DataFrame(rows, columns=["trip_id", "block", "n_states", "costs"])


def _resolve_boundary_states(trips: list[Group]) -> pd.DataFrame:
    paths = [_viterbi_path(_iter_cost_matrices(blocks), 0, None) for _, blocks in trips]
    return _with_states(trips, ["trip_id", "block"], paths, "entry", "exit")


def _decode_blocks(blocks: list[Group]) -> pd.DataFrame:
    paths = [
        _viterbi_path(_iter_cost_matrices(s), s["entry"].iat[0], s["exit"].iat[0])
        for _, s in blocks
    ]
    return _with_states(
        blocks, ["trip_id", "sample_no"], paths, "previous_state", "state"
    )


def _with_states(
    groups: list[Group],
    key_cols: list[str],
    paths: list[list[int]],
    from_col: str,
    to_col: str,
) -> pd.DataFrame:
    pdf = pd.concat([steps for _, steps in groups])[key_cols]
    from_states, to_states = (
        [state for p in paths for state in p[part]] for part in (np.s_[:-1], np.s_[1:])
    )
    return pdf.assign(**{from_col: from_states, to_col: to_states})


def _viterbi_path(
    matrices: Iterable[np.ndarray], entry_state: int, exit_state: int | None
) -> list[int]:
    """Return the minimum-cost path: ``entry_state`` followed by the state after each step.

    If ``exit_state`` is None, the path ends in the lowest-cost state.
    """
    path_costs, backpointers = None, []
    for costs in matrices:
        if path_costs is None:
            path_costs = np.where(np.arange(len(costs)) == entry_state, 0, np.inf)
        candidate_costs = path_costs[:, None] + costs
        backpointers.append(candidate_costs.argmin(axis=0))
        path_costs = candidate_costs.min(axis=0)
    states = [path_costs.argmin() if exit_state is None else exit_state]
    for predecessors in reversed(backpointers):
        states.append(predecessors[states[-1]])
    return states[::-1]
