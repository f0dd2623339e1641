"""Minimal acyclic acceptors and their composition with a one-edit transducer, as flat arrays.

An acceptor holds several sorted word lists, each with its own initial state. Every word ends with
an arc labelled ``END``, which leads to the only final state.

The transducer has two states, before and after the edit. A word may only end in the latter::

    before --x:x------> before
    before --x:y------> after     for x < y, a substitution
    before --:y x:x---> after     for x != y, an insertion before x, which may be END
    after  --x:x------> after

Deletions and the remaining substitutions are the same pairs reversed. These conditions leave
exactly one path per pair, with the edit at the first position where the two words differ.
"""

from typing import NamedTuple

import numpy as np

from milepost.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    group_indices,
    positions_in_group,
    runs,
)

END, FINAL = 0, 0

# A label is a code point plus one.
_LABEL_BITS = 21


class Acceptor(NamedTuple):
    """A minimal automaton. The outgoing arcs of state ``s`` are ``bounds[s]:bounds[s + 1]``."""

    initial: np.ndarray
    """The initial state of each word list."""
    first_words: np.ndarray
    """The index of each list's first word."""
    bounds: np.ndarray
    labels: np.ndarray
    targets: np.ndarray
    skips: np.ndarray
    """Word count under the state's earlier arcs. Summing along a path gives its word's index."""

    def arcs_of(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the source's index in ``states`` and the arc index for every outgoing arc."""
        counts = self.bounds[states + 1] - self.bounds[states]
        state_idx = group_indices(counts)
        return state_idx, self.bounds[states][state_idx] + positions_in_group(counts)


class _Layer(NamedTuple):
    """The arcs of a composition that read the n-th symbol. States are numbered per layer."""

    sources: np.ndarray
    targets: np.ndarray
    left_skips: np.ndarray
    right_skips: np.ndarray
    edited: np.ndarray
    accepts: np.ndarray


def build_minimal_acceptor(
    codepoints: np.ndarray, lengths: np.ndarray, list_sizes: np.ndarray
) -> Acceptor:
    """Build the minimal acceptor for consecutive word lists, each sorted and deduplicated.

    ``codepoints`` holds the concatenated code points of all words. Their trie is minimised
    bottom-up, following Revuz (1992): states of the same height are merged if their arcs match.
    """
    symbols = np.insert(
        codepoints.astype(np.int64) + 1, counts_to_offsets(lengths)[1:], END
    )
    sources, labels, skips, heights = _build_trie(symbols, lengths + 1, list_sizes)
    roots, targets = np.split(np.arange(len(heights)), [len(list_sizes)])
    bounds = np.searchsorted(sources, np.arange(len(heights) + 1))
    trie = Acceptor(
        roots, counts_to_offsets(list_sizes)[:-1], bounds, labels, targets, skips
    )

    by_height = np.argsort(heights, kind="stable")
    leaves, *levels = np.split(by_height, runs(heights[by_height])[0][1:])
    node_to_state = np.full(len(heights), FINAL)
    representatives = [leaves[:1]]
    n_states = 1
    for nodes in levels:
        state_idx, arcs = trie.arcs_of(nodes)
        packed_arcs = node_to_state[targets[arcs]] << _LABEL_BITS | labels[arcs]
        signatures = to_binary_array(
            packed_arcs.view(np.uint8), 8 * counts_to_offsets(np.bincount(state_idx))
        )
        classes = signatures.dictionary_encode().indices.to_numpy()
        node_to_state[nodes] = n_states + classes
        representatives.append(nodes[np.unique(classes, return_index=True)[1]])
        n_states += len(representatives[-1])

    state_idx, arcs = trie.arcs_of(np.concatenate(representatives))
    bounds = counts_to_offsets(np.bincount(state_idx))
    arrays = bounds, labels[arcs], node_to_state[targets[arcs]], skips[arcs]
    return Acceptor(node_to_state[roots], trie.first_words, *arrays)


def find_one_edit_pairs(
    acceptor: Acceptor,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find all word pairs at edit distance 1 within each list.

    Returns both word indices and the common prefix length. The shorter word comes first, or the
    lexicographically smaller one if the lengths are equal.
    """
    states = np.arange(len(acceptor.initial))
    left = right = acceptor.first_words
    prefix_lengths, pairs = np.zeros_like(states), []
    for layer in _trim(_compose(acceptor)):
        start, end = (
            np.searchsorted(layer.sources, states, side) for side in ("left", "right")
        )
        path = group_indices(end - start)
        arcs = start[path] + positions_in_group(end - start)
        left = left[path] + layer.left_skips[arcs]
        right = right[path] + layer.right_skips[arcs]
        states, prefix_lengths = (
            layer.targets[arcs],
            prefix_lengths[path] + ~layer.edited[arcs],
        )
        pairs.append(np.array([left, right, prefix_lengths])[:, layer.accepts[arcs]])
    return tuple(np.concatenate(pairs, axis=1))


def _build_trie(
    symbols: np.ndarray, lengths: np.ndarray, list_sizes: np.ndarray
) -> list[np.ndarray]:
    """Build a trie and return each arc's source, label and skip count, and each node's height.

    Nodes are numbered breadth-first, so the i-th arc leads to the i-th non-root node.
    """
    words = np.arange(len(lengths))
    starts = counts_to_offsets(lengths)
    nodes = group_indices(list_sizes)
    first_words = counts_to_offsets(list_sizes)[:-1]
    levels = []
    heights = [np.maximum.reduceat(lengths, first_words)]
    node_offset = 0
    for depth in range(lengths.max()):
        labels = symbols[starts[words] + depth]
        heads, sizes = runs(nodes << _LABEL_BITS | labels)
        parents = nodes[heads]
        levels.append(
            (node_offset + parents, labels[heads], words[heads] - first_words[parents])
        )
        heights.append(np.maximum.reduceat(lengths[words], heads) - depth - 1)
        node_offset = node_offset + len(first_words)
        first_words = words[heads]
        words = words[labels != END]
        nodes = group_indices(sizes)[labels != END]
    return [*map(np.concatenate, zip(*levels)), np.concatenate(heights)]


def _compose(acceptor: Acceptor) -> list[_Layer]:
    """Build the reachable part of the acceptor-transducer-acceptor composition."""
    _, _, bounds, labels, targets, skips = acceptor
    arc_keys = group_indices(np.diff(bounds)) << _LABEL_BITS | labels

    def match_arcs(
        left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        idx, left_arcs = acceptor.arcs_of(left)
        lookup_keys = right[idx] << _LABEL_BITS | labels[left_arcs]
        right_arcs = np.searchsorted(arc_keys, lookup_keys).clip(max=len(arc_keys) - 1)
        is_match = arc_keys[right_arcs] == lookup_keys
        return idx[is_match], left_arcs[is_match], right_arcs[is_match]

    left = right = acceptor.initial
    edited = np.zeros(len(left), dtype=bool)
    layers = []
    while len(left):
        # Each transition is (source, left arc, right arc, extra skips, edit state).
        source, left_arcs, right_arcs = match_arcs(left, right)
        transitions = [(source, left_arcs, right_arcs, 0, edited[source])]

        unedited = np.flatnonzero(~edited)
        idx, arcs = acceptor.arcs_of(left[unedited])
        source = unedited[idx][labels[arcs] != END]
        arcs = arcs[labels[arcs] != END]
        n_greater = bounds[left[source] + 1] - arcs - 1
        idx = group_indices(n_greater)
        transitions.append(
            (
                source[idx],
                arcs[idx],
                arcs[idx] + 1 + positions_in_group(n_greater),
                0,
                True,
            )
        )

        idx, left_arcs, right_arcs = match_arcs(left[source], targets[arcs])
        differs = labels[left_arcs] != labels[arcs[idx]]
        idx, left_arcs, right_arcs = (
            idx[differs],
            left_arcs[differs],
            right_arcs[differs],
        )
        transitions.append((source[idx], left_arcs, right_arcs, skips[arcs[idx]], True))

        columns = zip(*(np.broadcast_arrays(*transition) for transition in transitions))
        source, left_arcs, right_arcs, extra_skips, edited = map(
            np.concatenate, columns
        )
        left, right = targets[left_arcs], targets[right_arcs]
        state_keys = (left * len(bounds) + right) << 1 | edited
        _, unique_idx, target = np.unique(
            state_keys, return_index=True, return_inverse=True
        )
        accepts = edited & (left == FINAL)
        layers.append(
            _Layer(
                source,
                target,
                skips[left_arcs],
                skips[right_arcs] + extra_skips,
                edited,
                accepts,
            )
        )
        left, right, edited = left[unique_idx], right[unique_idx], edited[unique_idx]
    return layers


def _trim(layers: list[_Layer]) -> list[_Layer]:
    """Prune arcs that cannot reach an accepting arc, and sort the rest by source state."""
    trimmed = []
    live_states = np.zeros(0, dtype=np.int64)
    for layer in reversed(layers):
        arcs = np.flatnonzero(
            layer.accepts | np.isin(layer.targets, live_states, kind="table")
        )
        arcs = arcs[np.argsort(layer.sources[arcs])]
        trimmed.append(_Layer(*(column[arcs] for column in layer)))
        live_states = layer.sources[arcs]
    return trimmed[::-1]
