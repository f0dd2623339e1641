"""Split texts into pretokens, the units that byte-level BPE encodes independently.

Pretokens are the matches of :data:`SPLIT_PATTERN`. Their boundaries can be derived from the classes
of adjacent characters, so a whole batch is split with a few vectorized operations.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from milepost.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    code_points,
    utf8_bytes,
)

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Suffixes that the pattern matches after an apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Python treats these control characters as whitespace, but Unicode does not.
_SEPARATORS = "\x1c\x1d\x1e\x1f"

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_BOUNDARY_SEARCH_BYTES = 4_096


def chunk_texts(texts: pa.Array, chunk_bytes: int) -> tuple[pa.Array, np.ndarray]:
    """Return text chunks of up to roughly ``chunk_bytes``, and the chunk count per text.

    Chunking does not change the pretokens: splits occur where the character class changes, but
    never after whitespace or an apostrophe, which may belong to the next pretoken.
    """
    (data, offsets), split_offsets = utf8_bytes(texts), []
    for pos in range(chunk_bytes, len(data), chunk_bytes):
        char_starts = pos + np.flatnonzero(
            (data[pos : pos + _BOUNDARY_SEARCH_BYTES] & 0xC0) != 0x80
        )
        if len(char_starts) < 3:
            continue
        char_codes, _ = code_points(
            to_binary_array(data, char_starts[[0, -1]]).view(pa.string())
        )
        classes = _classify_code_points(char_codes)
        can_end_chunk = (classes != _SPACE) & (char_codes != ord("'"))
        split_offsets += char_starts[1:-1][
            can_end_chunk[:-1] & (classes[:-1] != classes[1:])
        ][:1].tolist()
    chunks = to_binary_array(
        data, np.sort(np.append(offsets, np.array(split_offsets, np.int64)))
    )
    return (
        chunks.view(pa.string()),
        np.diff(np.searchsorted(split_offsets, offsets)) + 1,
    )


def pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all pretokens in order as UTF-8 bytes, and the count per text (0 for a null text)."""
    data, byte_offsets = utf8_bytes(texts)
    char_codes, lengths = code_points(texts)
    char_starts = np.flatnonzero((data & 0xC0) != 0x80)
    starts = char_starts[_pretoken_start_mask(char_codes, counts_to_offsets(lengths))]
    return to_binary_array(data, np.append(starts, len(data))), np.diff(
        np.searchsorted(starts, byte_offsets)
    )


def _pretoken_start_mask(char_codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    classes = _classify_code_points(char_codes)
    is_text_boundary = np.zeros(len(char_codes) + 1, dtype=bool)
    is_text_boundary[offsets] = True
    is_start = is_text_boundary.copy()
    is_start[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last character of a whitespace run; if it is a space, attach it to what follows.
    is_space = classes == _SPACE
    last_spaces = np.flatnonzero(
        is_space[:-1] & ~is_space[1:] & ~is_text_boundary[1:-1]
    )
    is_start[last_spaces] = True
    is_start[last_spaces + 1] = char_codes[last_spaces] != ord(" ")

    apostrophes = np.flatnonzero((char_codes == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for i, letter in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + i]]
            matches = matches[char_codes[matches + i] == ord(letter)]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
    return is_start[:-1]


def _classify_code_points(char_codes: np.ndarray) -> np.ndarray:
    lookup = np.zeros(char_codes.max(initial=0) + 1, dtype=np.uint8)
    lookup[char_codes] = 1
    unique_codes = np.flatnonzero(lookup)
    characters = [chr(code) for code in unique_codes.tolist()]
    char_array = pa.array(characters, pa.string())
    masks = (
        pc.utf8_is_alpha(char_array),
        pc.utf8_is_numeric(char_array),
        [char.isspace() and char not in _SEPARATORS for char in characters],
    )
    lookup[unique_codes] = np.select(
        [np.array(m, dtype=bool) for m in masks], [_LETTER, _NUMBER, _SPACE]
    )
    return lookup[char_codes]
