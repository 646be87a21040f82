"""Word shingles of texts as sorted sets of 64-bit hashes, computed in bulk."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from geotag_analytics.llm.columns import utf8

SHINGLE_WORDS = 5

_BYTES = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that each bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LETTERS = mix(_LOWER.astype(np.uint64) + np.uint64(1))
_PLACES = mix(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)


def _word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word, A to Z in lower case, and where each text's words begin."""
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    starts = offsets[:-1][np.diff(offsets) > 0]
    begins[starts] = inside[starts]
    at = np.flatnonzero(begins)
    if not len(at):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    lengths = np.diff(np.append(at, len(data)))
    powers = np.full(int(lengths.max()), 0x9E3779B97F4A7C15, np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    place = np.arange(at[0], len(data)) - np.repeat(at, lengths)
    terms = np.where(inside[at[0] :], _LETTERS[data[at[0] :]] * powers[place], np.uint64(0))
    return mix(np.add.reduceat(terms, at - at[0])), np.searchsorted(at, offsets)


def shingle_sets(column: pa.Array, width: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The distinct shingles of each text, sorted.

    A text of fewer words than ``width`` has its whole sequence as one shingle; a
    text without words, or null, has none.
    """
    words, first = _word_hashes(*utf8(column))
    if len(words) >= width:
        every = sum(words[k : len(words) - width + 1 + k] * _PLACES[k] for k in range(width))
        every = mix(every)
    sets = []
    for start, stop in zip(first[:-1], first[1:]):
        if stop - start >= width:
            sets.append(np.unique(every[start : stop - width + 1]))
        else:
            few = words[start:stop]
            whole = (few * _PLACES[: len(few)]).sum(dtype=np.uint64) + np.uint64(len(few))
            sets.append(mix(np.array([whole], np.uint64)) if len(few) else few)
    return sets
