"""Words of many texts at once, as 64-bit hashes in flat numpy arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: The separators of words: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACES = b" \t\n\x0b\x0c\r"

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_BASE = 0x9E3779B97F4A7C15


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = values.astype(np.uint64, copy=True)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    values ^= values >> np.uint64(33)
    return values


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))

# One bit for each trait a character can give its word.
_TRAITS = np.zeros(256, np.uint8)
_TRAITS[list(range(ord("a"), ord("z") + 1))] = 1
_TRAITS[list(range(ord("A"), ord("Z") + 1))] = 2
_TRAITS[list(b"0123456789")] = 4
_TRAITS[list(b".,;:'\"()-?")] = 8
_TRAITS[list(b"!#$%&*+/<=>@[\\]^_`{|}~")] = 16


class Words(NamedTuple):
    """Start and end byte of each word, its hash, and the first word of each row (rows + 1 entries)."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def split_words(data: np.ndarray, offsets: np.ndarray, lower: bool = True, breaks: np.ndarray = _IS_SPACE) -> Words:
    """The words of rows that lie one after another in ``data``; no word spans two rows.

    ``breaks`` marks the bytes between words, white space unless given.
    """
    space = breaks[data]
    inside = ~space
    starts = inside.copy()
    starts[1:] &= space[:-1]
    ends = inside.copy()
    ends[:-1] &= space[1:]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts[edges] = inside[edges]
    lasts = edges[edges > 0] - 1
    ends[lasts] = inside[lasts]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(start, end, hash_spans(LOWER[data] if lower else data, start, end), np.searchsorted(start, offsets))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans are in order and don't overlap."""
    if not len(start):
        return np.zeros(0, np.uint64)
    length = end - start
    powers = np.full(int(length.max()), _BASE | 1, np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    ends = np.cumsum(length)
    place = np.arange(int(ends[-1])) - np.repeat(ends - length, length)
    at = place + np.repeat(start, length)
    return mix(np.add.reduceat(_BYTE_VALUES[data[at]] * powers[place], ends - length) + length.astype(np.uint64))


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """The distinct hashes, sorted, of all runs of ``size`` words; fewer words count as one run, none as no run."""
    if not len(words):
        return np.zeros(0, np.uint64)
    width = min(size, len(words))
    total = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        total = total * np.uint64(_BASE) + words[k : len(words) - width + 1 + k]
    return np.unique(mix(total + np.uint64(width)))


def word_shapes(data: np.ndarray, words: Words) -> np.ndarray:
    """Which kinds of characters each word has, as a number below 32."""
    if not len(words.start):
        return np.zeros(0, np.uint64)
    bounds = np.stack([words.start, words.end], axis=1).ravel()
    return np.bitwise_or.reduceat(np.append(_TRAITS[data], np.uint8(0)), bounds)[::2].astype(np.uint64)
