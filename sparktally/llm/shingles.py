"""Hashes of words and of runs of words, for whole blocks of texts at once."""

from __future__ import annotations

import numpy as np

MIX = np.uint64(0x9E3779B97F4A7C15)
MIX2 = np.uint64(0xD6E8FEB86659FD93)
HALF = np.uint64(32)
WHITE = b"\t\n\v\f\r "


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of the 64-bit values over all bits."""
    x = (x ^ (x >> HALF)) * MIX2
    x = (x ^ (x >> HALF)) * MIX2
    return x ^ (x >> HALF)


PLACES = 64
# A random number for every byte at each of the first places of a word.  A word's hash is their sum, so two words that
# differ anywhere share it by pure chance only, whatever pattern they follow.
_CODES = np.random.default_rng(64).integers(0, 1 << 64, PLACES << 8, np.uint64)
_LOWER_CODES = _CODES.reshape(PLACES, 256).copy()
_LOWER_CODES[:, 65:91] = _LOWER_CODES[:, 97:123]
_LOWER_CODES = _LOWER_CODES.ravel()


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` neighbouring values."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:n].copy()
    for i in range(1, width):
        out *= MIX
        out += hashes[i:i + n]
    return mix(out)


def word_hashes(texts: list[bytes], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts``, cut at ASCII white space, and the number of words of each text.

    ``lower`` takes A-Z as a-z.
    """
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    codes = _LOWER_CODES if lower else _CODES
    white = np.zeros(256, bool)
    white[list(WHITE)] = True
    gap = white[data]
    edge = np.flatnonzero(gap[1:] != gap[:-1]) + 1
    if len(gap) and not gap[0]:
        edge = np.r_[0, edge]
    starts, stops = edge[::2], edge[1::2]
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(texts), np.int64)
    sizes = stops - starts
    letters = np.flatnonzero(~gap)
    first = np.cumsum(sizes) - sizes
    place = np.arange(len(letters)) - np.repeat(first, sizes)
    values = codes[(place % PLACES) << 8 | data[letters]]
    far = np.flatnonzero(place >= PLACES)
    values[far] = mix(values[far] + (place[far] // PLACES).astype(np.uint64) * MIX)
    hashes = mix(np.add.reduceat(values, first))
    ends = np.cumsum([len(t) + 1 for t in texts])
    return hashes, np.diff(np.searchsorted(starts, ends), prepend=0)
