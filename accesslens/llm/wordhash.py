"""Words of many texts as arrays of 64-bit hashes, without a Python object per word."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


@cache
def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base², ... modulo 2**64."""
    return _powers(base, 1 << max(10, n - 1).bit_length())[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (an invertible finaliser)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


GAP, IN_WORD, ALONE = range(3)

#: Scripts written without spaces: Thai and Lao, Burmese, Khmer, Tai, Javanese, Chinese and Japanese.
SPACELESS = [
    (0x0E00, 0x0EFF),
    (0x1000, 0x109F),
    (0x1780, 0x17FF),
    (0x1950, 0x19DF),
    (0x1A20, 0x1AAF),
    (0x3005, 0x3007),
    (0x3040, 0x30FF),
    (0x31F0, 0x31FF),
    (0x3400, 0x9FFF),
    (0xA980, 0xA9FF),
    (0xAA60, 0xAA7F),
    (0xF900, 0xFAFF),
    (0xFF66, 0xFF9F),
    (0x1B000, 0x1B16F),
    (0x20000, 0x3FFFF),
]


@cache
def kinds() -> np.ndarray:
    """Of every character, whether it is a gap, part of a word, or a word of its own."""
    kind = np.array([unicodedata.category(chr(c))[0] in "LMN" for c in range(sys.maxunicode + 1)], np.uint8)
    for first, last in SPACELESS:
        kind[first : last + 1] *= ALONE
    return kind


def word_hashes(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word: a run of letters and digits, or one character of a script without spaces."""
    raw = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    kind = np.zeros(len(raw) + 2, np.uint8)
    kind[1:-1] = kinds()[raw]
    edge = (kind[1:] != kind[:-1]) | (kind[1:] == ALONE)
    starts, stops = np.flatnonzero(edge & (kind[1:] != GAP)), np.flatnonzero(edge & (kind[:-1] != GAP))
    if not len(starts):
        return starts, np.empty(0, np.uint64)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(raw)), out=sums[1:])
    return starts, mix((sums[stops] - sums[starts]) * powers(_INVERSE, len(raw) + 1)[starts])


def chunks(texts: list[str], most: int = 1 << 22) -> list[tuple[int, int]]:
    """Ranges of ``texts`` with about ``most`` characters each, at least one text."""
    cuts, size = [0], 0
    for i, text in enumerate(texts):
        if size and size + len(text) > most:
            cuts.append(i)
            size = 0
        size += len(text)
    return [(a, b) for a, b in zip(cuts, [*cuts[1:], len(texts)]) if a < b]
