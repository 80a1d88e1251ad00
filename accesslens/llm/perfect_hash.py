"""Minimal perfect hashing of 128-bit keys in numpy.

``n`` distinct keys get the slots 0 to n - 1, without gaps.  Keys fall into
small buckets; each bucket keeps one number that moves all of its keys to free
slots, the fullest buckets first.  A bucket of one key names its slot outright.
Keys outside the table get some slot too, so callers store the keys by slot
and compare.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from accesslens.llm.wordhash import mix

KEYS_PER_BUCKET = 3
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _moved(low: np.ndarray, high: np.ndarray, seed: np.ndarray, size: int) -> np.ndarray:
    return (mix(high ^ mix(low + seed * _STEP)) % np.uint64(size)).astype(np.int64)


def _bucket(low: np.ndarray, buckets: int) -> np.ndarray:
    return (mix(low) % np.uint64(buckets)).astype(np.int64)


@dataclass
class PerfectHash:
    """``moves`` holds per bucket a seed, or -1 - slot for a bucket of one key."""

    size: int
    moves: np.ndarray

    @classmethod
    def build(cls, low: np.ndarray, high: np.ndarray) -> PerfectHash:
        """The table for distinct keys, given as two arrays of 64 bits."""
        size = len(low)
        bucket = _bucket(low, size // KEYS_PER_BUCKET + 1)
        members, counts = np.argsort(bucket, kind="stable"), np.bincount(bucket, minlength=size // KEYS_PER_BUCKET + 1)
        first, free = np.cumsum(counts) - counts, np.ones(size, bool)
        moves = np.zeros(len(counts), np.int64)
        for b in np.argsort(-counts, kind="stable")[: np.count_nonzero(counts > 1)]:
            keys = members[first[b] : first[b] + counts[b]]
            seed, tries = 0, 16
            while True:
                seeds = np.arange(seed, seed + tries, dtype=np.uint64)[:, None]
                slots = _moved(low[keys], high[keys], seeds, size)
                ordered = np.sort(slots, axis=1)
                fits = np.flatnonzero(free[slots].all(axis=1) & (ordered[:, 1:] != ordered[:, :-1]).all(axis=1))
                if len(fits):
                    moves[b] = seed + fits[0]
                    free[slots[fits[0]]] = False
                    break
                seed, tries = seed + tries, min(4 * tries, 4096)
        moves[counts == 1] = -1 - np.flatnonzero(free)
        return cls(size, moves)

    def slots(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The slot of every key."""
        move = self.moves[_bucket(low, len(self.moves))]
        return np.where(move < 0, -1 - move, _moved(low, high, move.astype(np.uint64), self.size))
