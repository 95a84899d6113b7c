"""A minimal perfect hash function for digests, using about three bits per key (BBHash; Limasset et al., 2017).

Each level hashes the remaining keys into a bit array with one bit per key. Keys that do not collide set
their bit, and the rest move on to the next level. A key's slot is the rank of its bit among the set bits,
so n keys map exactly to slots 0 to n - 1. An unknown key gets either no slot or another key's slot.
"""

from typing import NamedTuple

import numpy as np

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class PerfectHash(NamedTuple):
    """The size of each level and the levels' concatenated bit arrays. Keys are rows of 64-bit words."""

    level_sizes: list[int]
    bits: bytes

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the hash function for a set of distinct keys."""
        if len(np.unique(keys, axis=0)) < len(keys):
            raise ValueError("A perfect hash needs distinct keys")
        levels = []
        while len(keys):
            positions = _hash_to_slots(keys, len(levels), len(keys))
            levels.append(np.bincount(positions, minlength=len(keys)) == 1)
            keys = keys[~levels[-1][positions]]
        return cls(
            list(map(len, levels)),
            np.packbits(np.concatenate(levels)).tobytes() if levels else b"",
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key, or -1 if the key is definitely not in the set."""
        is_set = np.unpackbits(np.frombuffer(self.bits, np.uint8)).astype(bool)
        ranks = np.cumsum(is_set) - 1
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        offset = 0
        for level, size in enumerate(self.level_sizes):
            positions = offset + _hash_to_slots(keys[pending], level, size)
            is_hit = is_set[positions]
            slots[pending[is_hit]] = ranks[positions[is_hit]]
            pending, offset = pending[~is_hit], offset + size
        return slots


def _hash_to_slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """Hash keys to bit positions within a level. All words are mixed in, so distinct keys eventually stop colliding."""
    hashes = np.full(len(keys), level, np.uint64)
    for word in keys.T:
        hashes = (hashes + word) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return (hashes % np.uint64(size)).astype(np.int64)
