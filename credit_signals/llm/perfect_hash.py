"""A minimal perfect hash function over the keys of one shard (Limasset et al., 2017).

Keys are hashed into a bit array. Keys with no collision set their bit, and colliding keys are rehashed into a smaller
array at the next level. A key's slot is its rank: the number of set bits before its own. This takes about three bits
per key.
"""

from typing import NamedTuple

import numpy as np

_BITS_PER_UNPLACED_KEY = 2
_MAX_LEVELS = 100

# The increment and the multipliers of the SplitMix64 generator.
_INCREMENT = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB


class PerfectHash(NamedTuple):
    """A minimal perfect hash, stored as each level's size in bits and the concatenated bit arrays of all levels."""

    level_bits: list[int]
    bits: bytes

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build a hash that maps ``keys``, distinct rows of unsigned 64-bit words, onto ``range(len(keys))``."""
        levels = []
        while len(keys):
            if len(levels) == _MAX_LEVELS:
                raise ValueError("the keys of a perfect hash must be distinct")
            n_bits = -(-len(keys) * _BITS_PER_UNPLACED_KEY // 64) * 64
            positions = _hash_positions(keys, len(levels), n_bits)
            levels.append(np.bincount(positions, minlength=n_bits) == 1)
            keys = keys[~levels[-1][positions]]
        packed_levels = [
            np.packbits(level, bitorder="little").tobytes() for level in levels
        ]
        return cls([len(level) for level in levels], b"".join(packed_levels))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Look up the slot of each key. A key outside the build set maps to -1 or to another key's slot."""
        words = np.frombuffer(self.bits, "<u8")
        popcounts = np.bitwise_count(words).astype(np.int64)
        word_ranks = np.cumsum(popcounts) - popcounts
        slots = np.full(len(keys), -1)
        unresolved, level_offset = np.arange(len(keys)), 0
        for level, n_bits in enumerate(self.level_bits):
            word_idx, bit_idx = np.divmod(
                level_offset + _hash_positions(keys[unresolved], level, n_bits), 64
            )
            mask = np.uint64(1) << bit_idx.astype(np.uint64)
            is_set = (words[word_idx] & mask) != 0
            slots[unresolved[is_set]] = (
                word_ranks[word_idx] + np.bitwise_count(words[word_idx] & (mask - 1))
            )[is_set]
            unresolved = unresolved[~is_set]
            level_offset = level_offset + n_bits
        return slots


def _hash_positions(keys: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    state = np.full(len(keys), (level + 1) * _INCREMENT % 2**64, np.uint64)
    for word in keys.T:
        state ^= word
        state = (state ^ (state >> 30)) * _FIRST_MULTIPLIER
        state = (state ^ (state >> 27)) * _SECOND_MULTIPLIER
        state ^= state >> 31
    return (state % n_bits).astype(np.int64)
