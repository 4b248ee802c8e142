"""A minimal perfect hash over 64-bit keys: n keys, slots 0 to n - 1, about three bits a key."""

from __future__ import annotations

import numpy as np

GOLDEN = 0x9E3779B97F4A7C15


def mixed(values: np.ndarray) -> np.ndarray:
    """Well-mixed 64-bit hashes of 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class PerfectHash:
    """Levels of bits.  A key that falls alone on a place of a level owns that bit; the others try the next.

    A key's slot is the number of set bits before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        before = np.cumsum([0, *(int(bits.sum()) for bits in levels)])
        self.ranks = [np.cumsum(bits, dtype=np.int64) - 1 + first for bits, first in zip(levels, before)]

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed(keys + np.uint64((level + 1) * GOLDEN % 2**64)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """``keys`` must be distinct."""
        levels = []
        while len(keys):
            size = -(-2 * len(keys) // 8) * 8
            places = cls._places(keys, len(levels), size)
            counts = np.bincount(places, minlength=size)
            levels.append(counts == 1)
            keys = keys[counts[places] > 1]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; a key outside the built set gets any slot, or -1."""
        found, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (bits, ranks) in enumerate(zip(self.levels, self.ranks)):
            places = self._places(keys[left], level, len(bits))
            own = bits[places]
            found[left[own]] = ranks[places[own]]
            left = left[~own]
        return found

    def to_lists(self) -> list[bytes]:
        return [np.packbits(bits).tobytes() for bits in self.levels]

    @classmethod
    def from_lists(cls, levels: list[bytes]) -> PerfectHash:
        return cls([np.unpackbits(np.frombuffer(b, np.uint8)).astype(bool) for b in levels])
