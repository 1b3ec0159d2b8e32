"""A minimal perfect hash function: ``n`` known keys map to 0 .. n - 1 without collisions.

Implements the multi-level bit arrays of Limasset et al., "Fast and Scalable Minimal Perfect Hashing
for Massive Key Sets" (SEA 2017). Each key sets a bit in the first level where it has no collision.
Its slot is the rank of that bit, i.e. the number of set bits before it. A lookup probes fewer than
two levels on average.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import BinaryIO

import numpy as np

from fleetcensus.llm.arrays import counts_to_bounds, mix64

_bit_position = (
    2  # Bits allocated per remaining key at each level (gamma in the paper).
)


@dataclass(frozen=True)
class PerfectHash:
    """The bit arrays of all levels as concatenated 64-bit words, with each level's word count."""

    level_words: np.ndarray
    words: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the hash function for a set of 64-bit integers."""
        keys, levels = np.unique(keys), []
        while len(keys):
            num_bits = 64 * -(-_bit_position * len(keys) // 64)
            bit_idx = _bit(keys, len(levels), num_bits)
            is_unique = np.bincount(bit_idx, minlength=num_bits) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            keys = keys[~is_unique[bit_idx]]
        sizes = np.array([len(level) for level in levels], "<i8")
        return cls(sizes, np.concatenate([np.empty(0, "<u8"), *levels]))

    @classmethod
    def read(cls, stream: BinaryIO) -> "PerfectHash":
        """Deserialise the output of :meth:`to_bytes`, advancing ``stream`` just past it."""
        num_levels = int.from_bytes(stream.read(8), "little")
        sizes = np.frombuffer(stream.read(8 * num_levels), "<i8")
        return cls(sizes, np.frombuffer(stream.read(8 * int(sizes.sum())), "<u8"))

    def to_bytes(self) -> bytes:
        """Serialise the level count, level sizes and words as little-endian 64-bit integers."""
        header = len(self.level_words).to_bytes(8, "little")
        return header + self.level_words.tobytes() + self.words.tobytes()

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. An unknown key maps to -1 or to the slot of some known key."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (start, size) in enumerate(
            zip(counts_to_bounds(self.level_words), self.level_words)
        ):
            word_idx, bit_offset = np.divmod(
                64 * start + _bit(keys[pending], level, 64 * size), 64
            )
            mask = np.uint64(1) << bit_offset.astype(np.uint64)
            rank = self._set_before[word_idx] + np.bitwise_count(
                self.words[word_idx] & (mask - 1)
            )
            found = self.words[word_idx] & mask > 0
            slots[pending[found]], pending = rank[found], pending[~found]
            if not len(pending):
                break
        return slots

    @cached_property
    def _set_before(self) -> np.ndarray:
        return counts_to_bounds(np.bitwise_count(self.words))


def _bit(keys: np.ndarray, level: int, num_bits: int) -> np.ndarray:
    return (mix64(mix64(keys), level) % np.uint64(num_bits)).astype(np.int64)
