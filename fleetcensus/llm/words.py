"""Vectorized word splitting and hashing for batches of text, without creating Python strings."""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetcensus.llm.arrays import mix64, slice_by_cost

CHUNK_BYTES = 2 << 20

# Odd multipliers for two independent rolling hashes.
BASE = 0xD6E8FEB86659FD93
OTHER_BASE = 0xA0761D6478BD6435

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_LONG_RANGE = 64


def text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries by ``text`` size, to bound a task's working memory."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        yield from slice_by_cost(batch, sizes, CHUNK_BYTES)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated UTF-8 bytes and their offsets. Nulls are treated as empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range, consuming eight bytes of every range per step."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = mix64(
        mix64(lengths) ^ (uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    )
    pending = np.flatnonzero((lengths > 8) & (lengths <= _LONG_RANGE))
    for offset in range(8, _LONG_RANGE, 8):
        remaining = lengths[pending] - offset
        block = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ block)
        pending = pending[remaining > 8]
    for idx in np.flatnonzero(lengths > _LONG_RANGE):
        digest = hashlib.blake2b(data[starts[idx] : ends[idx]], digest_size=8).digest()
        hashes[idx] = int.from_bytes(digest)
    return hashes


def rolling_hashes(
    hashes: np.ndarray, starts: np.ndarray, width: int | np.ndarray, base: int = BASE
) -> np.ndarray:
    """Hash the window of ``width`` words at each of ``starts``, at a cost independent of width."""
    powers = np.cumprod(np.full(len(hashes), base, np.uint64))
    inverses = np.cumprod(np.full(len(hashes), pow(base, -1, 2**64), np.uint64))
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers, out=prefix_sums[1:])
    return mix64((prefix_sums[starts + width] - prefix_sums[starts]) * inverses[starts])


@dataclass(frozen=True)
class Words:
    """Words as byte ranges of ``data``. Text ``i`` spans words ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> "Words":
        """Split texts on ASCII whitespace, lowercasing ASCII letters if ``lower`` is set."""
        data, text_bounds = text_buffer(texts)
        if lower:
            data = data + (data - np.uint8(ord("A")) < 26) * np.uint8(
                ord("a") - ord("A")
            )
        in_word = ~is_space(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, text_bounds))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_ranges(self.data, self.starts, self.ends)
