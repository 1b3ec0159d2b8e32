"""Batch-encode texts with a ``tokenizers`` vocabulary, encoding each distinct pre-token once.

A *pre-token* is a word plus its leading whitespace. Word-level and byte-level BPE tokenizers never
merge across pre-token boundaries, so a text's token ids are those of its pre-tokens, concatenated.
"""

import os
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer

from fleetcensus.llm.arrays import counts_to_bounds, run_sums
from fleetcensus.llm.words import hash_ranges, is_space, text_buffer

REMEMBERED_PRE_TOKENS = 1_500_000

_MAX_CACHE_MISSES_PER_CALL = 4096
_VALIDATION_TEXT = " It's  a trial,\ttext: 12 34\u00a0  é ñ.\r\n\n  End of the line \n"

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition, serialized with the job so executors do not need the file."""

    definition: str
    size: int

    @classmethod
    def load(cls, path: str | os.PathLike) -> "Vocabulary":
        """Load a tokenizer file, rejecting tokenizers that merge across pre-token boundaries."""
        definition = Path(path).read_text(encoding="utf-8")
        encoder = Encoder(definition)
        expected_ids = encoder.tokenizer.encode(
            _VALIDATION_TEXT, add_special_tokens=False
        ).ids
        if encoder.encode(pa.array([_VALIDATION_TEXT])).ids().tolist() != expected_ids:
            raise ValueError(f"{path} does not encode a text word by word")
        return cls(definition, max(encoder.tokenizer.get_vocab().values()) + 1)


@dataclass(frozen=True)
class EncodedBatch:
    """Pre-tokens and their token ids. Text ``i`` spans pre-tokens ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    cuts: np.ndarray
    bounds: np.ndarray
    token_counts: np.ndarray
    first_in_pool: np.ndarray
    pool: np.ndarray

    def char_counts(self) -> np.ndarray:
        """Count the code points in each pre-token."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        return np.diff(self.cuts - np.searchsorted(continuations, self.cuts))

    def tokens_per_text(self) -> np.ndarray:
        """Count the tokens in each text."""
        return run_sums(self.token_counts, self.bounds)

    def ids(self) -> np.ndarray:
        """Return the concatenated token ids of all texts."""
        offsets = counts_to_bounds(self.token_counts)
        shift = np.repeat(self.first_in_pool - offsets[:-1], self.token_counts)
        return self.pool[shift + np.arange(offsets[-1])]


class Encoder:
    """A per-task tokenizer with a bounded cache of encoded pre-tokens."""

    def __init__(self, definition: str):
        self._definition = definition
        self._forget()

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The underlying tokenizer, single-threaded because Spark already runs a task per core."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer

    def encode(self, texts: pa.Array) -> EncodedBatch:
        """Encode texts without truncating them or adding special tokens."""
        if (
            len(self._keys) > REMEMBERED_PRE_TOKENS
            or len(self._pool) > 8 * REMEMBERED_PRE_TOKENS
        ):
            self._forget()
        data, text_bounds = text_buffer(texts)
        byte_offsets = _pre_token_boundaries(data, text_bounds)
        codes, keys = pd.factorize(
            hash_ranges(data, byte_offsets[:-1], byte_offsets[1:]), sort=True
        )
        representatives = np.empty(len(keys), np.int64)
        representatives[codes] = np.arange(len(codes))

        is_cache_miss = self._keys[np.searchsorted(self._keys, keys)] != keys
        raw = data.tobytes()
        miss_idx = representatives[is_cache_miss]
        ranges = zip(
            byte_offsets[miss_idx].tolist(), byte_offsets[miss_idx + 1].tolist()
        )
        new_pre_tokens = [
            raw[start:end].decode(errors="replace") for start, end in ranges
        ]
        self._learn(keys[is_cache_miss], new_pre_tokens)

        cache_idx = np.searchsorted(self._keys, keys)
        bounds = np.searchsorted(byte_offsets, text_bounds)
        counts = self._counts[cache_idx][codes]
        pool_offsets = self._firsts[cache_idx][codes]
        return EncodedBatch(
            data, byte_offsets, bounds, counts, pool_offsets, self._pool
        )

    def _forget(self) -> None:
        # The maximum uint64 is a sentinel key that keeps every binary search result in bounds.
        self._keys = np.array([2**64 - 1], np.uint64)
        self._firsts, self._counts = np.zeros(1, np.int32), np.zeros(1, np.int32)
        self._pool = np.empty(0, np.uint32)

    def _learn(self, sorted_keys: np.ndarray, pre_tokens: list[str]) -> None:
        ids = [
            encoding.ids
            for start in range(0, len(pre_tokens), _MAX_CACHE_MISSES_PER_CALL)
            for encoding in self.tokenizer.encode_batch_fast(
                pre_tokens[start : start + _MAX_CACHE_MISSES_PER_CALL],
                add_special_tokens=False,
            )
        ]
        counts = np.fromiter(map(len, ids), np.int32)
        insert_idx = np.searchsorted(self._keys, sorted_keys)
        self._keys = np.insert(self._keys, insert_idx, sorted_keys)
        self._firsts = np.insert(
            self._firsts, insert_idx, len(self._pool) + counts_to_bounds(counts)[:-1]
        )
        self._counts = np.insert(self._counts, insert_idx, counts)
        self._pool = np.concatenate(
            [self._pool, np.fromiter(chain.from_iterable(ids), np.uint32)]
        )


def _pre_token_boundaries(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Split at text bounds and where ASCII whitespace follows a known non-whitespace character."""
    is_whitespace = is_space(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_whitespace[1:] & ~is_whitespace[:-1]
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    is_boundary[
        after_multibyte[np.isin(data[after_multibyte - 2], _UNICODE_SPACE_BYTES)]
    ] = False
    is_boundary[text_bounds] = True
    return np.flatnonzero(is_boundary)
