"""Remove passages that occur more than once in a corpus, using fixed-size blocks as anchors.

Each document is split into non-overlapping blocks of half the window length, so every passage of
``window`` words contains at least one full block. The algorithm is seed-and-extend:

1. Index the blocks, and probe the index with every sliding window of the same length.
2. Extend each hit left and right to every ``window``-word passage that contains it. An extension
   is confirmed if another hit extends to the same words. Extensions are matched by fingerprint, so
   a passage with a million copies costs a million entries and no pairwise comparisons.
3. Merge overlapping confirmed extensions into maximal repeated spans.

Probe keys are 32 bits wide, because a false positive only costs a failed extension. Extensions use
63-bit fingerprints and are partitioned into bounded-size buckets by a second, independent hash.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetcensus.llm import parcels
from fleetcensus.llm.arrays import enumerate_runs, to_list_array, mix64, run_bounds
from fleetcensus.llm.rows import texts_by_id
from fleetcensus.llm.words import OTHER_BASE, Words, rolling_hashes, text_chunks
from fleetcensus.workspace import checkpoint

_SPANS_SCHEMA = "spans array<struct<start: long, end: long>>"

# Column dtypes of shuffled entries: key, document id, word position and indexed flag.
_PROBE_DTYPES = ("u4", "i8", "i4", "?")
_EXTENSION_DTYPES = ("u8", "i8", "i4", "?")
_LOCATION_DTYPES = ("i8", "i4")

_MATCHED_KEY = np.uint64(0)
_FREQUENCY_THRESHOLD = 4


def remove_repeated_passages(documents: DataFrame, window: int = 35) -> DataFrame:
    """Remove every word that is part of a repeated sequence of ``window`` consecutive words.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are
    removed, including repeats within a document, and matching always uses the original input.
    Returns ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` (zero-based word positions,
    end exclusive) and ``text``, the remaining words joined by single spaces.

    Null text is treated as empty, and no words are removed from texts shorter than the window. Long
    texts are not truncated. Rows with a null ``doc_id`` are dropped, and the rest are deduplicated
    by ``doc_id``, keeping the maximum text. Empty input returns an empty result. Other columns are
    ignored, regardless of name.
    """
    if window < 1:
        raise ValueError("window must be at least one word")
    texts = texts_by_id(documents)
    num_buckets = parcels.bucket_count(texts)
    block_size = (window + 1) // 2

    def emit_probes(batches):
        for chunk in text_chunks(batches):
            words = Words.of(chunk["text"])
            row, position = enumerate_runs(np.maximum(words.counts - block_size + 1, 0))
            key = rolling_hashes(
                words.hashes(), words.bounds[row] + position, block_size
            )
            entries = (
                key,
                chunk["doc_id"].to_numpy()[row],
                position,
                position % block_size == 0,
            )
            yield _pack_entries(
                key >> np.uint64(32), num_buckets, _PROBE_DTYPES, *entries
            )

    def emit_extensions(batches):
        for chunk in text_chunks(batches):
            words = Words.of(chunk["text"])
            row, position = _positions_in(chunk["spans"])
            in_bounds = (position >= 0) & (position + window <= words.counts[row])
            row = row[in_bounds]
            position = position[in_bounds]
            hashes = words.hashes()
            key = rolling_hashes(hashes, words.bounds[row] + position, window)
            route = rolling_hashes(
                hashes, words.bounds[row] + position, window, OTHER_BASE
            )
            entries = (
                key,
                chunk["doc_id"].to_numpy()[row],
                position,
                np.ones(len(key), bool),
            )
            yield _pack_entries(route, num_buckets, _EXTENSION_DTYPES, *entries)

    hits = _find_matches(texts, emit_probes, num_buckets, _PROBE_DTYPES)
    candidates = texts.join(
        checkpoint(_merge_ranges(hits, num_buckets, block_size - window, 1)), "doc_id"
    )
    confirmed = _find_matches(
        candidates, emit_extensions, num_buckets, _EXTENSION_DTYPES
    )
    return texts.join(
        _merge_ranges(confirmed, num_buckets, 0, window), "doc_id", "left"
    ).mapInArrow(
        _remove_spans,
        f"doc_id long, n_words long, n_removed long, {_SPANS_SCHEMA}, text string",
    )


def _pack_entries(route, num_buckets, dtypes, key, *value_columns) -> pa.RecordBatch:
    """Pack a chunk's entries. Keys are made odd so they cannot collide with ``_MATCHED_KEY``."""
    route, *columns = _combine_local_matches(route, key | np.uint64(1), *value_columns)
    return parcels.pack_by_hash(route, num_buckets, dtypes, *columns)


def _combine_local_matches(
    route, key, doc_id, position, indexed
) -> tuple[np.ndarray, ...]:
    """Resolve keys that match locally. Runs per chunk and again in the intermediate shuffle stage.

    Only one representative of a matched key is sent to that key's bucket; its entries are
    partitioned by document instead. Frequent probes are treated as hits without an index lookup, so
    a hot key cannot skew a bucket.
    """
    codes, unique_keys = pd.factorize(key ^ mix64(route))
    counts = np.bincount(codes)
    in_index = np.zeros(len(unique_keys), bool)
    in_index[codes[indexed]] = True
    row_by_code = np.empty(len(unique_keys), np.int64)
    row_by_code[codes] = np.arange(len(codes))
    key_matched = (counts >= np.where(in_index, 2, _FREQUENCY_THRESHOLD)) & (
        key[row_by_code] != _MATCHED_KEY
    )
    row_matched = key_matched[codes]
    representatives = row_by_code[key_matched]
    return (
        np.concatenate(
            [np.where(row_matched, mix64(doc_id), route), route[representatives]]
        ),
        np.concatenate(
            [np.where(row_matched, _MATCHED_KEY, key), key[representatives]]
        ),
        np.concatenate([doc_id, doc_id[representatives]]),
        np.concatenate([position, position[representatives]]),
        np.concatenate([indexed, in_index[key_matched]]),
    )


def _find_matches(
    texts: DataFrame, emit_entries: Callable, num_buckets: int, dtypes: tuple[str, ...]
) -> DataFrame:
    """Probe each bucket's index and return both sides of every match, bucketed by document."""

    def probe(key, doc_id, position, indexed):
        slot = pd.Index(pd.unique(key[indexed])).get_indexer(key) + 1
        found = (key == _MATCHED_KEY) | ((slot > 0) & (np.bincount(slot)[slot] > 1))
        return parcels.pack_by_hash(
            mix64(doc_id[found]),
            num_buckets,
            _LOCATION_DTYPES,
            doc_id[found],
            position[found],
        )

    # Local matches depend on chunk boundaries, so sort to get the same chunks on a task retry.
    entries = texts.sortWithinPartitions("doc_id").mapInArrow(
        emit_entries, parcels.SCHEMA
    )
    return parcels.per_bucket(
        entries, num_buckets, dtypes, probe, parcels.SCHEMA, _combine_local_matches
    )


def _merge_ranges(
    locations: DataFrame, num_buckets: int, start_offset: int, end_offset: int
) -> DataFrame:
    """Merge each document's ranges ``[position + start_offset, position + end_offset)``."""

    def merge(doc_id, position):
        order = np.lexsort((position, doc_id))
        doc_id = doc_id[order]
        position = position[order].astype(np.int64)
        is_boundary = (doc_id[1:] != doc_id[:-1]) | (
            np.diff(position) > end_offset - start_offset
        )
        first = np.flatnonzero(np.r_[True, is_boundary])
        last = np.flatnonzero(np.r_[is_boundary, True])
        spans = pa.StructArray.from_arrays(
            [position[first] + start_offset, position[last] + end_offset],
            ["start", "end"],
        )
        bounds = run_bounds(doc_id[first])
        return pa.record_batch(
            {
                "doc_id": doc_id[first[bounds[:-1]]],
                "spans": to_list_array(spans, bounds),
            }
        )

    return parcels.per_bucket(
        locations, num_buckets, _LOCATION_DTYPES, merge, f"doc_id long, {_SPANS_SCHEMA}"
    )


def _positions_in(spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    start, end = (field.to_numpy() for field in spans.flatten().flatten())
    row, _ = enumerate_runs(spans.value_lengths().to_numpy())
    span_idx, offset = enumerate_runs(end - start)
    return row[span_idx], start[span_idx] + offset


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        all_spans = [spans or [] for spans in chunk["spans"].to_pylist()]
        word_counts = []
        removed_counts = []
        cleaned_texts = []
        for text, spans in zip(
            chunk["text"].cast(pa.large_binary()).to_pylist(), all_spans
        ):
            words = text.split()
            remaining_words = []
            cursor = 0
            for span in spans:
                remaining_words += words[cursor : span["start"]]
                cursor = span["end"]
            remaining_words += words[cursor:]
            word_counts.append(len(words))
            removed_counts.append(len(words) - len(remaining_words))
            cleaned_texts.append(b" ".join(remaining_words))
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": word_counts,
                "n_removed": removed_counts,
                "spans": pa.array(all_spans, chunk["spans"].type),
                "text": pa.array(cleaned_texts, pa.binary()).view(pa.string()),
            }
        )
