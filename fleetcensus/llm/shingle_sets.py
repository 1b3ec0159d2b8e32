"""Build a compact, ordered set of word shingles per document for an exact similarity join.

Shingles that occur in exactly the same documents always match together, so they are merged into
one *atom* weighted by its shingle count. Two near duplicates then share one high-weight atom
instead of hundreds of shingles, and the weights of their common atoms sum to the exact size of
their intersection. Shingles and atoms are identified by 64-bit fingerprints.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from fleetcensus.llm import parcels
from fleetcensus.llm.arrays import (
    counts_to_bounds,
    enumerate_runs,
    to_list_array,
    mix64,
    run_bounds,
    run_sums,
)
from fleetcensus.llm.words import Words, rolling_hashes, text_chunks

# A shingle seen in at least HOT_DOCUMENTS documents becomes its own atom and is spread across all
# buckets to avoid skew. At most MAX_HOT_SHINGLES of them are sent to the tasks. Both settings
# affect only load balancing, never the result.
HOT_DOCUMENTS = 1000
MAX_HOT_SHINGLES = 1 << 20

_OCCURRENCE_DTYPES = ("u8", "i8")  # shingle, doc_id
_ATOM_WEIGHT_DTYPES = (
    "i8",
    "u8",
    "i8",
    "i4",
)  # doc_id, atom, document frequency, weight
_UNSHARED_ATOM = np.uint64(0)

_SET_SCHEMA = """
    doc_id long, size long, content long, home long,
    atoms array<long>, weights array<int>, remaining array<int>
"""


def shingle_sets(texts: DataFrame, width: int, threshold_pct: int) -> DataFrame:
    """Build shingle sets for a join at ``threshold_pct`` similarity, skipping texts with no words.

    - ``size``: the number of distinct shingles.
    - ``content``: a fingerprint that is equal for identical sets.
    - ``atoms``, ``weights``: the atoms shared with other documents and their weights, rarest first.
      Both are empty if too few shingles are shared to reach the threshold.
    - ``remaining``: for each prefix atom, the shingle count from that atom onwards. The first
      common atom of two matching sets is always in both prefixes.
    - ``home``: a MinHash atom that is likely to be the same for highly similar sets.
    """
    num_buckets = parcels.bucket_count(texts)
    hot_shingles, hot_counts = _hot_shingles(texts, width)

    def pack_occurrences(batches):
        hot_index = pd.Index(hot_shingles)
        for chunk in text_chunks(batches):
            shingle, doc_id = _distinct_shingles(chunk, width)
            shuffle_key = np.where(
                hot_index.get_indexer(shingle) >= 0, mix64(doc_id), shingle
            )
            yield parcels.pack_by_hash(
                shuffle_key, num_buckets, _OCCURRENCE_DTYPES, shingle, doc_id
            )

    def compute_atom_weights(shingle, doc_id):
        codes, uniques = pd.factorize(shingle)
        doc_freq = np.bincount(codes)
        doc_set_hash = np.zeros(len(uniques), np.uint64)
        np.add.at(doc_set_hash, codes, mix64(doc_id))
        atom = np.where(doc_freq > 1, mix64(doc_set_hash), _UNSHARED_ATOM)
        hot_pos = pd.Index(hot_shingles).get_indexer(uniques)
        is_hot = hot_pos >= 0
        atom[is_hot], doc_freq[is_hot] = uniques[is_hot], hot_counts[hot_pos[is_hot]]
        merged = _sum_atom_weights(doc_id, atom[codes], doc_freq[codes], None)
        return parcels.pack_by_hash(
            mix64(merged[0]), num_buckets, _ATOM_WEIGHT_DTYPES, *merged
        )

    def build_sets(*columns):
        return _build_set_batch(*_sum_atom_weights(*columns), threshold_pct)

    occurrences = texts.mapInArrow(pack_occurrences, parcels.SCHEMA)
    atom_weights = parcels.per_bucket(
        occurrences,
        num_buckets,
        _OCCURRENCE_DTYPES,
        compute_atom_weights,
        parcels.SCHEMA,
    )
    return parcels.per_bucket(
        atom_weights, num_buckets, _ATOM_WEIGHT_DTYPES, build_sets, _SET_SCHEMA
    )


def _distinct_shingles(
    chunk: pa.RecordBatch, width: int
) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(chunk["text"], lower=True)
    length = np.minimum(words.counts, width)
    row_idx, position = enumerate_runs(
        np.where(length > 0, words.counts - length + 1, 0)
    )
    shingle = rolling_hashes(
        words.hashes(), words.bounds[row_idx] + position, length[row_idx]
    )
    is_first = ~pd.Index(shingle + row_idx.astype(np.uint64)).duplicated()
    return shingle[is_first], chunk["doc_id"].to_numpy()[row_idx[is_first]]


def _hot_shingles(texts: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Find shingles that recur frequently within chunks and could cause bucket skew."""

    def count_frequent_shingles(batches):
        for chunk in text_chunks(batches):
            shingle, count = np.unique(
                _distinct_shingles(chunk, width)[0], return_counts=True
            )
            is_frequent = count > 2
            yield pa.record_batch(
                {
                    "shingle": shingle[is_frequent].view(np.int64),
                    "seen": count[is_frequent],
                }
            )

    top_shingles = (
        texts.mapInArrow(count_frequent_shingles, "shingle long, seen long")
        .groupBy("shingle")
        .agg(F.sum("seen").alias("seen"))
        .where(col("seen") >= HOT_DOCUMENTS)
        .orderBy(desc("seen"), "shingle")
        .limit(MAX_HOT_SHINGLES)
        .toArrow()
    )
    return (
        top_shingles["shingle"].to_numpy().view(np.uint64),
        top_shingles["seen"].to_numpy(),
    )


def _sum_atom_weights(doc_id, atom, doc_freq, weight) -> tuple[np.ndarray, ...]:
    """Sum weights per (document, atom) pair, or count occurrences if ``weight`` is None."""
    codes, uniques = pd.factorize(atom ^ mix64(doc_id, 1))
    unique_idx = np.empty(len(uniques), np.int64)
    unique_idx[codes] = np.arange(len(codes))
    total_weight = np.bincount(codes, weight).astype(np.int32)
    return doc_id[unique_idx], atom[unique_idx], doc_freq[unique_idx], total_weight


def _build_set_batch(
    doc_id, atom, doc_freq, weight, threshold_pct: int
) -> pa.RecordBatch:
    order = np.lexsort((atom, doc_freq, doc_id))
    doc_id = doc_id[order]
    atom = atom[order]
    doc_freq = doc_freq[order]
    weight = weight[order]
    bounds = run_bounds(doc_id)
    cum_weight = counts_to_bounds(weight)
    row_idx, _ = enumerate_runs(np.diff(bounds))
    size = np.diff(cum_weight[bounds])
    remaining = cum_weight[bounds[1:]][row_idx] - cum_weight[:-1]

    is_shared = atom != _UNSHARED_ATOM
    in_prefix = is_shared & (100 * remaining >= threshold_pct * size[row_idx])
    prefix_lengths = run_sums(in_prefix, bounds)
    in_output = is_shared & (prefix_lengths[row_idx] > 0)
    output_bounds = counts_to_bounds(run_sums(in_output, bounds))

    # Weighted MinHash over atoms near the median document frequency, to skip edits and boilerplate.
    median_freq = doc_freq[
        np.searchsorted(cum_weight, cum_weight[bounds[:-1]] + size // 2, "right") - 1
    ][row_idx]
    is_outlier = (
        ~is_shared | (2 * doc_freq < median_freq) | (doc_freq > 2 * median_freq)
    )
    weighted_hash = -np.log(((atom >> np.uint64(11)) + 0.5) / 2**53) / weight
    minhash_atom = atom[np.lexsort((weighted_hash, is_outlier, row_idx))[bounds[:-1]]]

    set_hash = np.add.reduceat(
        np.where(is_shared, mix64(atom), mix64(doc_id, 1)), bounds[:-1]
    )
    return pa.record_batch(
        {
            "doc_id": doc_id[bounds[:-1]],
            "size": size,
            "content": set_hash.view(np.int64),
            "home": minhash_atom.view(np.int64),
            "atoms": to_list_array(atom[in_output].view(np.int64), output_bounds),
            "weights": to_list_array(weight[in_output], output_bounds),
            "remaining": to_list_array(
                remaining[in_prefix].astype(np.int32), counts_to_bounds(prefix_lengths)
            ),
        }
    )
