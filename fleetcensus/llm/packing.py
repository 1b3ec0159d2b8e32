"""Pack documents into training sequences using best-fit decreasing bin packing with conflicts.

Document chunks are hashed to shards of bounded size in small single-source buckets (``lots``), and
each shard is packed longest chunk first. Open bins are ordered by residual capacity, and each
tracks its sources and duplicate clusters in bitmaps. For each chunk, bins with enough capacity are
scanned in ascending residual order, so the first compatible bin is the best fit.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from fleetcensus.operators.skew import join_lookup
from fleetcensus.workspace import checkpoint

PIECES_PER_SHARD = 8192
LOTS_PER_SHARD = 64

_PLACEMENT_SCHEMA = """
    bin_id long, offset long, doc_id long, copy long, start long, length long,
    source string, cluster string
"""


def pack_documents(documents: DataFrame, capacity: int, max_sources: int) -> DataFrame:
    """Pack all documents into bins of size ``capacity``.

    ``documents`` has ``doc_id``, ``size``, ``source`` and ``cluster`` (its duplicate cluster). No
    bin holds two chunks from the same cluster, or more than ``max_sources`` distinct sources. A
    document is split only if it exceeds the capacity, into full-size chunks and a remainder.

    Returns one row per chunk: ``bin_id`` and the ``offset`` in that bin, ``doc_id``, ``copy``, the
    chunk's ``start`` and ``length`` in the document, ``source`` and ``cluster``. Bin ids are unique
    but not consecutive. Ties are broken by cluster, source and id, so the result does not depend on
    row order or partitioning.

    Duplicate rows are all packed, with a 0-based ``copy`` index. Rows with a null id are packed
    too. A null source is treated as its own source, and a null cluster never conflicts. A row with
    a null or non-positive size is returned with length 0 and no bin. Empty input returns an empty
    result. Other columns are ignored, regardless of name.
    """
    if capacity < 1 or max_sources < 1:
        raise ValueError("capacity and max_sources must be positive")
    docs = documents.select(
        col("doc_id").cast("long"),
        greatest(col("size").cast("long"), lit(0)).alias("size"),
        col("source").cast("string"),
        col("cluster").cast("string"),
    )
    chunk_starts = sequence(lit(0), greatest(col("size") - 1, lit(0)), lit(capacity))
    chunks = checkpoint(
        docs.groupBy(*docs.columns)
        .count()
        .withColumn("copy", explode(sequence(lit(0), col("count") - 1)))
        .withColumn("start", explode(chunk_starts))
        .withColumn("length", least(col("size") - col("start"), lit(capacity)))
        .select("doc_id", "copy", "start", "length", "source", "cluster")
    )

    def pack_shard(table):
        tiebreakers = [
            (name, "ascending")
            for name in ("cluster", "source", "doc_id", "copy", "start")
        ]
        table = table.sort_by([("length", "descending"), *tiebreakers])
        source_codes, _ = pd.factorize(
            table["source"].to_numpy(), use_na_sentinel=False
        )
        cluster_masks = _cluster_bits(table["cluster"])
        items = zip(table["length"].to_pylist(), cluster_masks, source_codes.tolist())
        bins, offsets = np.array(list(best_fit(items, capacity, max_sources))).T
        packed = table.drop_columns("shard").add_column(0, "offset", [offsets])
        return packed.add_column(0, "bin_id", [table["shard"].to_numpy() << 32 | bins])

    packed = (
        _assign_shards(chunks.where("length > 0"))
        .groupBy("shard")
        .applyInArrow(pack_shard, _PLACEMENT_SCHEMA)
    )
    return packed.unionByName(chunks.where("length = 0"), allowMissingColumns=True)


def _assign_shards(chunks: DataFrame) -> DataFrame:
    """Assign each chunk to a ``shard``.

    Large sources are salted to spread them across shards. A small source stays in one shard, since
    a shard with only one or two chunks per source could not fill bins limited to a few sources.
    """
    num_shards = max(-(-chunks.count() // PIECES_PER_SHARD), 1)
    keyed_chunks = chunks.withColumn("origin", struct("source"))
    num_buckets = ceil(count("*") * LOTS_PER_SHARD / PIECES_PER_SHARD).alias("lots")
    large_sources = checkpoint(
        keyed_chunks.groupBy("origin").agg(num_buckets).where("lots > 1")
    )
    salt = pmod(xxhash64(*chunks.columns), coalesce("lots", lit(1)))
    shard = pmod(xxhash64("source", salt), lit(num_shards)).alias("shard")
    return join_lookup(keyed_chunks, large_sources, ["origin"], "left").select(
        *chunks.columns, shard
    )


def best_fit(
    chunks: Iterable[tuple[int, int, int]], capacity: int, max_sources: int
) -> Iterator[tuple[int, int]]:
    """Yield the (bin number, offset) for each (length, cluster bitmap, source code) chunk."""
    open_bins, num_bins = _OpenBins(max_sources), 0
    for cluster_mask, group in groupby(chunks, key=lambda chunk: chunk[1]):
        # Defer re-adding bins that hold this cluster, so later duplicates do not rescan them.
        deferred_bins = []
        for length, _, source in group:
            for bin_ in open_bins.admitting(source, length):
                if not bin_.clusters & cluster_mask:
                    open_bins.remove(bin_)
                    break
            else:
                bin_ = _Bin(num_bins, capacity)
                num_bins = num_bins + 1
            yield bin_.number, capacity - bin_.residual
            bin_.residual -= length
            bin_.sources |= 1 << source
            bin_.clusters |= cluster_mask
            if cluster_mask:
                deferred_bins.append(bin_)
            else:
                open_bins.add(bin_)
        for deferred_bin in deferred_bins:
            open_bins.add(deferred_bin)


@dataclass
class _Bin:
    number: int
    residual: int
    sources: int = 0
    clusters: int = 0


class _OpenBins:
    """Index of open bins. A bin at its source limit is indexed only under its own sources."""

    def __init__(self, max_sources: int):
        self._max_sources = max_sources
        self._for_any = _ByResidual()
        self._for_source: dict[int, _ByResidual] = defaultdict(_ByResidual)

    def add(self, bin_: _Bin) -> None:
        for index in self._listings(bin_):
            index.add(bin_)

    def remove(self, bin_: _Bin) -> None:
        for index in self._listings(bin_):
            index.remove(bin_)

    def admitting(self, source: int, length: int) -> Iterator[_Bin]:
        """Iterate over bins that fit ``length`` and accept ``source``, smallest residual first."""
        indexes = self._for_source[source], self._for_any
        iterators = (index.from_tightest(length) for index in indexes)
        return heapq.merge(*iterators, key=lambda bin_: bin_.residual)

    def _listings(self, bin_: _Bin) -> Iterator["_ByResidual"]:
        if (source_mask := bin_.sources).bit_count() < self._max_sources:
            yield self._for_any
            return
        while source_mask:
            highest_bit = source_mask.bit_length() - 1
            source_mask ^= 1 << highest_bit
            yield self._for_source[highest_bit]


class _ByResidual:
    """Bins indexed by residual capacity, with a bitmap of the residuals that have any bins."""

    def __init__(self):
        self._by_residual: dict[int, dict[int, _Bin]] = defaultdict(dict)
        self._occupied = 0

    def add(self, bin_: _Bin) -> None:
        self._by_residual[bin_.residual][bin_.number] = bin_
        self._occupied |= 1 << bin_.residual

    def remove(self, bin_: _Bin) -> None:
        del self._by_residual[bin_.residual][bin_.number]
        if not self._by_residual[bin_.residual]:
            self._occupied ^= 1 << bin_.residual

    def from_tightest(self, residual: int) -> Iterator[_Bin]:
        while remaining_bits := self._occupied >> residual:
            residual += (remaining_bits & -remaining_bits).bit_length()
            yield from self._by_residual[residual - 1].values()


def _cluster_bits(clusters: pa.ChunkedArray) -> list[int]:
    """Return each chunk's cluster bit mask, or 0 if its cluster is null or unique in the shard."""
    labels = pd.Series(clusters.to_numpy())
    codes, _ = pd.factorize(labels.where(labels.duplicated(keep=False)))
    return [1 << code if code >= 0 else 0 for code in codes.tolist()]
