"""Shuffle several numeric values per word of a corpus without the overhead of a Spark row per word.

Each task packs its entries into one compressed row (a parcel) per bucket. Spark groups those rows
by bucket, and the receiving task unpacks them into columns. Callers must choose enough buckets for
each one to fit in memory.

A very large corpus has more buckets than a text chunk has entries, which would again produce one
row per entry. In that case the shuffle runs in two stages through intermediate buckets (*hubs*).
Each hub covers a contiguous range of buckets, limiting the fan-out of both stages to the square
root of the bucket count. A bucket receives the same entries either way, unless the caller supplies
a combiner to run at the hubs, for example to pre-aggregate a hot key that occurs in every chunk.
"""

import math
from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetcensus.llm.arrays import counts_to_bounds, run_bounds, slice_by_cost
from fleetcensus.llm.rows import partition_count, text_bytes

SCHEMA = "bucket long, entries long, payload binary"

TEXT_BYTES_PER_BUCKET = 8 << 20

# Above this bucket count, the overhead of small payloads exceeds the cost of a second shuffle.
DIRECT_BUCKETS = 8192

_ENTRIES_PER_RELAY = 1 << 20
_BUCKET_OFFSET_DTYPE = "u4"

# Takes the hashes and columns of the input entries and returns those of the combined entries.
Combiner = Callable[..., Sequence[np.ndarray]]


def bucket_count(texts: DataFrame) -> int:
    """Return the number of buckets needed for up to one entry per word of ``text``."""
    return partition_count(texts.sparkSession, text_bytes(texts), TEXT_BYTES_PER_BUCKET)


def pack_by_hash(
    hashes: np.ndarray, buckets: int, types: Sequence[str], *columns: np.ndarray
) -> pa.RecordBatch:
    """Hash-partition entries into compressed rows, casting their columns to ``types``."""
    bucket = hashes % np.uint64(buckets)
    buckets_per_hub = _buckets_per_hub(buckets)
    if buckets_per_hub == 1:
        return _pack(bucket, types, columns)
    hub, bucket_offset = np.divmod(bucket, np.uint64(buckets_per_hub))
    return _pack(hub, (*types, _BUCKET_OFFSET_DTYPE), (*columns, bucket_offset))


def per_bucket(
    parcels: DataFrame,
    buckets: int,
    types: Sequence[str],
    handle: Callable[..., pa.RecordBatch],
    schema: str,
    combine: Combiner | None = None,
) -> DataFrame:
    """Apply ``handle`` to the unpacked columns of each bucket. Entry order is not guaranteed.

    ``buckets`` and ``types`` must match the values used to pack ``parcels``. In a two-stage
    shuffle, hubs apply ``combine`` to size-limited batches of entries. An entry stays in its
    bucket as long as ``combine`` does not change its hash.
    """

    def process_bucket(table):
        return pa.Table.from_batches([handle(*_unpack(table, types))])

    if (buckets_per_hub := _buckets_per_hub(buckets)) > 1:
        parcels = _repack_by_bucket(parcels, buckets_per_hub, types, combine)
    return parcels.groupBy("bucket").applyInArrow(process_bucket, schema)


def _buckets_per_hub(buckets: int) -> int:
    return 1 if buckets <= DIRECT_BUCKETS else math.isqrt(buckets - 1) + 1


def _repack_by_bucket(
    hub_parcels: DataFrame,
    buckets_per_hub: int,
    types: Sequence[str],
    combine: Combiner | None,
) -> DataFrame:
    """Repack each hub's entries by final bucket. Hubs are streamed and may span multiple tasks."""

    def iter_hub_chunks(batches):
        for batch in batches:
            for start, end in pairwise(run_bounds(batch["bucket"].to_numpy())):
                hub_rows = batch.slice(start, end - start)
                yield from slice_by_cost(
                    hub_rows, hub_rows["entries"].to_numpy(), _ENTRIES_PER_RELAY
                )

    def repack(batches):
        for chunk in iter_hub_chunks(batches):
            *columns, bucket_offset = _unpack(chunk, (*types, _BUCKET_OFFSET_DTYPE))
            hashes = bucket_offset.astype(np.uint64)
            if combine:
                hashes, *columns = combine(hashes, *columns)
            yield _pack(
                chunk["bucket"][0].as_py() * buckets_per_hub + hashes % buckets_per_hub,
                types,
                columns,
            )

    # Combiner output depends on chunk boundaries, so they must be deterministic across retries.
    sort_cols = ["bucket", "payload"] if combine else ["bucket"]
    sorted_parcels = hub_parcels.hint("rebalance", "bucket").sortWithinPartitions(
        *sort_cols
    )
    return sorted_parcels.mapInArrow(repack, SCHEMA)


def _pack(
    bucket: np.ndarray, types: Sequence[str], columns: Sequence[np.ndarray]
) -> pa.RecordBatch:
    # Downcast because NumPy uses radix sort for narrow integer types.
    order = np.argsort(
        bucket.astype(np.min_scalar_type(bucket.max(initial=0))), kind="stable"
    )
    bucket = bucket[order].astype(np.int64)
    # Group bytes of equal significance into planes so that small or sorted values compress well.
    planes = np.empty((_plane_bounds(types)[-1], len(order)), np.uint8)
    for column, dtype, (low, high) in zip(
        columns, types, pairwise(_plane_bounds(types))
    ):
        planes[low:high] = (
            column.astype(dtype)[order].view(np.uint8).reshape(-1, high - low).T
        )
    bounds = run_bounds(bucket)
    codec = pa.Codec("zstd", 1)
    payloads = [
        codec.compress(planes[:, start:end].copy().ravel(), asbytes=True)
        for start, end in pairwise(bounds)
    ]
    return pa.record_batch(
        {
            "bucket": bucket[bounds[:-1]],
            "entries": np.diff(bounds),
            "payload": pa.array(payloads, pa.binary()),
        }
    )


def _unpack(table: pa.Table | pa.RecordBatch, types: Sequence[str]) -> list[np.ndarray]:
    bounds = counts_to_bounds(table["entries"].to_numpy())
    plane_bounds = _plane_bounds(types)
    planes = np.empty((plane_bounds[-1], bounds[-1]), np.uint8)
    codec = pa.Codec("zstd")
    for payload, (start, end) in zip(table["payload"], pairwise(bounds)):
        raw = codec.decompress(payload.as_buffer(), len(planes) * (end - start))
        planes[:, start:end] = np.frombuffer(raw, np.uint8).reshape(len(planes), -1)
    return [
        np.stack(planes[low:high], axis=1).view(dtype).ravel()
        for dtype, (low, high) in zip(types, pairwise(plane_bounds))
    ]


def _plane_bounds(types: Sequence[str]) -> np.ndarray:
    return counts_to_bounds(np.array([np.dtype(dtype).itemsize for dtype in types]))
