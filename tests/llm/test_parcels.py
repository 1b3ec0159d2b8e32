import numpy as np
import pyarrow as pa
import pytest

from fleetcensus.llm import parcels
from fleetcensus.llm.arrays import mix64

TYPES = ("u8", "i8", "?")


@pytest.mark.parametrize(
    ("buckets", "direct"), [(1, 10), (300, 300), (300, 10), (289, 10), (3, 2)]
)
def test_entries_are_hash_partitioned_into_buckets(spark, monkeypatch, buckets, direct):
    monkeypatch.setattr(parcels, "DIRECT_BUCKETS", direct)
    monkeypatch.setattr(parcels, "_ENTRIES_PER_RELAY", 700)

    def pack_batches(batches):
        for batch in batches:
            for ids in (batch["id"].to_numpy(), np.empty(0, np.int64)):
                yield parcels.pack_by_hash(
                    mix64(ids), buckets, TYPES, mix64(ids), ids, ids % 3 == 0
                )

    def check_bucket(hashes, ids, flags):
        is_intact = (hashes == mix64(ids)).all() and (flags == (ids % 3 == 0)).all()
        return pa.record_batch({"ids": [np.sort(ids)], "intact": [bool(is_intact)]})

    packed_df = spark.range(-5000, 5000, numPartitions=5).mapInArrow(
        pack_batches, parcels.SCHEMA
    )
    schema = "ids array<long>, intact boolean"
    actual = parcels.per_bucket(
        packed_df, buckets, TYPES, check_bucket, schema
    ).collect()
    ids = np.arange(-5000, 5000)
    expected = [
        (ids[mix64(ids) % buckets == bucket].tolist(), True)
        for bucket in range(buckets)
    ]
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_packs_many_entries_per_row_at_100_tb_bucket_count():
    ids = np.arange(300_000)
    buckets = 10**14 // parcels.TEXT_BYTES_PER_BUCKET
    packed = parcels.pack_by_hash(mix64(ids), buckets, ("i8",), ids)
    assert packed["entries"].to_numpy().sum() == len(ids)
    assert packed.num_rows < len(ids) / 50
