"""Tests that small datasets share Gold files but can still be overwritten independently."""

import pyarrow.parquet as pq
import pytest
from fleetcensus.jobs.refresh import refresh
from fleetcensus.schemas import SNAPSHOTS
from fleetcensus.stores.gold import GOLD_TABLES, get_gold_schema
from tests.support import assert_same_rows, read_parquet_bytes, collect_rows
from tests.test_refresh import make_fleet_csv, make_poll_inputs

SHARED_FOLDERS_MODULE = "fleetcensus.stores.shared_folders"


def make_fleet_rows(dataset, snapshot, row_count):
    return [
        (
            dataset,
            snapshot,
            f"S{n % 2}",
            f"V{n}",
            f"M{n % 3}",
            f"X{n}",
            2020,
            1 + n % 4,
            n % 3,
        )
        for n in range(row_count)
    ]


def read_rows_in_file_order(gold_store):
    """Return Gold rows grouped by (table, dataset), in Parquet file order."""
    rows_by_key = {}
    for name in GOLD_TABLES:
        for path in sorted(read_parquet_bytes(f"{gold_store.path}/{name}")):
            table = pq.ParquetFile(path).read()
            assert table.column_names == list(get_gold_schema(name))
            for row in collect_rows(table):
                rows_by_key.setdefault((name, row[0]), []).append(row)
    return rows_by_key


def test_refresh_of_many_small_datasets_writes_one_file_per_gold_table(
    spark, lake, dimensions
):
    vehicle_counts = {f"d{i}": i for i in range(1, 151)}
    contents = {name: make_fleet_csv(count) for name, count in vehicle_counts.items()}
    refresh(*make_poll_inputs(spark, "2025-01-05", **contents), dimensions, lake)
    assert [
        len(read_parquet_bytes(f"{lake.gold.path}/{name}")) for name in GOLD_TABLES
    ] == [1] * 6
    expected = [
        (name, 202501, "SJ", count, 5) for name, count in vehicle_counts.items()
    ]
    assert_same_rows(lake.gold.read("perfil_frota_uf"), expected)
