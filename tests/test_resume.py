"""Tests that a retry reuses only the output that the interrupted run completed."""

from functools import partial

import pytest

from fleetcensus.jobs.recovery import RunStopped, stop_after
from fleetcensus.jobs.refresh import refresh
from fleetcensus.stores.bronze import BronzeStore
from tests.support import (
    assert_same_rows,
    make_csv_file,
    read_parquet_bytes,
    collect_rows,
)
from tests.test_refresh import make_fleet_csv, make_poll_inputs


def test_retry_does_not_rewrite_completed_tables(spark, lake, dimensions, monkeypatch):
    def get_mtimes(layer, dataset):
        paths = read_parquet_bytes(f"{lake.root}/{layer}")
        return {
            path: path.stat().st_mtime_ns
            for path in paths
            if f"={dataset}-" in str(path)
        }

    def get_completed_mtimes():
        return [
            get_mtimes("bronze", "small"),
            get_mtimes("bronze", "large"),
            get_mtimes("silver", "small"),
        ]

    monkeypatch.setattr("fleetcensus.stores.small_tables.SMALL_ROWS", 2)
    unchanged_files = {
        "small": make_fleet_csv(1),
        "large": make_csv_file(*["SJ;Vila;ZUR/X;2020;4"] * 3),
    }
    run_refresh = partial(refresh, dimensions=dimensions, lake=lake)
    with pytest.raises(RunStopped):
        run_refresh(
            *make_poll_inputs(
                spark, "2025-01-05", **unchanged_files, new=make_fleet_csv(2)
            ),
            after_layer=stop_after("silver"),
        )
    before = get_completed_mtimes()
    manifest_df = run_refresh(
        *make_poll_inputs(spark, "2025-01-05", **unchanged_files, new=make_fleet_csv(3))
    )
    assert all(before) and get_completed_mtimes() == before
    assert collect_rows(lake.bronze.table("new", "frota_atual"))[0][-1] == "3"
    totals_df = manifest_df.select("dataset", "total_veiculos")
    assert_same_rows(totals_df, [("small", 1), ("large", 12), ("new", 3)])


def test_retry_rewrites_table_overwritten_by_failed_run(
    spark, lake, dimensions, monkeypatch
):
    def failing_write(*_):
        raise OSError("disk full")

    def refresh_to_bronze(vehicle_count):
        poll_inputs = make_poll_inputs(
            spark, "2025-01-05", a=make_fleet_csv(vehicle_count)
        )
        refresh(*poll_inputs, dimensions, lake, stop_after("bronze"))

    with pytest.raises(RunStopped):
        refresh_to_bronze(1)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(BronzeStore, "_write_parts", failing_write)
        refresh_to_bronze(2)
    with pytest.raises(RunStopped):
        refresh_to_bronze(1)
    assert collect_rows(lake.bronze.table("a", "frota_atual")) == [
        ("SJ", "Vila", "ZUR/X", "2020", "1")
    ]
