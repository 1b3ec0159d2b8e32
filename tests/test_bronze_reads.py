"""Test that the Silver build reads each Bronze table once, with no FileScan for small tables."""

from fleetcensus.jobs.bronze import ingest
from fleetcensus.jobs.silver import snapshots_from_bronze
from tests.support import assert_same_rows
from tests.test_refresh import make_fleet_csv, make_poll_inputs
from tests.test_scale import passes_over, get_executed_plan


def test_small_bronze_tables_are_read_once_without_file_scan(
    spark, lake, dimensions, monkeypatch
):
    ingest(
        *make_poll_inputs(
            spark, "2025-01-05", a=make_fleet_csv(1), b=make_fleet_csv(2)
        ),
        lake
    )
    latest_tables = lake.bronze.latest_tables()
    records_df = lake.bronze.records(latest_tables)
    assert "FileScan" not in get_executed_plan(records_df)

    def build_silver(instrumented_df):
        monkeypatch.setattr(lake.bronze, "records", lambda _: instrumented_df)
        return snapshots_from_bronze(latest_tables, 202412, dimensions, lake)

    assert passes_over(records_df, build_silver) == 1
    silver_df = lake.silver.rows().select("dataset", "quantidade_veiculos")
    assert_same_rows(silver_df, [("a", 1), ("b", 2)])
