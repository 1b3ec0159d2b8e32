"""Tests that replaying archived polls is equivalent to running a refresh after each poll."""

import random
from functools import partial

import pytest

from fleetcensus.functions.months import add_months
from fleetcensus.jobs.refresh import refresh
from fleetcensus.jobs.replay import replay
from fleetcensus.operators.conform import conform
from fleetcensus.sources.downloads import ScanResult, scan_downloads
from fleetcensus.sources.tables import Tables
from fleetcensus.stores.gold import union_gold_tables
from fleetcensus.stores.lake import Lake
from fleetcensus.stores.ledger import Ledger
from fleetcensus.stores.small_tables import read_small
from tests import awkward
from tests.brute_force import InputTables
from tests.support import (
    assert_same_rows,
    make_catalog_body,
    make_csv_file,
    utc,
    write_tables,
)

RULE_TABLES = {"dim_uf": awkward.STATES, "dim_montadoras": awkward.RULES}
VALID_FILES = [
    make_csv_file("SJ;Vila;ZUR;2020;5"),
    make_csv_file("SJ;Vila;ZUR;2020;9", "Norte;Vila;OBT;2010;1"),
]


def with_row_counter(df, accumulator):
    """Add the DataFrame's row count to an accumulator each time it is evaluated."""

    def count_rows(batches):
        for batch in batches:
            accumulator.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def test_replay_scans_conforms_and_reads_back_files_once(
    spark, tmp_path, lake, monkeypatch
):
    # Synthetic lines: a duplicate, one with empty fields, one all empty and an unknown maker.
    edge_cases = [*["SJ;Vila;ZUR;2020;2"] * 2, ";;ZUR;;", ";;;;", "SJ;Vila;?;2020;7"]
    empty = make_csv_file()
    small = make_csv_file(*edge_cases)
    large = make_csv_file(*edge_cases, "Norte;Vila;OBT;2010;1")
    polls = [
        ("a", 1, small),
        ("a", 2, large),
        ("b", 1, large),
        ("b", 2, small),
        ("c", 1, empty),
    ]
    body = make_catalog_body({"url": "u", "format": "CSV"})
    responses = []
    files = []
    for poll_id, (dataset, month, content) in enumerate(polls):
        responses.append((poll_id, dataset, utc(f"2025-0{month}-05"), body))
        files.append((poll_id, dataset, "u", "CSV", utc(f"2025-0{month}-05"), content))
    folder = write_tables(
        tmp_path, catalog_responses=responses, landed_files=files, **RULE_TABLES
    )
    files_scanned, rows_conformed, rows_reread = (
        spark.sparkContext.accumulator(0) for _ in range(3)
    )

    def instrumented_scan(*args):
        scan = scan_downloads(*args)
        return ScanResult(with_row_counter(scan.files, files_scanned), scan.all_records)

    def instrument(func, accumulator):
        return lambda *args, **kwargs: with_row_counter(
            func(*args, **kwargs), accumulator
        )

    monkeypatch.setattr("fleetcensus.stores.small_tables.SMALL_ROWS", len(edge_cases))
    monkeypatch.setattr("fleetcensus.jobs.replay.scan_downloads", instrumented_scan)
    monkeypatch.setattr(
        "fleetcensus.jobs.replay.conform", instrument(conform, rows_conformed)
    )
    monkeypatch.setattr(
        "fleetcensus.stores.snapshots.read_small", instrument(read_small, rows_reread)
    )
    tables = Tables(spark, folder)
    previous_month = partial(add_months, months=-1)
    archived_inputs = tables.read("catalog_responses"), tables.read("landed_files")
    manifests_df = replay(
        *archived_inputs, tables.dimensions(), lake, previous_month
    ).drop("table_names")

    assert_same_rows(manifests_df, InputTables(folder).replay())
    assert [lake.bronze.table(name, name).count() for name in "abc"] == [6, 5, 0]
    assert (files_scanned.value, rows_conformed.value, rows_reread.value) == (5, 14, 6)


def test_replay_retried_after_failure_matches_incremental_refreshes(
    spark, tmp_path, monkeypatch
):
    def simulate_crash(*_):
        raise OSError("power cut")

    days = [utc("2024-12-05"), utc("2024-12-20"), utc("2025-01-05")]
    body = make_catalog_body({"url": "u", "format": "CSV"})
    contents = [VALID_FILES[0], VALID_FILES[1], VALID_FILES[1]]
    folder = write_tables(
        tmp_path,
        catalog_responses=[
            (poll_id, "a", day, body) for poll_id, day in enumerate(days)
        ],
        landed_files=[
            (poll_id, "a", "u", "CSV", day, contents[poll_id])
            for poll_id, day in enumerate(days)
        ],
        **RULE_TABLES,
    )
    tables = Tables(spark, folder)
    responses_df = tables.read("catalog_responses")
    files_df = tables.read("landed_files")
    replayed_lake = Lake(spark, f"{folder}/replayed")
    incremental_lake = Lake(spark, f"{folder}/stepped")
    for poll_id in range(len(days)):
        cumulative_inputs = responses_df.filter(
            responses_df.response_id <= poll_id
        ), files_df.filter(files_df.file_id <= poll_id)
        refresh(*cumulative_inputs, tables.dimensions(), incremental_lake)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Ledger, "record", simulate_crash)
        replay(responses_df, files_df, tables.dimensions(), replayed_lake)
    assert replayed_lake.manifests.read().isEmpty()
    replay(responses_df, files_df, tables.dimensions(), replayed_lake)

    assert replayed_lake.manifests.read().count() == 2
    for read_table in (
        lambda lake: lake.bronze.table("a", "a"),
        lambda lake: lake.silver.rows(),
        lambda lake: union_gold_tables(lake.gold.read_all()),
        lambda lake: lake.manifests.read().drop("finished_at"),
        lambda lake: lake.ledger.entries().drop("saved_at"),
    ):
        assert_same_rows(read_table(replayed_lake), read_table(incremental_lake))
