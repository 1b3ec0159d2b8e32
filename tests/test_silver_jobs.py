"""Tests for the outputs and error handling of the Silver jobs."""

import pytest

from fleetcensus import errors
from fleetcensus.jobs.archive import validate_files
from fleetcensus.jobs.restatement import SnapshotVersions, restate
from fleetcensus.jobs.silver import build_snapshots
from fleetcensus.operators.makers import MakerRules, Rule
from fleetcensus.plans import discover_queries, sql
from fleetcensus.sources.tables import Tables
from tests import awkward
from tests.brute_force import InputTables
from tests.support import (
    assert_same_rows,
    read_parquet_bytes,
    collect_rows,
    utc,
    write_tables,
)


@pytest.fixture
def tables(spark, awkward_tables):
    return Tables(spark, awkward_tables)


def test_build_reports_rejected_snapshots_and_is_idempotent(tables, dimensions, lake):
    build_snapshots(tables.read("fleet_bronze"), dimensions, lake)
    assert_same_rows(
        lake.report("rejected_snapshots")
        .filter("dataset = 'main'")
        .drop("reported_at"),
        [
            ("main", 202502, "missing_columns", ["qtd_veiculos"]),
            ("main", 202504, "no_rows", []),
        ],
    )
    before = read_parquet_bytes(lake.silver.path) | read_parquet_bytes(lake.ledger.path)
    rerun_df = build_snapshots(tables.read("fleet_bronze"), dimensions, lake)
    assert {row.status for row in rerun_df.collect()} == {
        "refused",
        "missing_columns",
        "no_rows",
    }
    assert (
        read_parquet_bytes(lake.silver.path) | read_parquet_bytes(lake.ledger.path)
        == before
    )


def test_restatement_becomes_current_and_preserves_previous_versions(
    spark, tables, dimensions, tmp_path
):
    model_texts = {202401: "ZUR/A", 202402: "VELTRA/ZUR B", 202403: "NOVAMARCA C"}
    bronze_rows = [
        (month, "d", month, utc("2025-01-01"), "SJ", "V", text, "2020", "1", None)
        for month, text in model_texts.items()
    ]
    bronze_df = Tables(spark, write_tables(tmp_path, fleet_bronze=bronze_rows)).read(
        "fleet_bronze"
    )
    versions = SnapshotVersions(spark, str(tmp_path / "versions"))

    def collect_makers(df):
        return sorted(collect_rows(df.selectExpr("snapshot % 100", "montadora")))

    def restate_and_collect(rules, df=bronze_df):
        restate(df, dimensions, rules, versions)
        return collect_makers(versions.current_rows())

    draft_rules = tables.maker_rules("dim_montadoras_draft")
    custom_rules = MakerRules((Rule(1, "[AC]", "Q"),))
    assert restate_and_collect(draft_rules) == [(1, "ZUR"), (2, "VELTRA"), (3, "NOVA")]
    assert restate_and_collect(custom_rules, bronze_df.filter("snapshot < 202403")) == [
        (1, "Q"),
        (3, "NOVA"),
    ]
    assert restate_and_collect(custom_rules) == [(1, "Q"), (3, "Q")]
    assert restate_and_collect(dimensions.makers) == [(1, "ZUR"), (2, "ZUR")]
    assert collect_makers(versions.lake(1).silver.rows()) == [(1, "ZUR"), (2, "ZUR")]
    assert collect_makers(versions.lake(2).silver.rows()) == [
        (2, "VELTRA"),
        (3, "NOVA"),
    ]


def test_quarantine_report_lists_file_columns(tables, dimensions, lake):
    validate_files(tables.read("landed_files"), dimensions.makers, lake)
    inputs = InputTables(tables.folder)
    expected_statuses = [
        (file.id, inputs.verdict(file), file.silver or None) for file in inputs.files
    ]
    assert_same_rows(
        lake.report("quarantine").select("file_id", "status", "silver_columns"),
        [row for row in expected_statuses if row[1] != "ok"],
    )


@pytest.mark.parametrize(
    "name",
    [
        "conform_dimension",
        "raw_to_state_profile",
        "stream_silver_conform",
        "stream_state_profile",
    ],
)
def test_duplicate_active_state_key_raises_even_if_unused(spark, tmp_path, name):
    folder = write_tables(tmp_path, dim_uf=[*awkward.STATES, ("SJ", "SJ", True)])
    with pytest.raises(errors.DimensionError, match="SJ"):
        discover_queries()[name](spark, folder)


def test_error_lists_missing_silver_columns(spark, tables, tmp_path):
    incomplete_df = tables.read("fleet_snapshots").drop("modelo", "idade_veiculo")
    incomplete_df.write.parquet(str(tmp_path / "fleet_snapshots.parquet"))
    with pytest.raises(errors.MissingColumnsError) as exc_info:
        discover_queries()["snapshot_quality_report"](spark, str(tmp_path))
    assert exc_info.value.missing == ["modelo", "idade_veiculo"]
