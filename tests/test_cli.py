"""Tests for the CLI, using a data lake that persists between commands."""

import os

import pytest

from fleetcensus import cli
from tests import awkward
from tests.support import (
    make_zip_archive,
    assert_same_rows,
    make_catalog_body,
    make_csv_file,
    collect_rows,
    utc,
    write_tables,
)


@pytest.fixture
def command(spark, tmp_path, tmp_path_factory):
    bronze_row = (
        1,
        "d",
        202412,
        utc("2025-01-01"),
        "SJ",
        "Vila",
        "ZUR",
        "2020",
        "3",
        None,
    )
    rules = {
        "dim_montadoras": awkward.RULES,
        "dim_montadoras_draft": awkward.DRAFT_RULES,
    }
    tables_dir = write_tables(
        tmp_path / "tables", fleet_bronze=[bronze_row], dim_uf=awkward.STATES, **rules
    )

    def run_command(name, *options):
        output_path = str(tmp_path_factory.mktemp("result") / "rows")
        lake_args = [] if name == "query" else ["--lake", str(tmp_path / "lake")]
        argv = [
            name,
            *map(str, options),
            "--tables",
            tables_dir,
            "--output",
            output_path,
            *lake_args,
        ]
        cli.run(spark, cli.build_parser().parse_args(argv))
        return spark.read.parquet(output_path)

    return run_command


def save(path, content):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    os.utime(path, (0, utc("2025-02-10").timestamp()))


def test_pipeline_runs_from_landing_zone_to_serving_database(command, tmp_path):
    assert collect_rows(command("silver").select("snapshot", "status")) == [
        (202412, "written")
    ]

    dataset_dir = tmp_path / "landing" / "d"
    resource = {
        "url": "https://data.example/x/frota março%20.zip?from=a/b",
        "format": "ZIP",
    }
    save(dataset_dir / "catalog" / "poll.json", make_catalog_body(resource).encode())
    save(
        dataset_dir / "files" / "frota março%20.zip",
        make_zip_archive(("a.csv", make_csv_file("SJ;Vila;ZUR;2020;8"))),
    )
    save(dataset_dir / "files" / "older.zip", b"")
    manifest_df = command("refresh", "--landing", dataset_dir.parent)
    assert collect_rows(
        manifest_df.select("snapshot", "status", "entrada_liquida")
    ) == [(202502, "refreshed", 5)]
    assert (
        command("bronze", "--landing", dataset_dir.parent).first().status == "unchanged"
    )

    save(tmp_path / "extract.csv", make_csv_file("SJ;Vila;ZUR;2020;10"))
    command("load", tmp_path / "extract.csv", "--dataset", "d", "--snapshot", 202503)
    assert command("gold").first().snapshot == 202503
    assert collect_rows(command("publish").select("vehicles")) == [(10,)] * 6
    assert_same_rows(
        command("backfill").select("snapshot", "entrada_liquida"),
        [(202412, None), (202502, 5), (202503, 2)],
    )


def test_reprocessing_commands_run_on_existing_lake(command, tmp_path):
    dataset_dir = tmp_path / "landing" / "d"
    save(
        dataset_dir / "catalog" / "poll.json",
        make_catalog_body({"url": "a.csv", "format": "CSV"}).encode(),
    )
    save(dataset_dir / "files" / "a.csv", make_csv_file("SJ;Vila;ZUR;2020;8"))
    command("bronze", "--landing", dataset_dir.parent)
    assert command("conform", "--snapshot", 202411).first().status == "written"
    assert (
        len(
            command("reissue", "--dataset", "d", "--snapshot", 202411)
            .first()
            .table_names
        )
        == 5
    )
    assert collect_rows(command("restate").select("snapshot", "restated")) == [
        (202412, False)
    ]
    assert command("replay", "--lag", 1).isEmpty()


def test_stream_and_query_commands(command):
    assert collect_rows(command("stream", "state-profile")) == [
        ("d", 202412, "SJ", 1, 3, 4)
    ]
    assert collect_rows(command("query", "raw_to_state_profile")) == [
        ("d", 202412, "SJ", 3, 4)
    ]


def test_rejects_invalid_snapshot_month(command):
    with pytest.raises(SystemExit):
        command("load", "x.csv", "--dataset", "d", "--snapshot", 202513)
