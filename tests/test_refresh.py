"""Tests for Bronze ingestion and the end-to-end refresh, including interruptions and retries."""

import hashlib
from functools import partial

import pyarrow.parquet as pq
import pytest

from fleetcensus import schemas
from fleetcensus.jobs.bronze import ingest
from fleetcensus.jobs.recovery import RunStopped, stop_after
from fleetcensus.jobs.refresh import refresh
from fleetcensus.jobs.silver import snapshots_from_bronze
from fleetcensus.plans import intake
from fleetcensus.sources.tables import Tables
from fleetcensus.stores.bronze import BronzeStore
from fleetcensus.stores.gold import GOLD_TABLES
from fleetcensus.stores.lake import Lake
from tests.brute_force import InputTables
from tests.support import (
    assert_same_rows,
    make_catalog_body,
    make_csv_file,
    read_parquet_bytes,
    create_df,
    collect_rows,
    utc,
)

URL = "https://data.example/fleet.csv"
BODY = make_catalog_body({"url": URL, "format": "CSV", "name": "Frota Atual"})


def make_fleet_csv(vehicle_count, state="SJ", text="ZUR/X"):
    return make_csv_file(f"{state};Vila;{text};2020;{vehicle_count}")


def make_poll_inputs(spark, day, **contents):
    """Build the catalog response and landed file DataFrames for one poll from per-dataset bytes."""
    indexed = list(enumerate(contents.items()))
    responses = [(index, dataset, utc(day), BODY) for index, (dataset, _) in indexed]
    files = [
        (index, name, URL, "CSV", utc(day), content)
        for index, (name, content) in indexed
    ]
    return (
        create_df(spark, responses, schemas.CATALOG_RESPONSES),
        create_df(spark, files, schemas.LANDED_FILES),
    )


def collect_statuses(result_df):
    return dict(collect_rows(result_df.select("dataset", "status")))


def test_bronze_is_standard_parquet_with_string_columns_and_feeds_silver(
    awkward_tables, dimensions, lake
):
    tables = Tables(lake.spark, awkward_tables)
    inputs = InputTables(awkward_tables)
    lake = Lake(lake.spark, lake.root, earlier_hashes=tables.read("hash_ledger"))
    ingest(tables.read("catalog_responses"), tables.read("landed_files"), lake)
    files = {row[0]: row[-1] for row in inputs.intake() if row[2] == "ingested"}
    entries = lake.bronze.tables.read().collect()
    assert sorted(entry.dataset for entry in entries) == sorted(files)
    for entry in entries:
        table, file = (
            pq.read_table(f"{lake.bronze.path}/{entry.path}"),
            files[entry.dataset],
        )
        assert entry.column_names == file.bronze and set(
            map(str, table.schema.types)
        ) == {"string"}
        assert table.column_names == file.bronze or entry.dataset in (
            "twice",
            "marks_in_header",
        )
        assert_same_rows(table, file.data)

    bronze_before = read_parquet_bytes(lake.bronze.path)
    latest_df = lake.bronze.latest_tables()
    hashes_before = collect_rows(lake.ledger.last_hashes())
    snapshots_from_bronze(latest_df, 202412, dimensions, lake)
    expected_statuses = [
        (name, inputs.verdict(file), file.missing) for name, file in files.items()
    ]
    rejected_df = lake.report("rejected_tables").select("dataset", "status", "missing")
    assert_same_rows(rejected_df, [row for row in expected_statuses if row[1] != "ok"])
    assert (
        collect_statuses(snapshots_from_bronze(latest_df, 202412, dimensions, lake))[
            "latin"
        ]
        == "refused"
    )
    assert read_parquet_bytes(lake.bronze.path) == bronze_before
    assert_same_rows(lake.ledger.last_hashes(), hashes_before)


def test_change_detection_compares_only_latest_hash(spark, lake):
    first, second = make_fleet_csv(1), make_csv_file()
    outcomes = []
    for content in (first, first, second, first):
        result_df = ingest(*make_poll_inputs(spark, "2025-01-05", a=content), lake)
        outcomes.append(
            (
                collect_statuses(result_df)["a"],
                lake.bronze.table("a", "frota_atual").count(),
            )
        )
    assert outcomes == [
        ("ingested", 1),
        ("unchanged", 1),
        ("ingested", 0),
        ("ingested", 1),
    ]


def test_ingest_repairs_encoding_and_normalises_headers(spark, lake):
    header = " Município;Qtd. Total;município"
    content = make_csv_file("São;NA;007", "x", header=header, encoding="utf-8")
    ingest(*make_poll_inputs(spark, "2025-01-05", a=content, bad=b""), lake)
    bronze_df = lake.bronze.table("a", "frota_atual")
    assert bronze_df.columns == ["município", "qtd._total", "município_2"]
    assert_same_rows(bronze_df, [("São", None, "007"), ("x", None, None)])
    assert len(bronze_df.inputFiles()) == lake.bronze.tables.read().count() == 1
    with pytest.raises(KeyError):
        lake.bronze.table("bad", "frota_atual")


def test_hash_is_not_recorded_when_bronze_write_fails(spark, lake, monkeypatch):
    def failing_write(*_):
        raise OSError("disk full")

    monkeypatch.setattr(BronzeStore, "write", failing_write)
    with pytest.raises(OSError, match="disk full"):
        ingest(*make_poll_inputs(spark, "2025-01-05", a=make_fleet_csv(1)), lake)
    assert lake.ledger.entries().isEmpty()


def test_refresh_is_incremental_and_preserves_other_datasets(spark, lake, dimensions):
    refresh(
        *make_poll_inputs(
            spark, "2025-01-05", a=make_fleet_csv(10), b=make_fleet_csv(7)
        ),
        dimensions,
        lake,
    )
    before = read_parquet_bytes(lake.root)
    manifest_df = refresh(
        *make_poll_inputs(
            spark, "2025-03-05", a=make_fleet_csv(14), b=make_fleet_csv(7)
        ),
        dimensions,
        lake,
    )

    assert collect_statuses(manifest_df) == {"a": "refreshed", "b": "unchanged"}
    assert collect_rows(lake.gold.read("proxy_emplacamento")) == [
        ("a", 202503, "SJ", 14, 10, 4)
    ]
    assert_same_rows(
        lake.gold.read("perfil_frota_uf"),
        [("a", 202503, "SJ", 14, 5), ("b", 202501, "SJ", 7, 5)],
    )
    after = read_parquet_bytes(lake.root)
    unchanged_paths = [
        path
        for path in before
        if "silver" in path.parts or "folder=a-" not in str(path)
    ]
    assert all(after[path] == before[path] for path in unchanged_paths)
    completed_runs_df = lake.manifests.read().filter("finished_at IS NOT NULL")
    assert_same_rows(
        completed_runs_df.selectExpr(
            "run_id", "dataset", "snapshot", "size(table_names)"
        ),
        [(1, "a", 202501, 5), (1, "b", 202501, 5), (2, "a", 202503, 6)],
    )

    refresh(
        *make_poll_inputs(
            spark, "2025-03-06", a=make_fleet_csv(14), b=make_fleet_csv(7)
        ),
        dimensions,
        lake,
    )
    assert read_parquet_bytes(lake.root) == after

    same_month_manifest_df = refresh(
        *make_poll_inputs(spark, "2025-03-20", a=make_fleet_csv(99)), dimensions, lake
    )
    assert collect_statuses(same_month_manifest_df) == {"a": "snapshot_exists"}
    for layer in ("silver", "gold", "ledger"):
        assert read_parquet_bytes(f"{lake.root}/{layer}").items() <= after.items()


def test_stale_gold_rows_are_not_served(spark, lake, dimensions):
    refresh(
        *make_poll_inputs(spark, "2025-01-05", a=make_fleet_csv(10)), dimensions, lake
    )
    refresh(
        *make_poll_inputs(spark, "2025-02-05", a=make_fleet_csv(10, state="Marte")),
        dimensions,
        lake,
    )
    assert lake.gold.read("perfil_frota_uf").isEmpty()
    assert spark.read.parquet(f"{lake.gold.path}/perfil_frota_uf").isEmpty()
    assert collect_rows(lake.gold.read("penetracao_montadoras")) == [
        ("a", 202502, "ZUR", 10, 1)
    ]


def test_long_dataset_name_and_explicit_snapshot_are_persisted(spark, lake, dimensions):
    name = "ç" * 300
    refresh(
        *make_poll_inputs(spark, "2025-01-05", **{name: make_fleet_csv(10)}),
        dimensions,
        lake,
        snapshot=202412,
    )
    assert lake.bronze.table(name, "frota_atual").count() == 1
    for table, age_col in (
        ("silver", "idade_veiculo"),
        ("gold/perfil_frota_uf", "idade_media"),
    ):
        stored_df = spark.read.parquet(f"{lake.root}/{table}")
        assert collect_rows(stored_df.select("dataset", "snapshot", age_col)) == [
            (name, 202412, 4)
        ]


def test_uncommitted_gold_is_rolled_back_without_affecting_other_datasets(
    spark, lake, dimensions
):
    def read_dataset_b_files():
        files = read_parquet_bytes(lake.gold.path)
        return {path: files[path] for path in files if path.match("folder=b-*/*")}

    run_refresh = partial(refresh, dimensions=dimensions, lake=lake)
    run_refresh(
        *make_poll_inputs(spark, "2025-01-05", a=make_fleet_csv(1), b=make_fleet_csv(2))
    )
    before = read_dataset_b_files()
    with pytest.raises(RunStopped):
        run_refresh(
            *make_poll_inputs(spark, "2025-02-05", a=make_fleet_csv(5)),
            after_layer=stop_after("gold"),
        )
    run_refresh(*make_poll_inputs(spark, "2025-02-06", a=make_fleet_csv(1)))
    assert before and read_dataset_b_files() == before
    for name in GOLD_TABLES:
        snapshots_df = spark.read.parquet(f"{lake.gold.path}/{name}").select(
            "dataset", "snapshot"
        )
        assert_same_rows(
            snapshots_df,
            [("a", 202501), ("b", 202501)] * (name != "proxy_emplacamento"),
        )


@pytest.mark.parametrize("layer", ["bronze", "silver", "gold"])
def test_retry_overwrites_partial_output_of_interrupted_run(
    spark, lake, dimensions, layer
):
    run_refresh = partial(refresh, dimensions=dimensions, lake=lake)
    with pytest.raises(RunStopped):
        run_refresh(
            *make_poll_inputs(
                spark, "2025-01-05", a=make_fleet_csv(1), b=make_fleet_csv(2)
            ),
            after_layer=stop_after(layer),
        )
    assert lake.silver.rows().isEmpty()
    assert bool(read_parquet_bytes(f"{lake.root}/silver")) == (layer != "bronze")

    retry_manifest_df = run_refresh(
        *make_poll_inputs(
            spark, "2025-01-06", a=make_fleet_csv(3), b=make_fleet_csv(2, text="OUTRA")
        )
    )
    assert collect_statuses(retry_manifest_df) == {"a": "refreshed", "b": "no_rows"}
    assert collect_rows(lake.silver.rows()) == [
        ("a", 202501, "SJ", "VILA", "ZUR", "X", 2020, 3, 5)
    ]
    assert collect_rows(lake.gold.read("perfil_frota_uf")) == [
        ("a", 202501, "SJ", 3, 5)
    ]
    assert collect_rows(lake.ledger.entries().select("dataset", "md5")) == [
        ("a", hashlib.md5(make_fleet_csv(3)).hexdigest())
    ]


def test_refresh_processes_file_ingested_only_to_bronze(spark, lake, dimensions):
    poll_inputs = make_poll_inputs(spark, "2025-01-05", a=make_fleet_csv(1))
    ingest(*poll_inputs, lake)
    assert collect_statuses(refresh(*poll_inputs, dimensions, lake)) == {
        "a": "refreshed"
    }


def test_retry_overwrites_small_uncommitted_files_in_place(spark, lake, dimensions):
    run_refresh = partial(refresh, dimensions=dimensions, lake=lake)
    with pytest.raises(RunStopped):
        run_refresh(
            *make_poll_inputs(spark, "2025-01-05", a=make_fleet_csv(1)),
            after_layer=stop_after("silver"),
        )
    uncommitted_paths = [
        path for path in read_parquet_bytes(lake.root) if "folder=" in path.parent.name
    ]
    run_refresh(*make_poll_inputs(spark, "2025-01-06", a=make_fleet_csv(3)))
    bronze, silver = (pq.ParquetFile(path).read() for path in sorted(uncommitted_paths))
    assert collect_rows(bronze) == [("SJ", "Vila", "ZUR/X", "2020", "3")]
    assert collect_rows(silver) == [("a", "SJ", "VILA", "ZUR", "X", 2020, 3, 5)]


def test_spark_lists_input_files_only_for_large_snapshots(
    spark, lake, dimensions, monkeypatch
):
    monkeypatch.setattr("fleetcensus.stores.small_tables.SMALL_ROWS", 2)
    large_csv = make_csv_file(*["SJ;Vila;ZUR/X;2020;4"] * 3)
    manifest_df = refresh(
        *make_poll_inputs(
            spark, "2025-01-05", small=make_fleet_csv(1), large=large_csv
        ),
        dimensions,
        lake,
    )
    metrics_df = manifest_df.select("dataset", "silver_rows", "total_veiculos")
    assert_same_rows(metrics_df, [("small", 1, 1), ("large", 3, 12)])
    (input_file,) = lake.silver.rows().inputFiles()
    assert "/folder=large-" in input_file
    expected_df = spark.read.parquet(lake.silver.path).select(*schemas.SNAPSHOTS)
    assert_same_rows(lake.silver.rows(), expected_df)
