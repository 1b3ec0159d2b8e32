"""Small tables are written as plain Parquet directories without a Spark write job per table."""

import pyarrow.parquet as pq
import pytest

from fleetcensus.jobs.bronze import ingest
from fleetcensus.jobs.replay import replay
from tests.support import (
    assert_same_rows,
    make_csv_file,
    read_parquet_bytes,
    count_spark_jobs,
    collect_rows,
)
from tests.test_refresh import make_fleet_csv, make_poll_inputs


def test_replay_bypasses_hadoop_committer_for_small_tables(spark, lake, dimensions):
    replay(
        *make_poll_inputs(
            spark, "2025-01-05", a=make_fleet_csv(1), b=make_fleet_csv(2)
        ),
        dimensions,
        lake,
    )
    files = [
        path for path in read_parquet_bytes(lake.root) if "folder=" in path.parent.name
    ]
    assert len(files) == 2 * 7
    assert all(list(path.parent.iterdir()) == [path] for path in files)
    assert {pq.read_metadata(path).num_rows for path in files} == {1}


def test_ingest_does_not_run_a_spark_job_per_empty_table(spark, lake):
    poll_inputs = make_poll_inputs(
        spark, "2025-01-05", **{f"d{i}": make_csv_file() for i in range(100)}
    )
    assert count_spark_jobs(spark, lambda: ingest(*poll_inputs, lake)) < 100
    assert lake.bronze.tables.read().count() == 100
    assert lake.bronze.table("d7", "frota_atual").toArrow().shape == (0, 5)


@pytest.mark.parametrize("sizes", [(7, 2, 0), (3, 12, 4)])
def test_table_is_fully_overwritten_when_row_count_changes(
    spark, lake, configure, monkeypatch, sizes
):
    monkeypatch.setattr("fleetcensus.stores.small_tables.SMALL_ROWS", 10)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    for size in sizes:
        rows = [(str(i), str(size)) for i in range(size)]
        content = make_csv_file(*map(";".join, rows), header="path;fields")
        ingest(*make_poll_inputs(spark, "2025-01-05", a=content, b=content), lake)
        assert collect_rows(lake.bronze.table("a", "frota_atual")) == rows
        records = lake.bronze.records(lake.bronze.latest_tables())
        assert_same_rows(records.select("fields"), [(row,) for row in rows] * 2)


def test_unmounted_storage_falls_back_to_spark_writer(
    spark, lake, dimensions, monkeypatch
):
    for module in ("small_tables", "snapshots"):
        monkeypatch.setattr(
            f"fleetcensus.stores.{module}.mounted_path", lambda *_: None
        )
    replay(
        *make_poll_inputs(spark, "2025-01-05", a=make_fleet_csv(3)), dimensions, lake
    )
    assert collect_rows(lake.gold.read("perfil_frota_uf")) == [
        ("a", 202501, "SJ", 3, 5)
    ]
    assert not any("single" in path.name for path in read_parquet_bytes(lake.root))
