"""Tests that streams match batch results regardless of arrival order, batching and restarts."""

import random
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fleetcensus.plans import sql, streams
from fleetcensus.schemas import LANDED_FILES
from fleetcensus.sources.tables import Tables
from fleetcensus.streaming.catalog_watch import CatalogWatch
from fleetcensus.streaming.file_ingest import FileIngest
from fleetcensus.streaming.load_monitor import LoadMonitor
from fleetcensus.streaming.silver import SilverConform, StateProfile
from tests.brute_force import InputTables, parse_usable_resources
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    read_parquet_bytes,
    load,
    collect_rows,
    run_sql,
    utc,
)


def register(folder):
    fetch_times = defaultdict(list)
    for row in load(folder, "catalog_responses"):
        for url in {
            resource["url"] for resource in parse_usable_resources(row["body"]) or []
        }:
            fetch_times[row["dataset"], url].append(row["fetched_at"])
    return [
        (*key, min(times), max(times), len(times)) for key, times in fetch_times.items()
    ]


def get_latest_files(inputs):
    rows = []
    for dataset in {file.dataset for file in inputs.files}:
        files = [file for file in inputs.files if file.dataset == dataset]
        readable = [
            (file.id, file.md5, len(file.data)) for file in files if file.records
        ]
        latest = readable[-1] if readable else (None,) * 3
        rows.append((dataset, len(files), len(files) - len(readable), *latest))
    return rows


def split_into_random_batches(folder, table_name):
    table = pq.read_table(f"{folder}/{table_name}.parquet")
    shuffled_indices = random.Random(0).sample(range(table.num_rows), table.num_rows)
    return [table.take(shuffled_indices[i::3]) for i in range(3)]


def append_stream_file(spark, folder, table_name, batch):
    """Append a Parquet file to a table and return a stream that reads one file per micro-batch."""
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(batch, table_dir / f"{len(list(table_dir.iterdir()))}.parquet")
    return Tables(spark, str(folder)).stream(table_name, files_per_batch=1)


def run_with_a_crash(spark, tmp_path, job_type, table_name, batches, *job_args):
    """Stream the batches in order, crash between the second's write and commit, then resume."""

    class CrashingJob(job_type):
        def store(self, batch, batch_id):
            super().store(batch, batch_id)
            raise OSError("power cut")

    first, second, *remaining = batches
    job_args = spark, str(tmp_path / "job"), *job_args
    job_type(*job_args).catch_up(append_stream_file(spark, tmp_path, table_name, first))
    with pytest.raises(StreamingQueryException, match="power cut"):
        CrashingJob(*job_args).catch_up(
            append_stream_file(spark, tmp_path, table_name, second)
        )
    for next_batch in remaining:
        stream_df = append_stream_file(spark, tmp_path, table_name, next_batch)
    job = job_type(*job_args)
    job.catch_up(stream_df)
    return job


def test_stream_catalog_watch(spark, folder):
    assert_same_rows(streams.stream_catalog_watch(spark, folder), register(folder))


def test_stream_file_ingest(spark, folder, inputs):
    assert_same_rows(
        streams.stream_file_ingest(spark, folder), get_latest_files(inputs)
    )


def test_catalog_watch_resumes_after_crash(spark, tmp_path, awkward_tables):
    batches = split_into_random_batches(awkward_tables, "catalog_responses")
    job = run_with_a_crash(spark, tmp_path, CatalogWatch, "catalog_responses", batches)
    assert_same_rows(job.result(), register(awkward_tables))


def test_file_ingest_resumes_after_crash(spark, tmp_path, awkward_tables):
    batches = split_into_random_batches(awkward_tables, "landed_files")
    job = run_with_a_crash(spark, tmp_path, FileIngest, "landed_files", batches)
    inputs = InputTables(awkward_tables)
    assert_same_rows(job.result(), get_latest_files(inputs))
    unreadable = [(file.id,) for file in inputs.files if not file.records]
    assert_same_rows(job.unreadable().select("file_id"), unreadable)
    latest_files = {file.dataset: file for file in inputs.files if file.records}
    for dataset in ("main", "utf8", "header_only", "cut_off", "", "x" * 300):
        assert_same_rows(job.bronze.table(dataset, dataset), latest_files[dataset].data)


@pytest.mark.parametrize("job_type", [SilverConform, StateProfile, LoadMonitor])
def test_bronze_streams_resume_after_crash(
    spark, tmp_path, awkward_tables, dimensions, job_type
):
    batches = split_into_random_batches(awkward_tables, "fleet_bronze")
    job_args = [] if job_type is LoadMonitor else [dimensions]
    job = run_with_a_crash(
        spark, tmp_path, job_type, "fleet_bronze", batches, *job_args
    )
    query_name = "stream" + re.sub("[A-Z]", r"_\g<0>", job_type.__name__).lower()
    assert_same_rows(
        job.result(), run_sql(awkward_tables, sql.build_statement(query_name))
    )


def test_bronze_is_rewritten_only_when_latest_content_changes(spark, tmp_path):
    job = FileIngest(spark, str(tmp_path / "job"))

    def ingest_files(*files):
        rows = [
            (day, "a", "u", "CSV", utc(f"2025-01-{day}"), content)
            for day, content in files
        ]
        job.catch_up(
            append_stream_file(
                spark, tmp_path, "landed_files", create_arrow_table(rows, LANDED_FILES)
            )
        )
        return read_parquet_bytes(job.bronze.path)

    initial_files = ingest_files((15, b"h\n1"))
    assert ingest_files((10, b"h\nolder"), (16, b"h\n1"), (17, b"")) == initial_files
    assert job.result().first().file_id == 16
    assert ingest_files((18, b"h\n2")) != initial_files
    assert collect_rows(job.bronze.table("a", "a")) == [("2",)]
