"""Tests for download parsing, header mapping and validation."""

import random
import tracemalloc

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import input_file_name

from fleetcensus.plans import intake
from fleetcensus.sources.blocks import cut_batches, split_into_blocks
from fleetcensus.sources.downloads import BLOCK_BYTES, scan_downloads
from tests import awkward
from tests.brute_force import parse_csv
from tests.support import (
    make_zip_archive,
    assert_same_rows,
    make_csv_file,
    create_df,
    collect_rows,
)

DOWNLOADS_SCHEMA = {"file_id": "bigint", "format": "string", "content": "binary"}
CSV_FRAGMENTS = [
    "a",
    "é",
    "NA",
    " ",
    ";",
    ";",
    '"',
    '"',
    '""',
    "\n",
    "\n",
    "\r",
    "\r\n",
    "\x85",
    "\\",
]


def test_csv_scan(spark, folder, inputs):
    expected = [
        (file.id, record_no, fields)
        for file in inputs.files
        for record_no, fields in enumerate(file.records)
        if not file.zipped
    ]
    assert_same_rows(intake.csv_scan(spark, folder), expected)


def test_zip_csv_scan(spark, folder, inputs):
    expected = [
        (file.id, record_no, file.member, fields)
        for file in inputs.files
        for record_no, fields in enumerate(file.records)
        if file.zipped
    ]
    assert_same_rows(intake.zip_csv_scan(spark, folder), expected)


def test_header_mapping(spark, folder, inputs):
    expected = [
        (file.id, position, *column, position in file.used.values())
        for file in inputs.files
        for position, column in enumerate(
            zip(file.headers, file.bronze, file.silver, file.filled)
        )
    ]
    assert_same_rows(intake.header_mapping(spark, folder), expected)


def test_header_drift(spark, folder, inputs):
    expected, latest_by_dataset = [], {}
    for file in filter(lambda file: file.records, inputs.files):
        previous_file = latest_by_dataset.get(file.dataset)
        if previous_file and previous_file.silver != file.silver:
            new_columns = set(file.silver)
            old_columns = set(previous_file.silver)
            added = sorted(new_columns - old_columns)
            removed = sorted(old_columns - new_columns)
            expected.append((file.id, file.dataset, previous_file.id, added, removed))
        latest_by_dataset[file.dataset] = file
    assert_same_rows(intake.header_drift(spark, folder), expected)


@pytest.mark.parametrize("block_bytes", [3, 1000])
def test_random_csv_matches_reference_parser_regardless_of_block_size(
    spark, tmp_path, block_bytes
):
    rng = random.Random(block_bytes)
    texts = [
        rng.choice(["", "a;b;c;d\n"]) + "".join(rng.choices(CSV_FRAGMENTS, k=size % 25))
        for size in range(4000)
    ]
    rows = [
        (file_id, "csv", text.encode("latin-1")) for file_id, text in enumerate(texts)
    ]
    scan = scan_downloads(
        create_df(spark, rows, DOWNLOADS_SCHEMA), str(tmp_path), block_bytes=block_bytes
    )
    expected = [
        (file_id, record_no, None, fields)
        for file_id, text in enumerate(texts)
        for record_no, fields in enumerate(parse_csv(text) or [])
    ]
    assert_same_rows(scan.all_records, expected)
    assert scan.files.count() == len(texts)


@settings(max_examples=500, deadline=None, database=None)
@given(st.data())
def test_corrupt_archive_is_never_partially_read(data):
    csv_bytes = make_csv_file(*[awkward.VALID_LINE] * 5)
    content = bytearray(make_zip_archive(("a.csv", csv_bytes)))
    content[data.draw(st.integers(0, len(content) - 1))] = data.draw(
        st.integers(0, 255)
    )
    blocks = list(split_into_blocks(bytes(content), True, 50))
    if "problem" in blocks[0]:
        assert len(blocks) == 1
    else:
        assert b"".join(block["text"] for block in blocks) == csv_bytes


def test_unclosed_quote_in_large_zip_member_uses_bounded_memory():
    content = make_zip_archive(
        ("big.csv", make_csv_file('SJ;"Vila') + b"SJ;Vila;ZUR;2020;10\n" * 10_000_000)
    )
    tracemalloc.start()
    blocks = list(split_into_blocks(content, True, BLOCK_BYTES))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert blocks == [{"first_record": 0, "problem": "unclosed_quote"}]
    assert peak_bytes < 12 * BLOCK_BYTES


def test_record_larger_than_block_size_is_not_split():
    csv_bytes = make_csv_file("1;" + '"' + 'a;""\n' * 1000 + '"', "2;b", header="x;y")
    blocks = list(split_into_blocks(csv_bytes, False, 64))
    assert (
        b"".join(block["text"] for block in blocks) == csv_bytes
        and blocks[0]["row_count"] == 2
    )


def test_small_downloads_use_few_partitions_regardless_of_shuffle_setting(
    spark, awkward_tables, configure
):
    configure({"spark.sql.shuffle.partitions": "2000"})
    assert intake.csv_scan(spark, awkward_tables).rdd.getNumPartitions() <= 4


def test_reports_failure_reason_for_each_unreadable_file(spark, tmp_path):
    names = list(awkward.FILES)
    rows = [(file_id, *file) for file_id, file in enumerate(awkward.FILES.values())]
    files_df = scan_downloads(
        create_df(spark, rows, DOWNLOADS_SCHEMA), str(tmp_path)
    ).files
    problems = collect_rows(files_df.select("file_id", "problem").dropna())
    assert {names[file_id]: problem for file_id, problem in problems} == {
        "empty": "no_records",
        "blank": "no_records",
        "long": "long_record",
        "unclosed": "unclosed_quote",
        "cut_off": "damaged_archive",
        "no_members": "empty_archive",
        "not_zipped": "damaged_archive",
    }


def test_large_file_is_parsed_by_multiple_tasks(spark, tmp_path, as_if_large):
    content = make_zip_archive(
        ("big.csv", make_csv_file(*(f'{n};"a\nb"' for n in range(1, 20_001))))
    )
    downloads_df = create_df(spark, [(1, "zip", content)], DOWNLOADS_SCHEMA)
    records_df = scan_downloads(downloads_df, str(tmp_path), block_bytes=2000).records
    assert (
        records_df.filter("record_no = fields[0]").count()
        == records_df.count()
        == 20_000
    )
    counts_per_task = collect_rows(records_df.groupBy(input_file_name()).count())
    assert max(count for _, count in counts_per_task) < 20_000 / 3


def test_splitting_large_download_avoids_full_copy():
    content = make_csv_file() + b"SJ;Vila;ZUR;2020;10\n" * 2_000_000
    batch = pa.record_batch({"file": [1], "zipped": [False], "content": [content]})
    tracemalloc.start()
    batch_sizes = [
        output_batch.nbytes
        for output_batch in cut_batches(iter([batch]), BLOCK_BYTES, False)
    ]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert sum(batch_sizes) >= len(content)
    assert max(peak_bytes, *batch_sizes) < 24 * BLOCK_BYTES


def test_limits_downloads_per_arrow_batch(spark, monkeypatch):
    def cut_batches_with_size_check(batches, **options):
        for batch in batches:
            if batch.num_rows > 3:
                raise MemoryError(f"{batch.num_rows} downloads at once")
            yield from cut_batches([batch], **options)

    monkeypatch.setattr(
        "fleetcensus.sources.blocks.cut_batches", cut_batches_with_size_check
    )
    downloads_df = spark.range(12, numPartitions=1).selectExpr(
        "id AS file_id",
        "'zip' AS format",
        "binary(repeat(string(id % 10), 1000000)) AS content",
    )
    assert scan_downloads(downloads_df).files.count() == 12
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None
