"""Parse a table of downloads as semicolon-delimited Latin-1 text, plain or zipped.

Each download is a single binary value, so it must be opened by a single task. That task only splits
it into blocks at record boundaries. The blocks are then shuffled and parsed in the JVM, which
spreads large files across many tasks and avoids skew.
"""

from dataclasses import dataclass
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    coalesce,
    col,
    concat,
    decode,
    lit,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fleetcensus.session import unless_set
from fleetcensus.sources import blocks
from fleetcensus.workspace import checkpoint

# Pickle the block splitter by value so that executors don't need this library installed.
cloudpickle.register_pickle_by_value(blocks)

BLOCK_BYTES = 256 * 1024
ENCODING = "ISO-8859-1"

# An Arrow batch is flushed once it hits this limit, so a Python worker holds roughly one download.
_BATCH_LIMIT = ("spark.sql.execution.arrow.maxBytesPerBatch", str(2 * 1024 * 1024))

# Strings that publishers use to represent missing values.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


@dataclass(frozen=True)
class ScanResult:
    """File metadata and records parsed from downloads.

    ``files`` has one row per download: its input columns except ``content``, plus either its raw
    ``headers`` and ``row_count`` or the ``problem`` that makes it unreadable. ``all_records`` has
    ``file_id``, ``record_no``, the archive ``member`` and the raw ``fields``; record 0 is the
    header. Data records are padded to the header's width and have null for missing values.
    """

    files: DataFrame
    all_records: DataFrame

    @property
    def records(self) -> DataFrame:
        """The data records, excluding headers."""
        return self.all_records.where("record_no > 0")


def is_zip() -> Column:
    """Check whether a download is a ZIP archive, based only on its declared format."""
    return col("format").rlike(r"(?i)\Azip\z")


def missing_as_null(cell: Column) -> Column:
    """Replace missing-value markers with null."""
    return when(~cell.isin(*NULL_MARKERS), cell)


def scan_downloads(
    downloads: DataFrame, staging_dir: str | None = None, block_bytes: int = BLOCK_BYTES
) -> ScanResult:
    """Open each download once and parse its records.

    ``downloads`` requires ``file_id``, ``format`` and ``content``. Rows with null content pass
    through to ``files`` unparsed. Jobs that read the records more than once should set
    ``staging_dir`` to materialize them; otherwise they are parsed on every read.
    """
    blocks_df = _split_downloads(downloads, block_bytes)
    if staging_dir is None:
        with unless_set(downloads.sparkSession, *_BATCH_LIMIT):
            blocks_df = checkpoint(blocks_df)
        return ScanResult(
            _files(_parse_blocks(blocks_df.where("first_record = 0"))),
            _extract_records(_parse_blocks(_repartition_blocks(blocks_df))),
        )
    parsed_df = _parse_blocks(_repartition_blocks(blocks_df))
    path = f"{staging_dir}/records"
    with unless_set(downloads.sparkSession, *_BATCH_LIMIT):
        parsed_df.write.parquet(path)
    staged_df = downloads.sparkSession.read.schema(parsed_df.schema).parquet(path)
    return ScanResult(_files(staged_df), _extract_records(staged_df))


def describe_downloads(downloads: DataFrame) -> DataFrame:
    """Return :attr:`ScanResult.files`, validating every record but parsing only the headers."""
    with unless_set(downloads.sparkSession, *_BATCH_LIMIT):
        return checkpoint(
            _files(
                _parse_blocks(
                    _split_downloads(downloads, BLOCK_BYTES, headers_only=True)
                )
            )
        )


def _files(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.where("record_no = 0").select(
        "file.*", "problem", "headers", "row_count"
    )


def _extract_records(parsed_df: DataFrame) -> DataFrame:
    valid_df = parsed_df.where("problem IS NULL AND width > 0")
    return valid_df.select("file_id", "record_no", "member", "fields")


def _split_downloads(
    downloads: DataFrame, block_bytes: int, headers_only: bool = False
) -> DataFrame:
    metadata = struct(*(name for name in downloads.columns if name != "content"))
    input_df = downloads.select(
        metadata.alias("file"), is_zip().alias("zipped"), "content"
    )
    schema = from_arrow_schema(blocks.BLOCK_SCHEMA).add(
        "file", input_df.schema["file"].dataType
    )
    split_batches = partial(
        blocks.cut_batches, block_bytes=block_bytes, headers_only=headers_only
    )
    return input_df.mapInArrow(split_batches, schema).withColumn(
        "file_id", col("file.file_id")
    )


def _repartition_blocks(blocks_df: DataFrame) -> DataFrame:
    """Rebalance the blocks, scaling the number of partitions to the data size."""
    return blocks_df.hint("rebalance", "file_id", "part")


def _parse_blocks(blocks_df: DataFrame) -> DataFrame:
    record_pattern = rf"(?=[^\r\n]){blocks.FIELD_PATTERN}(?:;{blocks.FIELD_PATTERN})*+"
    lines = regexp_extract_all(decode("text", ENCODING), lit(record_pattern), 0)
    is_header = col("first_record") == 0
    padding = array_repeat(
        lit(None).cast("string"), col("width") - array_size("values")
    )
    padded_fields = concat(transform("values", missing_as_null), padding)
    return (
        blocks_df.withColumn("file", when(is_header, col("file")))
        .select("*", posexplode_outer(lines).alias("offset", "line"))
        .withColumn("values", _split_fields(col("line")))
        .select(
            "file_id",
            coalesce(col("first_record") + col("offset"), lit(0)).alias("record_no"),
            "member",
            "problem",
            "width",
            "row_count",
            "file",
            when(is_header, col("values")).alias("headers"),
            when(is_header, col("values")).otherwise(padded_fields).alias("fields"),
        )
    )


def _split_fields(line: Column) -> Column:
    fields = regexp_extract_all(
        concat(lit(";"), line), lit(f";({blocks.FIELD_PATTERN})"), 1
    )
    return when(line.contains('"'), transform(fields, _unquote)).otherwise(
        split(line, ";")
    )


def _unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled ones, keeping any trailing text unchanged."""
    unquoted = regexp_replace(field, r'(?s)\A"|"(")|"(.*)', "$1$2")
    return when(field.startswith('"'), unquoted).otherwise(field)
