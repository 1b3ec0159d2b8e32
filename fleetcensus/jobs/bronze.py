"""Ingest catalogue responses and downloads into Bronze tables, for all datasets at once."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, array_size, col, lit, md5, when

from fleetcensus.functions.months import utc_month
from fleetcensus.operators.layouts import with_column_names
from fleetcensus.session import run_concurrently
from fleetcensus.sources.catalog import choose_resources
from fleetcensus.sources.downloads import ScanResult, scan_downloads
from fleetcensus.sources.picks import pick_latest_downloads, read_picked_downloads
from fleetcensus.stores.lake import Lake
from fleetcensus.workspace import checkpoint, scratch_folder


@dataclass(frozen=True)
class IngestBatch:
    """The ingestion status of each dataset, and the parsed records of the files that changed.

    ``datasets`` has one row per dataset. Its ``status`` is the first match among
    ``catalog_error``, ``no_resource``, ``not_landed``, ``unchanged``, ``unreadable`` and
    ``ingested``; ``snapshot`` is the month assigned to its file, which defaults to the poll month.
    """

    datasets: DataFrame
    scan: ScanResult

    @property
    def ingested(self) -> DataFrame:
        """The datasets that have a new, readable file."""
        return self.datasets.filter("status = 'ingested'")


def take_in(
    responses: DataFrame,
    landed_files: DataFrame,
    last_hashes: DataFrame,
    scratch_dir: str,
    snapshot: int | None = None,
) -> IngestBatch:
    """Find each dataset's latest download and parse it, unless its hash is unchanged.

    Downloads are selected using metadata only. Their content is then read once, hashed, and
    parsed if it changed.
    """
    latest_files = checkpoint(
        pick_latest_downloads(choose_resources(responses), landed_files)
        .join(last_hashes.withColumnRenamed("md5", "last_md5"), "dataset", "left")
        .withColumn(
            "snapshot", utc_month("fetched_at") if snapshot is None else lit(snapshot)
        )
    )
    is_unchanged = col("md5").eqNullSafe(col("last_md5"))
    downloads = (
        read_picked_downloads(landed_files, latest_files, "last_md5")
        .withColumn("md5", md5("content"))
        .withColumn("content", when(~is_unchanged, col("content")))
        .select("file_id", "dataset", "format", "md5", "content")
    )
    scan = scan_downloads(downloads, scratch_dir)

    status = (
        when(col("status") != "chosen", col("status"))
        .when(col("file_id").isNull(), "not_landed")
        .when(is_unchanged, "unchanged")
        .when(col("problem").isNotNull(), "unreadable")
        .otherwise("ingested")
    )
    datasets = latest_files.join(
        scan.files.drop("file_id", "format"), "dataset", "left"
    )
    return IngestBatch(
        checkpoint(datasets.withColumn("status", status).drop("last_md5")), scan
    )


def ingest(responses: DataFrame, landed_files: DataFrame, lake: Lake) -> DataFrame:
    """Write a Bronze table for each changed dataset and return a summary of all datasets.

    The hash is recorded after the table is written, so a failure in between causes a second write
    rather than a skipped file.
    """
    with scratch_folder(lake.spark, "bronze") as scratch_dir:
        intake = take_in(
            responses, landed_files, lake.ledger.last_hashes(), scratch_dir
        )
        write = partial(lake.bronze.write, intake.scan.records, intake.ingested)
        _, summary = run_concurrently(
            lake.spark, [write, partial(_summarize_ingest, intake)]
        )
    lake.ledger.record(intake.ingested.select("dataset", "md5"))
    return summary


def _summarize_ingest(intake: IngestBatch) -> DataFrame:
    nulls = array_size("fields") - array_size(array_compact("fields"))
    null_counts = intake.scan.all_records.groupBy("file_id").agg(
        F.sum(nulls).alias("null_cells")
    )
    tables = with_column_names(intake.ingested).join(null_counts, "file_id")
    summary = intake.datasets.select(
        "dataset", "status", "url", "bronze_name", "md5"
    ).join(
        tables.selectExpr(
            "dataset", "bronze_columns AS column_names", "row_count", "null_cells"
        ),
        "dataset",
        "left",
    )
    return checkpoint(summary)
