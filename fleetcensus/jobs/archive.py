"""Validate and reprocess the full download archive, regardless of file layout."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, coalesce, col, lit, when

from fleetcensus.functions.months import utc_month
from fleetcensus.operators.conform import (
    Dimensions,
    with_encoding_repair,
    conform,
    drop_unclassified,
    with_maker,
)
from fleetcensus.operators.dictionary import apply_per_distinct_value
from fleetcensus.operators.layouts import required_cells, with_column_names, with_layout
from fleetcensus.operators.makers import MakerRules
from fleetcensus.schemas import SNAPSHOTS
from fleetcensus.sources.downloads import scan_downloads
from fleetcensus.stores.lake import Lake
from fleetcensus.stores.parquet import read_or_empty
from fleetcensus.workspace import checkpoint, scratch_folder

_LINEAGE_COLUMNS = {"file_id": "bigint"}


def validate_files(landed_files: DataFrame, rules: MakerRules, lake: Lake) -> DataFrame:
    """Run the Silver build's validation checks on every download.

    ``status`` is ``unreadable``, ``missing_columns``, ``no_rows`` or ``ok``. Invalid files are
    added to the ``quarantine`` report, with the failure reason and their actual columns.
    """
    classify = with_encoding_repair("marca_modelo", partial(with_maker, rules=rules))
    with scratch_folder(lake.spark, "validation") as scratch_dir:
        files, rows = _read_landed_files(landed_files, scratch_dir)
        classified = drop_unclassified(
            apply_per_distinct_value(rows, {"marca_modelo": classify})
        )
        return _quarantine_failures(files, classified, lake)


def reprocess_files(
    landed_files: DataFrame, dimensions: Dimensions, lake: Lake, output_path: str
) -> DataFrame:
    """Conform every valid download into a new Parquet table at ``output_path`` and return it.

    A file's snapshot is the month in which it landed. Files that are unreadable or missing a column
    are excluded before conforming. These, along with files that have no classified rows, are
    quarantined as in :func:`validate_files`.
    """
    with scratch_folder(lake.spark, "reprocessing") as scratch_dir:
        files, rows = _read_landed_files(landed_files, scratch_dir)
        conform(rows, dimensions, keep=_LINEAGE_COLUMNS, repair=True).write.parquet(
            output_path
        )
    silver = read_or_empty(lake.spark, output_path, {**_LINEAGE_COLUMNS, **SNAPSHOTS})
    _quarantine_failures(files, silver, lake)
    return silver


def _read_landed_files(
    landed_files: DataFrame, scratch_dir: str
) -> tuple[DataFrame, DataFrame]:
    month = utc_month("landed_at").alias("snapshot")
    downloads = landed_files.select("file_id", "dataset", month, "format", "content")
    scan = scan_downloads(downloads, scratch_dir)
    files = with_layout(scan.files, scan.records)
    return files, required_cells(files, scan.records)


def _quarantine_failures(
    files: DataFrame, classified: DataFrame, lake: Lake
) -> DataFrame:
    has_required_columns = array_size("missing") == 0
    status = (
        when(col("problem").isNotNull(), "unreadable")
        .when(~has_required_columns, "missing_columns")
        .when(col("classified_rows") == 0, "no_rows")
        .otherwise("ok")
    )
    validation_results = checkpoint(
        files.join(classified.groupBy("file_id").count(), "file_id", "left")
        .withColumn(
            "classified_rows", when(has_required_columns, coalesce("count", lit(0)))
        )
        .withColumn("status", status)
    )
    failures = with_column_names(validation_results.filter("status != 'ok'"))
    lake.add_report(
        "quarantine",
        failures.select(
            "file_id", "dataset", "status", "problem", "missing", "silver_columns"
        ),
    )
    return validation_results.select(
        "file_id", "dataset", "status", "row_count", "missing", "classified_rows"
    )
