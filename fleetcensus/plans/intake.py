"""Ingestion queries over catalog responses and downloads."""

from pyspark.sql import DataFrame, SparkSession

from fleetcensus.analysis import freshness
from fleetcensus.operators import fingerprints, layouts
from fleetcensus.sources import catalog
from fleetcensus.sources.downloads import describe_downloads, is_zip, scan_downloads
from fleetcensus.sources.tables import Tables
from fleetcensus.stores.lake import Lake
from fleetcensus.workspace import make_unique_path


def catalog_resources(spark: SparkSession, folder: str) -> DataFrame:
    """List the resources in successful catalog responses and report failed responses."""
    responses = Tables(spark, folder).read("catalog_responses")
    lake = Lake(spark, make_unique_path(spark, "catalog"))
    lake.add_report("failed_responses", catalog.list_failed_responses(responses))
    return catalog.list_resources(responses)


def latest_resource(spark: SparkSession, folder: str) -> DataFrame:
    """Select the resource to download for each dataset."""
    responses = Tables(spark, folder).read("catalog_responses")
    return catalog.choose_resources(responses).drop("fetched_at")


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read records from non-ZIP downloads and report unreadable files."""
    return _scan_records(
        Tables(spark, folder).read("landed_files").filter(~is_zip())
    ).drop("member")


def zip_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read records from the first member of each ZIP archive and report unreadable archives."""
    return _scan_records(Tables(spark, folder).read("landed_files").filter(is_zip()))


def file_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """Hash each download's content and identify duplicate files."""
    return fingerprints.identical_files(Tables(spark, folder).read("landed_files"))


def changed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each download differs from the last one seen for its dataset."""
    tables = Tables(spark, folder)
    return fingerprints.changed_files(
        tables.read("landed_files"), tables.read("hash_ledger")
    )


def header_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Show how each file's headers map to the five required source columns."""
    scan = scan_downloads(Tables(spark, folder).read("landed_files"))
    return layouts.header_mapping(scan.files, scan.records)


def header_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Detect schema drift by finding downloads where the publisher changed the columns."""
    return layouts.header_drift(
        describe_downloads(Tables(spark, folder).read("landed_files"))
    )


def dataset_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Report each dataset's latest poll, download, run and snapshot to identify stalled stages."""
    table_names = (
        "catalog_responses",
        "landed_files",
        "hash_ledger",
        "fleet_snapshots",
    )
    return freshness.dataset_freshness(*map(Tables(spark, folder).read, table_names))


def _scan_records(downloads: DataFrame) -> DataFrame:
    spark = downloads.sparkSession
    lake = Lake(spark, make_unique_path(spark, "scan"))
    scan = scan_downloads(downloads)
    unreadable_df = scan.files.filter("problem IS NOT NULL")
    lake.add_report(
        "unreadable_files", unreadable_df.select("file_id", "dataset", "url", "problem")
    )
    return scan.all_records
