"""Trial runs of the streaming jobs. Each processes all available data in a table, then stops."""

from pyspark.sql import DataFrame, SparkSession

from fleetcensus.sources.tables import Tables
from fleetcensus.streaming.catalog_watch import CatalogWatch
from fleetcensus.streaming.file_ingest import FileIngest
from fleetcensus.streaming.load_monitor import LoadMonitor
from fleetcensus.streaming.net_additions import NetAdditions
from fleetcensus.streaming.silver import SilverConform, StateProfile
from fleetcensus.workspace import make_unique_path


def stream_catalog_watch(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a registry of all usable resources listed in the catalog."""
    job = CatalogWatch(spark, make_unique_path(spark, "stream"))
    return job.catch_up(Tables(spark, folder).stream("catalog_responses"))


def stream_file_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Update each dataset's Bronze table as downloads arrive."""
    job = FileIngest(spark, make_unique_path(spark, "stream"))
    return job.catch_up(Tables(spark, folder).stream("landed_files"))


def stream_silver_conform(spark: SparkSession, folder: str) -> DataFrame:
    """Conform raw lines as they are loaded, appending each to a Silver table exactly once."""
    tables = Tables(spark, folder)
    job = SilverConform(spark, make_unique_path(spark, "stream"), tables.dimensions())
    return job.catch_up(tables.stream("fleet_bronze"))


def stream_state_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Update fleet size and mean age per state as raw lines arrive."""
    tables = Tables(spark, folder)
    job = StateProfile(spark, make_unique_path(spark, "stream"), tables.dimensions())
    return job.catch_up(tables.stream("fleet_bronze"))


def stream_snapshot_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Update net additions per state, handling out-of-order Silver rows."""
    job = NetAdditions(spark, make_unique_path(spark, "stream"))
    return job.catch_up(Tables(spark, folder).stream("fleet_snapshots"))


def stream_load_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Monitor hourly load metrics: volume, lateness and numeric parse failures."""
    job = LoadMonitor(spark, make_unique_path(spark, "stream"))
    return job.catch_up(Tables(spark, folder).stream("fleet_bronze"))
