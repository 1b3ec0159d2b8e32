"""Select downloads by their metadata and read the content of only those selected.

The archive retains every download, but a run needs only one per dataset. A join would read the rest
before discarding them, so the selection is first converted to filters pushed down to the scan.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, floor, lit, struct, unix_seconds

from fleetcensus.operators.skew import join_lookup

_RESOURCE_KEY = ["dataset", "url"]
_PICK_COLUMNS = ("landed_at", "file_id", "source_file")
_SECONDS_PER_HOUR = 3600


def source_file_column(df: DataFrame) -> Column:
    """Return each row's source file path, or null if the DataFrame is not file-based."""
    try:
        return df.metadataColumn("_metadata")["file_path"].alias("source_file")
    except AnalysisException:
        return lit(None).cast("string").alias("source_file")


def prune_source_files(df: DataFrame, selected_files: DataFrame) -> DataFrame:
    """Restrict the scan to the paths in the ``source_file`` column of ``selected_files``.

    The paths are collected to the driver. They are a subset of the file listing it already holds.
    """
    paths = [
        path for (path,) in selected_files.select("source_file").distinct().collect()
    ]
    return df if None in paths else df.filter(source_file_column(df).isin(paths))


def pick_latest_downloads(resources: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Select the latest download of each resource ``url``; ``file_id`` is null if none landed."""
    latest_downloads = (
        _select_download_metadata(landed_files)
        .groupBy(_RESOURCE_KEY)
        .agg(F.max("pick").alias("pick"))
    )
    return resources.join(latest_downloads, _RESOURCE_KEY, "left").select(
        *resources.columns, "pick.*"
    )


def pick_next_downloads(resources: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Select the first download of each resource ``url`` landed at or after its ``fetched_at``.

    This is a forward as-of join bucketed by hour to avoid skew on frequently polled URLs. Polls
    and downloads are matched within each bucket; matching across buckets uses just one aggregated
    row per URL and hour.
    """
    polls = resources.withColumn("at", col("fetched_at"))
    downloads = _select_download_metadata(landed_files).withColumn(
        "at", col("pick.landed_at")
    )
    events = polls.filter("url IS NOT NULL").unionByName(
        downloads, allowMissingColumns=True
    )
    events = events.withColumn("hour", floor(unix_seconds("at") / _SECONDS_PER_HOUR))

    bucket_keys = [*_RESOURCE_KEY, "hour"]
    first_download = F.min("pick")
    same_hour_window = Window.partitionBy(bucket_keys).orderBy(desc("at"))
    later_hours_window = Window.partitionBy(_RESOURCE_KEY).orderBy(desc("hour"))
    later_download = first_download.over(
        later_hours_window.rowsBetween(Window.unboundedPreceding, -1)
    ).alias("later")
    return (
        events.withColumn("soon", first_download.over(same_hour_window))
        .filter("fetched_at IS NOT NULL")
        .join(
            events.groupBy(bucket_keys)
            .agg(first_download.alias("pick"))
            .select(*bucket_keys, later_download),
            bucket_keys,
        )
        .withColumn("pick", coalesce("soon", "later"))
        .select(*resources.columns, "pick.*")
        .unionByName(resources.filter("url IS NULL"), allowMissingColumns=True)
    )


def read_picked_downloads(
    landed_files: DataFrame, selected_files: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return the selected downloads, adding ``extra_columns`` from ``selected_files``.

    ``selected_files`` must have at most one row per file. It is read several times, so it should
    be checkpointed.
    """
    matched_files = selected_files.filter("file_id IS NOT NULL")
    candidates = prune_source_files(landed_files, matched_files)
    return join_lookup(
        candidates, matched_files.select("file_id", *extra_columns), ["file_id"]
    )


def _select_download_metadata(landed_files: DataFrame) -> DataFrame:
    files_with_source = landed_files.select("*", source_file_column(landed_files))
    return files_with_source.select(
        *_RESOURCE_KEY, struct(*_PICK_COLUMNS).alias("pick")
    )
