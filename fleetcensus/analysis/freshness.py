"""Data freshness per dataset, from the latest poll to the latest stored snapshot."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, md5, when

from fleetcensus.operators.fingerprints import last_hashes
from fleetcensus.sources.catalog import choose_resources, parse_responses
from fleetcensus.sources.picks import pick_latest_downloads, read_picked_downloads
from fleetcensus.workspace import checkpoint


def dataset_freshness(
    responses: DataFrame, landed_files: DataFrame, hashes: DataFrame, silver: DataFrame
) -> DataFrame:
    """Report freshness by stage to show where a dataset has stalled: catalogue, download or run.

    ``last_listed`` is the last successful poll. ``waiting`` is true if the download a run would
    select now differs from the file the last run ingested. Only the selected download is read.
    """
    listed_at = when(isnull("problem"), col("fetched_at"))
    latest_downloads = checkpoint(
        pick_latest_downloads(choose_resources(responses), landed_files)
    )
    stage_summaries = (
        parse_responses(responses)
        .groupBy("dataset")
        .agg(
            F.max("fetched_at").alias("last_polled"),
            F.max(listed_at).alias("last_listed"),
        ),
        landed_files.groupBy("dataset").agg(F.max("landed_at").alias("last_landed")),
        read_picked_downloads(landed_files, latest_downloads).select(
            "dataset", md5("content").alias("picked_md5")
        ),
        last_hashes(hashes),
        hashes.groupBy("dataset").agg(F.max("saved_at").alias("last_run")),
        silver.groupBy("dataset").agg(F.max("snapshot").alias("last_snapshot")),
    )
    download_md5 = col("picked_md5")
    return reduce(
        lambda acc, df: acc.join(df, "dataset", "full"), stage_summaries
    ).select(
        "dataset",
        "last_polled",
        "last_listed",
        "last_landed",
        "last_run",
        "last_snapshot",
        (download_md5.isNotNull() & ~download_md5.eqNullSafe(col("md5"))).alias(
            "waiting"
        ),
    )
