"""Detect duplicate and changed downloads by content hash. File contents are never shuffled."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, max_by, md5, struct

from fleetcensus.functions.text import strip
from fleetcensus.operators.ordering import with_previous
from fleetcensus.operators.skew import with_group_aggregates
from fleetcensus.workspace import checkpoint


def compute_fingerprints(landed_files: DataFrame) -> DataFrame:
    """Compute each download's size and MD5, checkpointed so that it is hashed only once."""
    return checkpoint(
        landed_files.select(
            "file_id",
            "dataset",
            "landed_at",
            length("content").cast("bigint").alias("size_bytes"),
            md5("content").alias("md5"),
        )
    )


def last_hashes(hashes: DataFrame) -> DataFrame:
    """Return the ``md5`` stored by each dataset's latest run."""
    latest_md5 = max_by("md5", struct("saved_at", "run_id"))
    return hashes.groupBy("dataset").agg(strip(latest_md5).alias("md5"))


def identical_files(landed_files: DataFrame) -> DataFrame:
    """Return each download with the number of files sharing its hash and the earliest one's ID."""
    aggregates = {
        "copies": (F.sum, lit(1)),
        "first": (F.min, struct("landed_at", "file_id")),
    }
    return with_group_aggregates(
        compute_fingerprints(landed_files), ["md5"], "file_id", aggregates
    ).select(
        "file_id",
        "dataset",
        "size_bytes",
        "md5",
        "copies",
        col("first.file_id").alias("first_file_id"),
    )


def changed_files(landed_files: DataFrame, hashes: DataFrame) -> DataFrame:
    """Compare each download with its dataset's previous one, and the first with the stored hash.

    Only the preceding hash is compared, so reverting to older content counts as a change.
    """
    # A stored hash has a null landed_at, so it sorts before its dataset's downloads.
    hash_history = compute_fingerprints(landed_files).unionByName(
        last_hashes(hashes), allowMissingColumns=True
    )
    return (
        with_previous(hash_history, ["dataset"], ["landed_at", "file_id"], ["md5"])
        .filter("file_id IS NOT NULL")
        .select("file_id", "dataset", "md5", col("previous.md5").alias("previous_md5"))
        .withColumn("changed", ~col("md5").eqNullSafe(col("previous_md5")))
    )
