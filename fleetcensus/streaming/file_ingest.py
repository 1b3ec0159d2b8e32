"""Ingest downloads into each dataset's Bronze table, tolerating out-of-order arrival."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    md5,
    struct,
    when,
    zeroifnull,
)

from fleetcensus.operators.skew import join_lookup
from fleetcensus.schemas import to_ddl
from fleetcensus.sources.downloads import describe_downloads, is_zip, scan_downloads
from fleetcensus.stores.bronze import BronzeStore
from fleetcensus.stores.keyed import KeyedTable
from fleetcensus.stores.parquet import read_or_empty, replace_partitions
from fleetcensus.streaming.job import StreamJob
from fleetcensus.workspace import checkpoint, scratch_folder

# Field order matters: structs compare field by field, so the maximum is a dataset's latest file.
_FILE_SCHEMA = {
    "landed_at": "timestamp",
    "file_id": "bigint",
    "md5": "string",
    "zipped": "boolean",
    "row_count": "bigint",
}
_DATASETS_SCHEMA = {
    "dataset": "string",
    "files_seen": "bigint",
    "unreadable_files": "bigint",
    "latest": f"struct<{to_ddl(_FILE_SCHEMA)}>",
}
_UNREADABLE_FILES_SCHEMA = {
    "file_id": "bigint",
    "dataset": "string",
    "url": "string",
    "problem": "string",
}


class FileIngest(StreamJob):
    """Load each dataset's latest readable file into a Bronze table named after the dataset.

    The table is rewritten only when the latest content changes, so never for an unreadable file or
    a late-arriving older one. Every file is validated, but only those being loaded are parsed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.bronze = BronzeStore(spark, f"{folder}/bronze")
        self.datasets = KeyedTable(
            spark, f"{folder}/datasets", _DATASETS_SCHEMA, ["dataset"]
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        files = describe_downloads(
            batch_df.withColumns({"md5": md5("content"), "zipped": is_zip()})
        )
        updated_df = checkpoint(_merge(self.datasets.read(before=batch_id), files))
        files_to_load = updated_df.filter("changed").selectExpr(
            "latest.file_id", "dataset AS bronze_name"
        )
        if not files_to_load.isEmpty():
            with scratch_folder(self.spark, "downloads") as folder:
                scan = scan_downloads(
                    join_lookup(batch_df, files_to_load, ["file_id"]), folder
                )
                self.bronze.write(scan.records, scan.files)
        failed_files = files.filter("problem IS NOT NULL").select(
            *_UNREADABLE_FILES_SCHEMA
        )
        replace_partitions(
            failed_files.withColumn("batch", lit(batch_id)), self._failed, "batch"
        )
        self.datasets.upsert(updated_df, batch_id)

    def result(self) -> DataFrame:
        return (
            self.datasets.read()
            .select("*", "latest.*")
            .drop("latest", "landed_at", "zipped")
        )

    def unreadable(self) -> DataFrame:
        """List the files that could not be read, with the reason."""
        return read_or_empty(self.spark, self._failed, _UNREADABLE_FILES_SCHEMA)

    @property
    def _failed(self) -> str:
        return f"{self.folder}/unreadable"


def _merge(stored_df: DataFrame, files: DataFrame) -> DataFrame:
    """Return the updated state of a batch's datasets, flagging those whose content changed."""
    is_readable = isnull("problem")
    batch_stats = files.groupBy("dataset").agg(
        count("*").alias("files"),
        count_if(~is_readable).alias("unreadable"),
        F.max(when(is_readable, struct(*_FILE_SCHEMA))).alias("new"),
    )
    old = col("latest")
    latest = greatest("latest", "new")
    is_unchanged = latest["md5"].eqNullSafe(old["md5"]) & latest["zipped"].eqNullSafe(
        old["zipped"]
    )
    return batch_stats.join(stored_df, "dataset", "left").select(
        "dataset",
        (zeroifnull("files_seen") + col("files")).alias("files_seen"),
        (zeroifnull("unreadable_files") + col("unreadable")).alias("unreadable_files"),
        latest.alias("latest"),
        (~is_unchanged).alias("changed"),
    )
