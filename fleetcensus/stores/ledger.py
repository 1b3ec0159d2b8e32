"""Append-only commit log of completed runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, lit, max_by

from fleetcensus.operators.fingerprints import last_hashes
from fleetcensus.operators.structure import enforce_schema
from fleetcensus.schemas import HASHES, SNAPSHOT_KEY
from fleetcensus.stores.parquet import empty_table, read_or_empty

LEDGER_SCHEMA = {**HASHES, "snapshot": "int"}


class Ledger:
    """Commit log with one row per dataset and completed run: the ingested hash, snapshot or both.

    Parquet has no transactions, so a job writes its data first and its ledger rows last; data
    without a ledger row is uncommitted. The hash and snapshot share a row, so they are committed
    atomically. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, earlier_hashes: DataFrame | None = None
    ):
        self.spark = spark
        self.path = path
        self.earlier_hashes = earlier_hashes

    def entries(self) -> DataFrame:
        """Return all entries in this ledger."""
        return read_or_empty(self.spark, self.path, LEDGER_SCHEMA)

    def next_run_id(self) -> int:
        """Return the next run ID. A retry reuses the ID of the interrupted run."""
        return (self.entries().agg(F.max("run_id")).first()[0] or 0) + 1

    def record(self, new_entries: DataFrame) -> None:
        """Append entries that have ``dataset`` and at least one of ``md5`` and ``snapshot``.

        If there is no ``run_id`` column, all entries are assigned the next run ID.
        """
        if new_entries.isEmpty():
            return
        if "run_id" not in new_entries.columns:
            new_entries = new_entries.withColumn("run_id", lit(self.next_run_id()))
        aligned_df = empty_table(self.spark, LEDGER_SCHEMA).unionByName(
            new_entries, allowMissingColumns=True
        )
        timestamped_df = aligned_df.withColumn("saved_at", current_timestamp())
        enforce_schema(timestamped_df, LEDGER_SCHEMA).write.parquet(
            self.path, mode="append"
        )

    def snapshots(self) -> DataFrame:
        """Return the keys of the snapshots committed to this ledger."""
        return self.entries().filter("snapshot IS NOT NULL").select(*SNAPSHOT_KEY)

    def last_hashes(self, with_snapshot: bool = False) -> DataFrame:
        """Return the latest ``md5`` for each dataset, falling back to ``earlier_hashes``.

        Set ``with_snapshot`` to ignore ledger entries for files that were only loaded into Bronze.
        """
        predicate = "md5 IS NOT NULL" + (
            " AND snapshot IS NOT NULL" if with_snapshot else ""
        )
        latest_md5 = max_by("md5", "run_id").alias("md5")
        ledger_hashes = (
            self.entries().filter(predicate).groupBy("dataset").agg(latest_md5)
        )
        if self.earlier_hashes is None:
            return ledger_hashes
        return ledger_hashes.unionByName(
            last_hashes(self.earlier_hashes).join(ledger_hashes, "dataset", "anti")
        )
