"""Silver: write-once monthly snapshots."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, regexp_extract

from fleetcensus.errors import EmptySnapshotError, SnapshotExistsError
from fleetcensus.operators.history import calendar_months, filter_by_snapshots
from fleetcensus.operators.skew import join_lookup
from fleetcensus.operators.structure import enforce_schema
from fleetcensus.schemas import SILVER, SNAPSHOT_KEY, SNAPSHOTS, to_ddl
from fleetcensus.stores.ledger import Ledger
from fleetcensus.stores.parquet import empty_table, folder_name, replace_partitions
from fleetcensus.stores.small_tables import (
    is_small_table,
    read_small,
    with_folder_layout,
    with_write_strategy,
    write_small_tables,
)
from fleetcensus.workspace import checkpoint, exists, mounted_path

_FOLDER_KEY = ["folder", "snapshot"]
_FILE_SCHEMA = {"dataset": "string", **SILVER}


class SnapshotStore:
    """Silver snapshots partitioned as ``snapshot=<month>/folder=<name>``.

    Each has the dataset and the seven Silver columns. Month is the top-level partition so that a
    run lists only the months it processes, not the whole history.

    A snapshot is staged first and is committed once the ledger records it. Committed snapshots are
    immutable; one left staged by an interrupted run is overwritten by the next attempt.
    ``external_history`` is history stored elsewhere. It counts as committed and is read in place.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ledger: Ledger,
        external_history: DataFrame | None = None,
    ):
        self.spark = spark
        self.path = path
        self.ledger = ledger
        self.earlier = external_history

    def months(self) -> DataFrame:
        """Return the keys of all committed snapshots."""
        committed = self.ledger.snapshots()
        return (
            committed
            if self.earlier is None
            else committed.unionByName(self._earlier_months)
        )

    def rows(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the committed snapshots, optionally filtered to ``keys``."""
        committed = self.ledger.snapshots()
        if keys is not None:
            committed = committed.join(keys, list(SNAPSHOT_KEY), "semi")
        stored_df = self.staged_rows(committed)
        if self.earlier is None:
            return stored_df
        external_df = (
            self.earlier if keys is None else filter_by_snapshots(self.earlier, keys)
        )
        return stored_df.unionByName(external_df)

    def staged_rows(self, keys: DataFrame, reused: bool = False) -> DataFrame:
        """Read the snapshots in ``keys``, whether or not they are committed to the ledger.

        If ``reused`` is set, single-file snapshots are checkpointed so they are only read once.
        """
        layouts = with_folder_layout(_with_folder(keys), self.path)
        single_file_paths = layouts.filter("holds = 'single'").select(
            "path", "snapshot"
        )
        small_df = read_small(single_file_paths, self.path, _FILE_SCHEMA).select(
            *SNAPSHOTS
        )
        large_df = self._read_parts(layouts.filter("holds = 'parts'"))
        return large_df.unionByName(checkpoint(small_df) if reused else small_df)

    def stage(self, silver_df: DataFrame, candidates: DataFrame) -> DataFrame:
        """Stage the uncommitted snapshots in ``candidates`` and return the keys of non-empty ones.

        ``candidates`` may give an upper bound on each snapshot's size in ``row_count``, in which
        case small snapshots are written as a single file. The rest get one file per task and
        snapshot, so ``silver_df`` should be clustered by snapshot.
        """
        if "row_count" not in candidates.columns:
            candidates = candidates.withColumn("row_count", lit(None).cast("bigint"))
        uncommitted = candidates.join(self.months(), list(SNAPSHOT_KEY), "anti")
        pending = with_write_strategy(
            _with_folder(uncommitted, "row_count"), self.path, is_small_table()
        )
        df = enforce_schema(silver_df, SNAPSHOTS)
        large_keys = self._stage_parts(df, pending.filter("NOT single"))
        return checkpoint(
            large_keys.unionByName(self._stage_small(df, pending.filter("single")))
        )

    def add(self, silver_df: DataFrame, candidates: DataFrame) -> DataFrame:
        """Stage the candidate snapshots, commit the non-empty ones and return their keys."""
        staged_keys = self.stage(silver_df, candidates)
        self.ledger.record(staged_keys)
        return staged_keys

    def write(self, silver_df: DataFrame, dataset: str, snapshot: int) -> None:
        """Write and commit one snapshot, raising if it is already committed or has no rows."""
        matches_key = (col("dataset") == dataset) & (col("snapshot") == snapshot)
        if not self.months().filter(matches_key).isEmpty():
            raise SnapshotExistsError(
                f"snapshot {snapshot} of {dataset!r} is already stored"
            )
        key_df = (
            self.spark.range(1).select(lit(dataset), lit(snapshot)).toDF(*SNAPSHOT_KEY)
        )
        if self.add(silver_df, key_df).isEmpty():
            raise EmptySnapshotError(
                f"snapshot {snapshot} of {dataset!r} has no classified rows"
            )

    @cached_property
    def _earlier_months(self) -> DataFrame:
        return checkpoint(self.earlier.select(*SNAPSHOT_KEY).distinct())

    def _stage_small(self, silver_df: DataFrame, pending: DataFrame) -> DataFrame:
        if pending.isEmpty():
            return empty_table(self.spark, SNAPSHOT_KEY)
        df = join_lookup(silver_df, pending.select(*SNAPSHOT_KEY, "path"), SNAPSHOT_KEY)
        written_paths = write_small_tables(df.select("path", *_FILE_SCHEMA), self.path)
        return pending.join(written_paths, "path", "semi").select(*SNAPSHOT_KEY)

    def _stage_parts(self, silver_df: DataFrame, pending: DataFrame) -> DataFrame:
        if pending.isEmpty():
            return empty_table(self.spark, SNAPSHOT_KEY)
        files_before = self._files(pending)
        df = join_lookup(
            silver_df, pending.select(*SNAPSHOT_KEY, "folder"), SNAPSHOT_KEY
        )
        replace_partitions(df, self.path, "snapshot", "folder")

        files_after = self._files(
            with_folder_layout(pending.select("snapshot", "path"), self.path)
        )
        values = (
            regexp_extract("path", f".*/{name}=([^/]*)/", 1) for name in _FOLDER_KEY
        )
        written = (
            files_after.join(files_before, "path", "anti")
            .select(*values)
            .toDF(*_FOLDER_KEY)
        )
        return pending.join(written, _FOLDER_KEY, "semi").select(*SNAPSHOT_KEY)

    def _read_parts(self, layouts: DataFrame) -> DataFrame:
        if not (folders := self._folders(layouts)):
            return empty_table(self.spark, SNAPSHOTS)
        reader = self.spark.read.schema(to_ddl({**SNAPSHOTS, "folder": "string"}))
        df = reader.option("basePath", self.path).parquet(*folders).drop("dataset")
        # Dynamic partition pruning only skips other datasets' folders if the lookup has a filter.
        filtered = layouts.filter(col("snapshot").isin(calendar_months(layouts)))
        folder_lookup = filtered.select(*SNAPSHOT_KEY, "folder")
        return join_lookup(df, folder_lookup, _FOLDER_KEY).select(*SNAPSHOTS)

    def _folders(self, layouts: DataFrame) -> list[str]:
        """Return the paths to scan: snapshot folders if known to exist, else month partitions."""
        if mounted_path(self.spark, self.path):
            non_empty_paths = (
                layouts.filter("holds != 'nothing'").select("path").collect()
            )
            return sorted({f"{self.path}/{path}" for (path,) in non_empty_paths})
        folders = (
            f"{self.path}/snapshot={month}" for month in calendar_months(layouts)
        )
        return [folder for folder in folders if exists(self.spark, folder)]

    def _files(self, layouts: DataFrame) -> DataFrame:
        """Eagerly list the data files of the given snapshots without opening them."""
        if not (folders := self._folders(layouts)):
            return empty_table(self.spark, {"path": "string"})
        files = self.spark.read.load(
            folders, format="binaryFile", recursiveFileLookup=True
        )
        return checkpoint(files.select("path"))


def _with_folder(keys: DataFrame, *extra_columns: str) -> DataFrame:
    df = keys.select(
        *SNAPSHOT_KEY, *extra_columns, folder_name("dataset").alias("folder")
    )
    return df.withColumn(
        "path", expr("concat('snapshot=', snapshot, '/folder=', folder)")
    )
