"""Merge-on-read upserts on plain Parquet.

Rewriting files in place can lose rows if a job fails midway, so each change is written to a new
version directory and reads keep the latest version of each key. This module never deletes data;
directories older than the last two full (``whole``) versions are no longer read and may be expired.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, row_number, struct

from fleetcensus.operators.structure import enforce_schema
from fleetcensus.schemas import Schema, to_ddl
from fleetcensus.stores.parquet import empty_table
from fleetcensus.workspace import list_child_names, exists

# Once this many versions are live, the next upsert compacts the table to keep reads fast.
FOLDERS_BEFORE_COMPACTION = 16

# Versions are bucketed into parent directories so finding the latest stays cheap as history grows.
_VERSIONS_PER_SHELF = 100


class _VersionFolder(NamedTuple):
    version: int
    whole: bool
    path: str


class KeyedTable:
    """A single-writer table with one row per key.

    Streaming jobs pass their batch ID as the version. Writes are idempotent per version, so a batch
    replayed after a restart is not counted twice.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: Schema, keys: Iterable[str]
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the table's current state, or its state prior to version ``before``."""
        folders = self._live_folders(before)
        if not folders:
            return empty_table(self.spark, self.schema)
        reader = self.spark.read.schema(to_ddl({**self.schema, "_version": "bigint"}))
        df = reader.parquet(*(folder.path for folder in folders))
        if len(folders) > 1:
            dedup_window = Window.partitionBy(*self.keys).orderBy(desc("_version"))
            df = df.withColumn("_age", row_number().over(dedup_window)).filter(
                "_age = 1"
            )
        return df.select(*self.schema)

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Insert rows, replacing existing rows with matching keys."""
        folders = self._live_folders(version)
        should_compact = len(folders) >= FOLDERS_BEFORE_COMPACTION
        if should_compact:
            df = enforce_schema(df, self.schema)
            changed_keys = df.select(struct(*self.keys).alias("_changed"))
            unchanged_df = self.read(version).join(
                changed_keys, struct(*self.keys) == changed_keys[0], "anti"
            )
            df = df.unionByName(unchanged_df)
        self._write(df, version, whole=should_compact or not folders)

    def replace(self, df: DataFrame) -> None:
        """Replace the table's entire contents with ``df``."""
        self._write(df, None, whole=True)

    def _write(self, df: DataFrame, version: int | None, whole: bool) -> None:
        if version is None:
            version = max(
                (folder.version + 1 for folder in self._live_folders(None)), default=0
            )
        name = f"{version:010d}-{'whole' if whole else 'changes'}-{uuid.uuid4().hex}"
        versioned_df = df.withColumn("_version", lit(version))
        writer = enforce_schema(
            versioned_df, {**self.schema, "_version": "bigint"}
        ).write
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.parquet(f"{self.path}/{version // _VERSIONS_PER_SHELF:08d}/{name}")

    def _live_folders(self, before: int | None) -> list[_VersionFolder]:
        """List committed version directories, from the newest back to the latest full version."""
        live_versions = {}
        for folder in self._newest_first():
            is_candidate = folder.version not in live_versions and (
                before is None or folder.version < before
            )
            if is_candidate and exists(self.spark, f"{folder.path}/_SUCCESS"):
                live_versions[folder.version] = folder
                if folder.whole:
                    break
        return list(live_versions.values())

    def _newest_first(self) -> Iterator[_VersionFolder]:
        for bucket in sorted(list_child_names(self.spark, self.path), reverse=True):
            for name in sorted(
                list_child_names(self.spark, f"{self.path}/{bucket}"), reverse=True
            ):
                if match := re.fullmatch(r"(\d+)-(whole|changes)-\w+", name):
                    yield _VersionFolder(
                        int(match[1]),
                        match[2] == "whole",
                        f"{self.path}/{bucket}/{name}",
                    )
