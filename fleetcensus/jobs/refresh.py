"""Scheduled entry point that refreshes Bronze, Silver and Gold for changed catalogue datasets."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, isnotnull, lit, when

from fleetcensus.jobs.bronze import IngestBatch, take_in
from fleetcensus.jobs.gold import compute_gold, previous_snapshots, write_gold
from fleetcensus.operators.conform import Dimensions, conform
from fleetcensus.operators.history import current_snapshots
from fleetcensus.operators.layouts import required_cells, with_layout
from fleetcensus.operators.structure import enforce_schema
from fleetcensus.schemas import SNAPSHOT_KEY
from fleetcensus.session import run_concurrently
from fleetcensus.stores.gold import NET_ADDITIONS_TABLE, table_names
from fleetcensus.stores.lake import Lake
from fleetcensus.stores.manifests import RESULTS_SCHEMA
from fleetcensus.stores.parquet import empty_table
from fleetcensus.workspace import checkpoint, scratch_folder

logger = logging.getLogger(__name__)

_KEY = list(SNAPSHOT_KEY)


def log_layer(layer: str) -> None:
    """Log that a layer has finished refreshing."""
    logger.info("refresh finished %s", layer)


def refresh(
    responses: DataFrame,
    landed_files: DataFrame,
    dimensions: Dimensions,
    lake: Lake,
    after_layer: Callable[[str], None] = log_layer,
    snapshot: int | None = None,
) -> DataFrame:
    """Refresh the lake and return the run's manifest, with one row per dataset.

    Files are assigned to ``snapshot``, which defaults to the month of each dataset's latest poll. A
    dataset with a new, readable file is ``refreshed``, unless that month is already stored
    (``snapshot_exists``) or the file has ``missing_columns`` or ``no_rows``. All other datasets
    keep their :class:`IngestBatch` status. An invalid dataset never affects the others.

    The ledger is written last and is the commit point, so the next run simply reprocesses the work
    of an interrupted run. ``after_layer`` is called with ``bronze``, ``silver`` and ``gold``.
    """
    with scratch_folder(lake.spark, "refresh") as scratch_dir:
        last_hashes = lake.ledger.last_hashes(with_snapshot=True)
        intake = take_in(responses, landed_files, last_hashes, scratch_dir, snapshot)
        write = partial(lake.bronze.write, intake.scan.records, intake.ingested)
        _, new_files = run_concurrently(
            lake.spark, [write, partial(_find_new_snapshot_files, intake, lake)]
        )
        after_layer("bronze")

        staged = _stage_silver(new_files, intake.scan.records, dimensions, lake)
        after_layer("silver")

    refreshed = checkpoint(_with_previous_snapshot(new_files.join(staged, _KEY), lake))
    roll_back_uncommitted_gold(refreshed, lake)
    if refreshed.isEmpty():
        results = empty_table(lake.spark, RESULTS_SCHEMA)
        after_layer("gold")
    else:
        read_tasks = (
            partial(lake.silver.staged_rows, refreshed, reused=True),
            partial(lake.silver.rows, previous_snapshots(refreshed)),
        )
        gold = compute_gold(*run_concurrently(lake.spark, read_tasks), refreshed)
        lake.gold.write(gold.tables, refreshed)
        after_layer("gold")
        runs = refreshed.withColumn("run_id", lit(lake.ledger.next_run_id()))
        results = commit_runs(runs, gold.totals, gold.tables[NET_ADDITIONS_TABLE], lake)
    return _build_manifest(intake, new_files, results)


def commit_runs(
    runs: DataFrame, totals: DataFrame, additions: DataFrame, lake: Lake
) -> DataFrame:
    """Write manifests for fully written runs, then commit the runs to the ledger.

    ``totals`` has snapshot totals and ``additions`` net additions by state. Returns the manifests.
    """
    growth = additions.groupBy(_KEY).agg(F.sum("entrada_liquida").alias("net"))
    metrics = {
        "table_names": table_names(),
        "gold_tables": array_size(table_names()),
        "silver_rows": col("row_count"),
        "entrada_liquida": when(
            isnotnull("previous_snapshot"), coalesce("net", lit(0))
        ),
    }
    results = checkpoint(
        runs.join(totals, _KEY).join(growth, _KEY, "left").withColumns(metrics)
    )
    lake.manifests.write(results)
    lake.ledger.record(results.select(*SNAPSHOT_KEY, "md5", "run_id"))
    return enforce_schema(results, RESULTS_SCHEMA)


def roll_back_uncommitted_gold(refreshed: DataFrame, lake: Lake) -> None:
    """Roll back an interrupted run's Gold output for datasets that this run does not refresh."""
    written = lake.gold.outputs.read().filter("snapshot IS NOT NULL")
    uncommitted = written.join(lake.silver.months(), _KEY, "anti")
    incomplete = uncommitted.unionByName(lake.gold.interrupted())
    orphaned = incomplete.select("dataset").subtract(refreshed.select("dataset"))
    if not orphaned.isEmpty():
        committed = current_snapshots(
            lake.silver.months().join(orphaned, "dataset", "semi")
        )
        write_gold(
            lake,
            checkpoint(orphaned.join(committed, "dataset", "left")),
            keep_others=True,
        )


def _find_new_snapshot_files(intake: IngestBatch, lake: Lake) -> DataFrame:
    """Return the ingested files whose snapshot does not exist yet, with their layouts."""
    new_files = intake.ingested.join(lake.silver.months(), _KEY, "anti")
    return with_layout(new_files, intake.scan.records)


def _stage_silver(
    new_files: DataFrame, records: DataFrame, dimensions: Dimensions, lake: Lake
) -> DataFrame:
    """Stage the files that have all required columns. Most scheduled runs have nothing to stage."""
    if new_files.filter("array_size(missing) = 0").isEmpty():
        return empty_table(lake.spark, SNAPSHOT_KEY)
    silver = conform(required_cells(new_files, records), dimensions, repair=True)
    return lake.silver.stage(silver, new_files)


def _with_previous_snapshot(files: DataFrame, lake: Lake) -> DataFrame:
    stored_snapshots = lake.silver.months().withColumnRenamed("snapshot", "stored")
    earlier_snapshot = when(col("stored") < col("snapshot"), col("stored"))
    return (
        files.join(stored_snapshots, "dataset", "left")
        .groupBy(*SNAPSHOT_KEY, "bronze_name", "md5")
        .agg(F.max(earlier_snapshot).alias("previous_snapshot"))
    )


def _build_manifest(
    intake: IngestBatch, new_files: DataFrame, results: DataFrame
) -> DataFrame:
    status = (
        when(col("status") != "ingested", col("status"))
        .when(col("missing").isNull(), "snapshot_exists")
        .when(array_size("missing") > 0, "missing_columns")
        .when(col("md5").isNull(), "no_rows")
        .otherwise("refreshed")
    )
    return (
        intake.datasets.select(*SNAPSHOT_KEY, "status")
        .join(new_files.select("dataset", "missing"), "dataset", "left")
        .join(results, _KEY, "left")
        .withColumn("status", status)
        .drop("missing")
    )
