"""Rebuild the monthly history from archived polls and downloads, as if each poll were a refresh.

Running the refresh once per poll would take as many passes as the most polled dataset has polls.
File validity does not depend on any run, so all files are validated at once. Little sequential
work remains: a month gets at most one snapshot, from its first valid file or, if that file is
unchanged, from the first with different content. A dataset's history is therefore a fold over two
candidates per month, however often it was polled.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_max,
    array_size,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    get,
    isnotnull,
    isnull,
    lit,
    max_by,
    md5,
    row_number,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from fleetcensus.functions.months import utc_month
from fleetcensus.jobs.gold import compare_states, compute_gold, previous_snapshots
from fleetcensus.jobs.refresh import commit_runs, roll_back_uncommitted_gold
from fleetcensus.operators.conform import Dimensions, conform, with_age
from fleetcensus.operators.layouts import required_cells, with_layout
from fleetcensus.operators.skew import join_lookup
from fleetcensus.operators.totals import aggregate_fleet_totals
from fleetcensus.schemas import SNAPSHOT_KEY
from fleetcensus.session import run_concurrently
from fleetcensus.sources.catalog import choose_resource_per_response
from fleetcensus.sources.downloads import scan_downloads
from fleetcensus.sources.picks import pick_next_downloads, read_picked_downloads
from fleetcensus.stores.gold import NET_ADDITIONS_TABLE
from fleetcensus.stores.lake import Lake
from fleetcensus.stores.manifests import RESULTS_SCHEMA
from fleetcensus.stores.parquet import empty_table
from fleetcensus.workspace import checkpoint, scratch_folder

_KEY = list(SNAPSHOT_KEY)


def replay(
    responses: DataFrame,
    landed_files: DataFrame,
    dimensions: Dimensions,
    lake: Lake,
    month_to_snapshot: Callable[[Column], Column] = lambda month: month,
) -> DataFrame:
    """Update the lake as if a refresh ran for every response, and return a manifest row for each.

    Each run uses the first download of its chosen URL that landed at or after its poll.
    ``month_to_snapshot`` maps the poll month to the file's snapshot month. Statuses match those of
    the refresh job. The ledger is written last, so an interrupted replay is safe to rerun.
    """
    month = utc_month("fetched_at")
    polls = checkpoint(
        pick_next_downloads(
            checkpoint(choose_resource_per_response(responses)), landed_files
        )
        .withColumn("turn", struct("fetched_at", "response_id"))
        .withColumns({"month": month, "snapshot": month_to_snapshot(month)})
    )
    picked_files = checkpoint(polls.select("file_id", "source_file").distinct())
    downloads = read_picked_downloads(landed_files, picked_files).withColumn(
        "md5", md5("content")
    )
    with scratch_folder(lake.spark, "replay") as folder:
        scan = scan_downloads(downloads, folder)
        # File metadata is stored with the records; checkpoint it to avoid a full scan on each use.
        files = checkpoint(scan.files)
        records = scan.records
        validation_results, silver = _validate_and_conform_files(
            files, records, dimensions
        )
        runs = checkpoint(
            _plan_runs(
                join_lookup(polls, validation_results, ["file_id"], "left"), lake
            )
        )
        refreshed = runs.filter("status = 'refreshed'")
        write_tasks = (
            partial(_write_bronze, runs, files, records, lake),
            partial(_stage_silver, refreshed, silver, lake),
        )
        run_concurrently(lake.spark, write_tasks)

    roll_back_uncommitted_gold(refreshed, lake)
    results = (
        empty_table(lake.spark, RESULTS_SCHEMA)
        if refreshed.isEmpty()
        else _write_gold_and_commit(refreshed, lake)
    )
    run_columns = ["response_id", *SNAPSHOT_KEY, "file_id", "status"]
    return (
        runs.select(run_columns)
        .join(
            results.withColumn("status", lit("refreshed")),
            [*SNAPSHOT_KEY, "status"],
            "left",
        )
        .select(
            *run_columns, *(name for name in RESULTS_SCHEMA if name not in run_columns)
        )
    )


def _validate_and_conform_files(
    files: DataFrame, records: DataFrame, dimensions: Dimensions
) -> tuple[DataFrame, DataFrame]:
    """Return each file's ``md5``, ``records`` and ``flaw``, and all Silver rows, without ages.

    The rows are conformed once, then reused for validation and to write small and large snapshots.
    """
    files = with_layout(files.withColumn("snapshot", lit(None).cast("int")), records)
    cells = required_cells(files, records)
    conformed = conform(cells, dimensions, keep={"file_id": "bigint"}, repair=True)
    silver = checkpoint(conformed.drop("snapshot", "idade_veiculo"))
    validation_error = (
        when(isnotnull("problem"), "unreadable")
        .when(array_size("missing") > 0, "missing_columns")
        .when(isnull("count"), "no_rows")
    )
    record_count = col("row_count").alias("records")
    file_stats = files.join(silver.groupBy("file_id").count(), "file_id", "left")
    return (
        checkpoint(
            file_stats.select(
                "file_id", "md5", record_count, validation_error.alias("flaw")
            )
        ),
        silver,
    )


def _plan_runs(runs: DataFrame, lake: Lake) -> DataFrame:
    """Assign each run its ``status``, ``previous_snapshot`` and ``run_id``."""
    prior_runs = F.filter("history", lambda run: run["turn"] < col("turn"))
    months = concat("stored", prior_runs["snapshot"])
    status = (
        when(col("status") != "chosen", col("status"))
        .when(isnull("file_id"), "not_landed")
        .when(col("md5") == _last_hash(prior_runs), "unchanged")
        .when(col("flaw") == "unreadable", "unreadable")
        .when(array_contains(months, col("snapshot")), "snapshot_exists")
        .otherwise(coalesce("flaw", lit("refreshed")))
    )
    return join_lookup(runs, _build_run_histories(runs, lake), ["dataset"]).select(
        *(
            "response_id",
            "turn",
            *SNAPSHOT_KEY,
            "file_id",
            "bronze_name",
            "md5",
            "records",
        ),
        status.alias("status"),
        array_max(F.filter(months, lambda m: m < col("snapshot"))).alias(
            "previous_snapshot"
        ),
        (lake.ledger.next_run_id() + size(prior_runs)).alias("run_id"),
        (size(prior_runs) + 1 == size("history")).alias("is_last"),
    )


def _build_run_histories(runs: DataFrame, lake: Lake) -> DataFrame:
    """Return each dataset's ``stored`` months, ``last_md5`` and ``history`` of refreshed runs."""

    def append_if_new(acc: Column, run: Column) -> Column:
        is_stored = array_contains(concat("stored", acc["snapshot"]), run["snapshot"])
        is_new = ~is_stored & ~run["md5"].eqNullSafe(_last_hash(acc))
        return when(is_new, array_append(acc, run)).otherwise(acc)

    is_valid = isnotnull("md5") & isnull("flaw")
    month_window = Window.partitionBy("dataset", "month").orderBy(asc_nulls_last("run"))
    candidates = (
        runs.groupBy("dataset", "month", "md5")
        .agg(F.min(when(is_valid, struct("turn", "snapshot", "md5"))).alias("run"))
        .withColumn("place", row_number().over(month_window))
        .filter("place <= 2")
        .groupBy("dataset")
        .agg(sort_array(collect_list("run")).alias("candidates"))
    )
    stored = (
        lake.silver.months()
        .groupBy("dataset")
        .agg(collect_set("snapshot").alias("stored"))
    )
    hashes = lake.ledger.last_hashes(with_snapshot=True).withColumnRenamed(
        "md5", "last_md5"
    )
    history = aggregate(
        "candidates", F.slice(array(get("candidates", 0)), 1, 0), append_if_new
    )
    return checkpoint(
        candidates.join(stored, "dataset", "left")
        .join(hashes, "dataset", "left")
        .withColumn("stored", coalesce("stored", array()))
        .select("dataset", "stored", "last_md5", history.alias("history"))
    )


def _last_hash(prior_runs: Column) -> Column:
    return coalesce(try_element_at(prior_runs, lit(-1))["md5"], "last_md5")


def _write_bronze(
    runs: DataFrame, files: DataFrame, records: DataFrame, lake: Lake
) -> None:
    """Write only the latest ingested file per Bronze name, since it would overwrite the others."""
    ingested_statuses = ("snapshot_exists", "missing_columns", "no_rows", "refreshed")
    latest_files = (
        runs.filter(col("status").isin(*ingested_statuses))
        .groupBy("dataset", "bronze_name")
        .agg(max_by("file_id", "turn").alias("file_id"))
    )
    lake.bronze.write(records, files.join(latest_files, ["dataset", "file_id"]))


def _stage_silver(refreshed: DataFrame, silver: DataFrame, lake: Lake) -> None:
    file_snapshots = refreshed.select("file_id", "snapshot")
    snapshot_rows = join_lookup(silver, file_snapshots, ["file_id"])
    lake.silver.stage(
        with_age(snapshot_rows), refreshed.withColumnRenamed("records", "row_count")
    )


def _write_gold_and_commit(refreshed: DataFrame, lake: Lake) -> DataFrame:
    """Write the Gold tables for each dataset's latest run, and commit all runs.

    The latest run is never another run's baseline, and its totals are computed with its Gold
    tables. Only the earlier runs' snapshots therefore need to be aggregated by state.
    """
    latest_runs = refreshed.filter("is_last")
    earlier_runs = refreshed.filter("NOT is_last")
    stored_rows = lake.silver.rows(previous_snapshots(refreshed))
    state_totals = checkpoint(
        aggregate_fleet_totals(
            lake.silver.staged_rows(earlier_runs).unionByName(stored_rows), "uf"
        )
    )
    gold = compute_gold(
        lake.silver.staged_rows(latest_runs, reused=True), state_totals, latest_runs
    )
    lake.gold.write(gold.tables, latest_runs)
    totals = aggregate_fleet_totals(state_totals).unionByName(gold.totals)
    net_additions = compare_states(
        state_totals, state_totals, earlier_runs
    ).unionByName(gold.tables[NET_ADDITIONS_TABLE])
    return commit_runs(refreshed, totals, net_additions, lake)
