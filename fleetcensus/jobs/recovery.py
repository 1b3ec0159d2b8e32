"""A fault-injection drill that checks whether a lake recovers from an interrupted refresh."""

from collections.abc import Callable
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct

from fleetcensus.jobs.refresh import refresh
from fleetcensus.operators.conform import Dimensions
from fleetcensus.stores.lake import Lake


class RunStopped(Exception):
    """A run was deliberately aborted."""


def stop_after(layer: str) -> Callable[[str], None]:
    """Create an ``after_layer`` callback that aborts a refresh once ``layer`` is written."""

    def abort_if_target_layer(completed_layer: str) -> None:
        if completed_layer == layer:
            raise RunStopped(f"stopped after {layer}")

    return abort_if_target_layer


def run_recovery_drill(
    responses: DataFrame,
    landed_files: DataFrame,
    dimensions: Dimensions,
    open_lake: Callable[[], Lake],
) -> DataFrame:
    """Abort a refresh between Silver and Gold, retry it, repeat it, and report the lake's state.

    Each run reopens the lake, so it sees only persisted state. For each dataset, the result has
    the statuses of the retry and the repeat, plus counts of the hashes, snapshots, Silver rows and
    Gold tables stored in the lake itself afterwards.
    """
    run_refresh = partial(refresh, responses, landed_files, dimensions)
    with suppress(RunStopped):
        run_refresh(open_lake(), stop_after("silver"))
    retry = run_refresh(open_lake()).selectExpr("dataset", "status AS retry_status")
    repeat = run_refresh(open_lake()).selectExpr("dataset", "status AS repeat_status")

    lake = open_lake()
    hash_counts = (
        lake.ledger.entries().groupBy("dataset").agg(count("md5").alias("new_hashes"))
    )
    silver_counts = (
        lake.silver.staged_rows(lake.ledger.snapshots())
        .groupBy("dataset")
        .agg(
            count_distinct("snapshot").alias("new_snapshots"),
            count("*").alias("silver_rows"),
        )
    )
    gold_counts = lake.gold.outputs.read().selectExpr(
        "dataset", "size(table_names) AS gold_tables"
    )
    return (
        retry.join(repeat, "dataset")
        .join(hash_counts, "dataset", "left")
        .join(silver_counts, "dataset", "left")
        .join(gold_counts, "dataset", "left")
        .fillna(0)
    )
