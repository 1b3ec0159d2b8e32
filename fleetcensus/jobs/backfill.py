"""Backfill months that have raw data but no snapshot yet."""

from pyspark.sql import DataFrame

from fleetcensus.jobs.silver import build_snapshots
from fleetcensus.operators import metrics
from fleetcensus.operators.conform import Dimensions
from fleetcensus.operators.history import with_adjacent_snapshots
from fleetcensus.operators.totals import aggregate_fleet_totals
from fleetcensus.schemas import SNAPSHOT_KEY
from fleetcensus.stores.lake import Lake
from fleetcensus.workspace import checkpoint


def backfill(raw_lines: DataFrame, dimensions: Dimensions, lake: Lake) -> DataFrame:
    """Build all missing snapshots in one pass, then overwrite and return the lake's state history.

    The history covers every snapshot in the lake's ledger, including those from earlier runs, so a
    retry completes it and filling a gap corrects the following snapshot. Pre-existing snapshots
    are read only if they immediately precede an added one.
    """
    build_snapshots(raw_lines, dimensions, lake)

    key = list(SNAPSHOT_KEY)
    added = with_adjacent_snapshots(lake.silver.months()).join(
        lake.ledger.snapshots(), key, "semi"
    )
    to_read = added.selectExpr(
        "dataset", "explode(array(snapshot, previous_snapshot)) AS snapshot"
    )
    silver = lake.silver.rows(checkpoint(to_read.dropna().distinct()))
    state_totals = checkpoint(aggregate_fleet_totals(silver, "uf"))
    history = (
        metrics.state_profile(state_totals)
        .join(metrics.compute_net_additions(state_totals, "uf"), [*key, "uf"], "left")
        .join(lake.ledger.snapshots(), key, "semi")
    )
    lake.state_history.replace(history)
    return lake.state_history.read()
