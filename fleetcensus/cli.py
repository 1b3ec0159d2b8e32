"""Run the jobs on a lake that is kept from run to run, or run a ready-made query."""

import argparse
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fleetcensus.functions.months import add_months
from fleetcensus.jobs.backfill import backfill
from fleetcensus.jobs.bronze import ingest
from fleetcensus.jobs.gold import refresh_gold, reissue_gold
from fleetcensus.jobs.publish import publish
from fleetcensus.jobs.refresh import refresh
from fleetcensus.jobs.replay import replay
from fleetcensus.jobs.restatement import SnapshotVersions, restate
from fleetcensus.jobs.silver import (
    build_snapshots,
    snapshot_from_table,
    snapshots_from_bronze,
)
from fleetcensus.plans import discover_queries
from fleetcensus.session import create_cluster_session
from fleetcensus.sources import landing
from fleetcensus.sources.delimited import read_delimited
from fleetcensus.sources.tables import Tables
from fleetcensus.stores.lake import Lake
from fleetcensus.stores.serving import serving_database
from fleetcensus.streaming.catalog_watch import CatalogWatch
from fleetcensus.streaming.file_ingest import FileIngest
from fleetcensus.streaming.load_monitor import LoadMonitor
from fleetcensus.streaming.net_additions import NetAdditions
from fleetcensus.streaming.silver import SilverConform, StateProfile
from fleetcensus.workspace import exists

# Each streaming job with the table it reads.
STREAMS = {
    "catalog-watch": (CatalogWatch, "catalog_responses"),
    "file-ingest": (FileIngest, "landed_files"),
    "silver-conform": (SilverConform, "fleet_bronze"),
    "state-profile": (StateProfile, "fleet_bronze"),
    "load-monitor": (LoadMonitor, "fleet_bronze"),
    "net-additions": (NetAdditions, "fleet_snapshots"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in a session of its own."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fleetcensus").setLevel(logging.INFO)
    with create_cluster_session() as spark:
        run(spark, arguments)


def run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a parsed command, and show or save its result."""
    result = arguments.command(Tables(spark, arguments.tables), arguments)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=40)


def build_parser() -> argparse.ArgumentParser:
    """Describe the commands."""
    parser = argparse.ArgumentParser(prog="fleetcensus", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command, with_lake=True) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_")
        summary = command.__doc__
        options = commands.add_parser(name, help=summary, description=summary)
        options.set_defaults(command=command)
        options.add_argument(
            "--tables", required=True, help="folder of the input tables"
        )
        options.add_argument(
            "--output", help="save the result here as Parquet; default: show it"
        )
        if with_lake:
            options.add_argument("--lake", required=True, help="folder of the lake")
        return options

    refreshing = add(_refresh)
    refreshing.add_argument(
        "--snapshot", type=_month, help="yyyymm; default: each poll's month"
    )
    for options in (refreshing, add(_bronze)):
        options.add_argument(
            "--landing", help="read polls and downloads from this folder"
        )
    add(_replay).add_argument(
        "--lag", type=int, default=0, help="months from a period to its poll"
    )
    add(_conform).add_argument(
        "--snapshot", required=True, type=_month, help="month, as yyyymm"
    )
    for command in (_silver, _backfill, _restate, _gold, _publish):
        add(command)

    reissue = add(_reissue)
    reissue.add_argument("--dataset", required=True)
    reissue.add_argument(
        "--snapshot", required=True, type=_month, help="month, as yyyymm"
    )
    reissue.add_argument(
        "--baseline", type=_month, help="month to measure net additions against"
    )

    load = add(_load)
    load.add_argument("path", help="file or folder of semicolon-separated text")
    load.add_argument("--dataset", required=True)
    load.add_argument("--snapshot", required=True, type=_month, help="month, as yyyymm")
    load.add_argument(
        "--multiline", action="store_true", help="quoted fields hold line breaks"
    )
    load.add_argument(
        "--strict", action="store_true", help="fail if a model contains its maker"
    )

    stream = add(_stream)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument("--every", help="keep running, for example every '5 minutes'")

    add(_query, with_lake=False).add_argument(
        "name", choices=discover_queries(), metavar="name"
    )
    return parser


def _refresh(tables: Tables, arguments: argparse.Namespace) -> DataFrame:
    """Take every changed dataset through Bronze, Silver and Gold."""
    inputs = *_load_poll_tables(tables, arguments), tables.dimensions()
    return refresh(*inputs, _open_lake(tables, arguments), snapshot=arguments.snapshot)


def _replay(tables: Tables, arguments: argparse.Namespace) -> DataFrame:
    """Rebuild the monthly history by replaying the refresh at every archived poll."""
    archive = tables.checked("catalog_responses"), tables.checked("landed_files")
    period_of = partial(add_months, months=-arguments.lag)
    return replay(
        *archive, tables.dimensions(), _open_lake(tables, arguments), period_of
    )


def _bronze(tables: Tables, arguments: argparse.Namespace) -> DataFrame:
    """Write a Bronze table for every changed dataset."""
    return ingest(*_load_poll_tables(tables, arguments), _open_lake(tables, arguments))


def _conform(tables: Tables, arguments: argparse.Namespace) -> DataFrame:
    """Store each dataset's latest Bronze table as the snapshot of a given month."""
    lake = _open_lake(tables, arguments)
    latest = lake.bronze.latest_tables()
    return snapshots_from_bronze(latest, arguments.snapshot, tables.dimensions(), lake)


def _silver(tables: Tables, arguments: argparse.Namespace) -> DataFrame:
    """Store the months of the raw lines that have no snapshot yet."""
    raw_lines = tables.checked("fleet_bronze")
    return build_snapshots(
        raw_lines, tables.dimensions(), _open_lake(tables, arguments)
    )


def _backfill(tables: Tables, arguments: argparse.Namespace) -> DataFrame:
    """Store the missing months and rewrite the state history."""
    return backfill(
        tables.checked("fleet_bronze"),
        tables.dimensions(),
        _open_lake(tables, arguments),
    )


def _restate(tables: Tables, arguments: argparse.Namespace) -> DataFrame:
    """Store the raw lines under the draft maker rules as a new version."""
    versions = SnapshotVersions(tables.spark, f"{arguments.lake}/versions")
    draft = tables.maker_rules("dim_montadoras_draft")
    return restate(tables.checked("fleet_bronze"), tables.dimensions(), draft, versions)


def _gold(tables: Tables, arguments: argparse.Namespace) -> DataFrame:
    """Rebuild Gold from each dataset's current snapshot."""
    lake = _open_lake(tables, arguments)
    refresh_gold(lake)
    return lake.gold.outputs.read()


def _reissue(tables: Tables, arguments: argparse.Namespace) -> DataFrame:
    """Rebuild one dataset's Gold for any stored month, against any other."""
    lake = _open_lake(tables, arguments)
    chosen = (arguments.snapshot, arguments.baseline)
    pair = tables.spark.range(1).select(
        lit(arguments.dataset), *(lit(month).cast("int") for month in chosen)
    )
    reissue_gold(lake, pair.toDF("dataset", "snapshot", "baseline_snapshot"))
    return lake.gold.outputs.read()


def _publish(tables: Tables, arguments: argparse.Namespace) -> DataFrame:
    """Copy Gold to the database named in spark.fleetcensus.serving.url."""
    with serving_database(tables.spark) as database:
        return publish(_open_lake(tables, arguments).gold, database)


def _load(tables: Tables, arguments: argparse.Namespace) -> DataFrame:
    """Store one plain text extract, of any size, as a month of a dataset."""
    lake = _open_lake(tables, arguments)
    table = read_delimited(tables.spark, arguments.path, arguments.multiline)
    month = arguments.dataset, arguments.snapshot
    snapshot_from_table(table, *month, tables.dimensions(), lake, arguments.strict)
    return lake.silver.months()


def _stream(tables: Tables, arguments: argparse.Namespace) -> DataFrame:
    """Run or resume a streaming job."""
    job_type, source = STREAMS[arguments.name]
    rules = [tables.dimensions()] if job_type in (SilverConform, StateProfile) else []
    job = job_type(tables.spark, f"{arguments.lake}/streams/{arguments.name}", *rules)
    job.start(tables.stream(source), arguments.every).awaitTermination()
    return job.result()


def _query(tables: Tables, arguments: argparse.Namespace) -> DataFrame:
    """Run a ready-made query."""
    return discover_queries()[arguments.name](tables.spark, tables.folder)


def _open_lake(tables: Tables, arguments: argparse.Namespace) -> Lake:
    """Open the lake, with the stored snapshots and hashes among the tables as its past."""
    history = (
        tables.checked(name) if exists(tables.spark, tables.path(name)) else None
        for name in ("fleet_snapshots", "hash_ledger")
    )
    return Lake(tables.spark, arguments.lake, *history)


def _load_poll_tables(
    tables: Tables, arguments: argparse.Namespace
) -> tuple[DataFrame, DataFrame]:
    if arguments.landing:
        place = tables.spark, arguments.landing
        return landing.read_responses(*place), landing.read_chosen_downloads(*place)
    return tables.checked("catalog_responses"), tables.checked("landed_files")


def _month(text: str) -> int:
    if len(text) != 6 or not 1 <= int(text) % 100 <= 12:
        raise argparse.ArgumentTypeError(f"{text} is not a month written as yyyymm")
    return int(text)
