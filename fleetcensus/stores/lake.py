"""The data lake: all stores of a deployment under one root directory."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from fleetcensus.schemas import SNAPSHOT_KEY
from fleetcensus.stores.bronze import BronzeStore
from fleetcensus.stores.gold import GoldStore
from fleetcensus.stores.keyed import KeyedTable
from fleetcensus.stores.ledger import Ledger
from fleetcensus.stores.manifests import Manifests
from fleetcensus.stores.snapshots import SnapshotStore

logger = logging.getLogger(__name__)

STATE_HISTORY_SCHEMA = {
    **SNAPSHOT_KEY,
    "uf": "string",
    "total_veiculos": "double",
    "idade_media": "double",
    "previous_snapshot": "int",
    "frota_anterior": "double",
    "entrada_liquida": "double",
}


class Lake:
    """The stores under ``root``. All state is persisted in files, so any run can reopen them.

    ``earlier_snapshots`` and ``earlier_hashes`` hold history that predates the lake. They are
    treated as a read-only part of it and are never copied or modified.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        earlier_snapshots: DataFrame | None = None,
        earlier_hashes: DataFrame | None = None,
    ):
        self.spark = spark
        self.root = root
        self.ledger = Ledger(spark, f"{root}/ledger", earlier_hashes)
        self.bronze = BronzeStore(spark, f"{root}/bronze")
        self.silver = SnapshotStore(
            spark, f"{root}/silver", self.ledger, earlier_snapshots
        )
        self.gold = GoldStore(spark, f"{root}/gold")
        self.manifests = Manifests(spark, f"{root}/manifests", self.ledger)
        self.state_history = KeyedTable(
            spark, f"{root}/state_history", STATE_HISTORY_SCHEMA, [*SNAPSHOT_KEY, "uf"]
        )

    def add_report(self, name: str, df: DataFrame) -> None:
        """Append timestamped rows to an operational report of what a run processed or rejected."""
        path = self._report_path(name)
        df.withColumn("reported_at", current_timestamp()).write.parquet(
            path, mode="append"
        )
        logger.info("reported %s in %s", name, path)

    def report(self, name: str) -> DataFrame:
        """Read the named report across all runs."""
        return self.spark.read.parquet(self._report_path(name))

    def _report_path(self, name: str) -> str:
        return f"{self.root}/reports/{name}"
