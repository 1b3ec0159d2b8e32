"""Conform raw lines as they are loaded.

A stream cannot tell when a month is complete, so unlike the batch build these jobs never reject an
entire snapshot.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fleetcensus.operators.conform import Dimensions, conform_lines
from fleetcensus.operators.totals import (
    aggregate_fleet_totals,
    aggregate_non_null_totals,
    weighted_mean_age,
)
from fleetcensus.schemas import LINE_KEY, SNAPSHOT_KEY, SNAPSHOTS
from fleetcensus.stores.keyed import KeyedTable
from fleetcensus.stores.parquet import read_or_empty, replace_partitions
from fleetcensus.streaming.job import StreamJob
from fleetcensus.workspace import checkpoint

_STATE_KEY = {**SNAPSHOT_KEY, "uf": "string"}
_PROFILES_SCHEMA = {
    **_STATE_KEY,
    "row_count": "bigint",
    **dict.fromkeys(("total_veiculos", "vehicle_years", "idade_media"), "double"),
}


class SilverConform(StreamJob):
    """Append conformed lines to a Parquet table partitioned by batch ID."""

    def __init__(self, spark: SparkSession, folder: str, dimensions: Dimensions):
        super().__init__(spark, folder)
        self.dimensions = dimensions
        self.path = f"{folder}/silver"

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        silver_df = conform_lines(batch_df, self.dimensions, keep=LINE_KEY)
        replace_partitions(
            silver_df.withColumn("batch", lit(batch_id)), self.path, "batch"
        )

    def result(self) -> DataFrame:
        return read_or_empty(self.spark, self.path, {**LINE_KEY, **SNAPSHOTS})


class StateProfile(StreamJob):
    """Incrementally update each state's fleet size and mean vehicle age.

    Each micro-batch's totals are added to the table version preceding that batch, so replays are
    idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str, dimensions: Dimensions):
        super().__init__(spark, folder)
        self.dimensions = dimensions
        self.profiles = KeyedTable(
            spark, f"{folder}/profiles", _PROFILES_SCHEMA, _STATE_KEY
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_totals = checkpoint(
            aggregate_non_null_totals(conform_lines(batch_df, self.dimensions), "uf")
        )
        stored_df = self.profiles.read(before=batch_id).select(batch_totals.columns)
        updated_df = aggregate_fleet_totals(
            batch_totals.union(stored_df.join(batch_totals, list(_STATE_KEY), "semi")),
            "uf",
        )
        self.profiles.upsert(updated_df.select("*", weighted_mean_age()), batch_id)

    def result(self) -> DataFrame:
        return self.profiles.read().drop("vehicle_years")
