"""Net additions per state, recomputed when snapshots arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fleetcensus.operators.history import with_adjacent_snapshots
from fleetcensus.operators.totals import aggregate_fleet_totals
from fleetcensus.schemas import SNAPSHOT_KEY
from fleetcensus.stores.keyed import KeyedTable
from fleetcensus.streaming.job import StreamJob

_STATE_KEY = {**SNAPSHOT_KEY, "uf": "string"}
_TOTALS_SCHEMA = {**_STATE_KEY, "total_veiculos": "double", "batch": "bigint"}
_CHANGES_SCHEMA = {
    **_STATE_KEY,
    "previous_snapshot": "int",
    **dict.fromkeys(("frota_atual", "frota_anterior", "entrada_liquida"), "double"),
}


class NetAdditions(StreamJob):
    """Aggregate Silver rows by state and recompute each updated snapshot and the one after it."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.totals = KeyedTable(spark, f"{folder}/totals", _TOTALS_SCHEMA, _STATE_KEY)
        self.changes = KeyedTable(
            spark, f"{folder}/net_additions", _CHANGES_SCHEMA, _STATE_KEY
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return aggregate_fleet_totals(stream_df, "uf").select(
            *_STATE_KEY, "total_veiculos"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.totals.upsert(batch_df.withColumn("batch", lit(batch_id)), batch_id)
        totals = self.totals.read()
        snapshots = totals.groupBy(*SNAPSHOT_KEY).agg(F.max("batch").alias("batch"))
        affected_snapshots = (
            with_adjacent_snapshots(snapshots)
            .filter(col("batch") == batch_id)
            .selectExpr(
                "dataset",
                "stack(2, snapshot, previous_snapshot, next_snapshot, snapshot)"
                " AS (snapshot, previous_snapshot)",
            )
            .dropna()
            .distinct()
        )
        previous_totals = totals.selectExpr(
            "dataset",
            "snapshot AS previous_snapshot",
            "uf",
            "total_veiculos AS frota_anterior",
        )
        updated_df = (
            totals.filter("uf IS NOT NULL")
            .withColumnRenamed("total_veiculos", "frota_atual")
            .join(affected_snapshots, list(SNAPSHOT_KEY))
            .join(previous_totals, ["dataset", "previous_snapshot", "uf"], "left")
            .fillna({"frota_anterior": 0.0})
            .withColumn("entrada_liquida", col("frota_atual") - col("frota_anterior"))
        )
        self.changes.upsert(updated_df, batch_id)

    def result(self) -> DataFrame:
        return self.changes.read()
