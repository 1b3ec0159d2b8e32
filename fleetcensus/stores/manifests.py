"""Run manifests that record the per-dataset results of each refresh."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from fleetcensus.operators.structure import enforce_schema
from fleetcensus.schemas import SNAPSHOT_KEY
from fleetcensus.stores.ledger import Ledger
from fleetcensus.stores.parquet import read_or_empty, replace_partitions

RESULTS_SCHEMA = {
    **SNAPSHOT_KEY,
    "bronze_name": "string",
    "md5": "string",
    "previous_snapshot": "int",
    "gold_tables": "int",
    "silver_rows": "bigint",
    "total_veiculos": "double",
    "entrada_liquida": "double",
    "table_names": "array<string>",
}
_MANIFEST_SCHEMA = {**RESULTS_SCHEMA, "finished_at": "timestamp", "run_id": "bigint"}


class Manifests:
    """Manifests partitioned by ``run_id``. A retry reuses the ID and overwrites its partition."""

    def __init__(self, spark: SparkSession, path: str, ledger: Ledger):
        self.spark = spark
        self.path = path
        self.ledger = ledger

    def write(self, results: DataFrame) -> None:
        """Write results to their ``run_id`` partitions with a ``finished_at`` timestamp."""
        timestamped_df = results.withColumn("finished_at", current_timestamp())
        replace_partitions(
            enforce_schema(timestamped_df, _MANIFEST_SCHEMA), self.path, "run_id"
        )

    def read(self) -> DataFrame:
        """Return the manifest rows of runs committed to the ledger."""
        manifests = read_or_empty(self.spark, self.path, _MANIFEST_SCHEMA)
        committed_df = manifests.join(
            self.ledger.entries(), [*SNAPSHOT_KEY, "md5", "run_id"], "semi"
        )
        return committed_df.select(*_MANIFEST_SCHEMA)
