"""Maintain a registry of every usable resource that the catalog has ever listed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, count, explode

from fleetcensus.sources.catalog import is_usable, parse_responses
from fleetcensus.stores.keyed import KeyedTable
from fleetcensus.streaming.job import StreamJob

REGISTRY_SCHEMA = {
    "dataset": "string",
    "url": "string",
    "first_seen": "timestamp",
    "last_seen": "timestamp",
    "responses": "bigint",
}


class CatalogWatch(StreamJob):
    """Track when each URL was first and last seen, and how many responses listed it."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.register = KeyedTable(
            spark, f"{folder}/register", REGISTRY_SCHEMA, ["dataset", "url"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        urls = array_distinct(F.filter("resources", is_usable)["url"])
        return (
            parse_responses(stream_df)
            .withColumn("url", explode(urls))
            .groupBy("dataset", "url")
            .agg(
                F.min("fetched_at").alias("first_seen"),
                F.max("fetched_at").alias("last_seen"),
                count("*").alias("responses"),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.register.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.register.read()
