"""Hourly data quality metrics for raw line ingestion."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, window

from fleetcensus.functions.months import months_between, utc_month
from fleetcensus.functions.numbers import parse_number
from fleetcensus.stores.keyed import KeyedTable
from fleetcensus.streaming.job import StreamJob

# A month's data is expected to arrive during the following month.
LATE_AFTER_MONTHS = 2

HOURLY_METRICS_SCHEMA = {
    "dataset": "string",
    "hour_start": "timestamp",
    **dict.fromkeys(("row_count", "late_rows", "bad_years", "bad_counts"), "bigint"),
}


class LoadMonitor(StreamJob):
    """Count total rows, late rows and unparseable numbers per dataset and UTC load hour."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.hours = KeyedTable(
            spark, f"{folder}/hours", HOURLY_METRICS_SCHEMA, ["dataset", "hour_start"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        delay_months = months_between(col("snapshot"), utc_month("loaded_at"))
        flags = {
            "late_rows": delay_months >= LATE_AFTER_MONTHS,
            "bad_years": _is_invalid_number(col("ano_fabricacao_veiculo_crv")),
            "bad_counts": _is_invalid_number(col("qtd_veiculos")),
        }
        return (
            stream_df.withColumns(flags)
            .groupBy("dataset", window("loaded_at", "1 hour"))
            .agg(
                count("*").alias("row_count"),
                *(count_if(name).alias(name) for name in flags),
            )
            .withColumn("hour_start", col("window.start"))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.hours.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.hours.read()


def _is_invalid_number(cell: Column) -> Column:
    return cell.isNotNull() & parse_number(cell).isNull()
