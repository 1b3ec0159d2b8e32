"""Raw line totals by standardised text, used as input to the rule reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from fleetcensus.functions.numbers import plain_number
from fleetcensus.operators.conform import with_number, with_standard_text


def text_totals(
    raw_lines: DataFrame, cell: str, *keys: str, positive_only: bool = False
) -> DataFrame:
    """Aggregate lines by ``keys`` and the standardised ``cell`` column, mapping null to ``NAN``.

    Returns ``row_count``, ``vehicles``, ``first_snapshot`` and ``last_snapshot``. Lines are
    pre-aggregated by raw value, and by raw count where it is not a plain number, so standardisation
    runs only on the aggregated rows. ``positive_only`` excludes lines without a positive count.
    """
    raw_count = col("qtd_veiculos")
    plain_count = col("plain")
    count_keys = [
        when(plain_count.isNull(), raw_count).alias("dirty"),
        *([plain_count > 0] if positive_only else []),
    ]
    partial_totals = (
        raw_lines.withColumn("plain", plain_number(raw_count))
        .groupBy(*keys, cell, *count_keys)
        .agg(
            count("*").alias("row_count"),
            F.sum(plain_count).alias("plain"),
            F.min("snapshot").alias("first_snapshot"),
            F.max("snapshot").alias("last_snapshot"),
        )
    )
    vehicles = coalesce(plain_count, col("dirty") * col("row_count"), lit(0))
    parsed_totals = with_number(partial_totals, "dirty").withColumn(
        "vehicles", vehicles
    )
    if positive_only:
        parsed_totals = parsed_totals.filter("vehicles > 0")
    return (
        with_standard_text(parsed_totals, cell)
        .groupBy(*keys, cell)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("vehicles").alias("vehicles"),
            F.min("first_snapshot").alias("first_snapshot"),
            F.max("last_snapshot").alias("last_snapshot"),
        )
    )
