"""Vehicle totals per snapshot and key, from which every fleet metric starts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide

from fleetcensus.functions.numbers import sum_or_zero
from fleetcensus.operators.skew import with_group_aggregates
from fleetcensus.schemas import SNAPSHOT_KEY
from fleetcensus.workspace import checkpoint


def aggregate_fleet_totals(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum each snapshot by ``keys`` into ``row_count``, ``total_veiculos`` and ``vehicle_years``.

    ``rows`` is Silver, or totals that this function made by finer keys. Several metrics can thus
    share one pass over a snapshot. Null keys form groups of their own.
    """
    if "total_veiculos" not in rows.columns:
        rows = rows.withColumns(
            {
                "row_count": lit(1),
                "total_veiculos": col("quantidade_veiculos"),
                "vehicle_years": col("idade_veiculo") * col("quantidade_veiculos"),
            }
        )
    sums = (
        sum_or_zero(name).alias(name)
        for name in ("row_count", "total_veiculos", "vehicle_years")
    )
    return rows.groupBy(*SNAPSHOT_KEY, *keys).agg(*sums)


def aggregate_non_null_totals(rows: DataFrame, *keys: str) -> DataFrame:
    """Sum as :func:`fleet_totals` does, leaving out the rows with a null key."""
    return aggregate_fleet_totals(filter_not_null(rows, *keys), *keys)


def materialize_totals(rows: DataFrame, *keys: str) -> DataFrame:
    """Sum ``total_veiculos`` and keep the sums, so that listing their months reads no row again."""
    return checkpoint(
        aggregate_fleet_totals(rows, *keys).select(
            *SNAPSHOT_KEY, *keys, "total_veiculos"
        )
    )


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Keep the rows that have all ``columns``, with a filter that reaches the scan."""
    return rows.filter(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def weighted_mean_age() -> Column:
    """Weigh age by count. Vehicles of unknown age stay in the denominator."""
    return try_divide("vehicle_years", "total_veiculos").alias("idade_media")


def with_share(
    totals: DataFrame,
    member: str,
    within: tuple[str, ...] = (),
    name: str = "participacao_pct",
) -> DataFrame:
    """Add each member's fraction of its snapshot's vehicles, or of a group ``within`` it."""
    wholes = with_group_aggregates(
        totals, [*SNAPSHOT_KEY, *within], member, {"_whole": (F.sum, "total_veiculos")}
    )
    return wholes.withColumn(name, try_divide("total_veiculos", "_whole")).drop(
        "_whole"
    )
