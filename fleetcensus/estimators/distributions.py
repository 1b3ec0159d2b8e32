"""Cardinality, age quantiles and heavy hitters, each from one scan with map-side aggregation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    isnotnull,
    lit,
    when,
    xxhash64,
)

from fleetcensus.analysis.texts import text_totals
from fleetcensus.operators.ordering import with_running_total
from fleetcensus.operators.skew import with_group_aggregates
from fleetcensus.operators.totals import aggregate_non_null_totals, filter_not_null
from fleetcensus.schemas import SNAPSHOT_KEY

# Sentinel snapshot value for rows that cover a dataset's full history.
ALL_MONTHS = 0

# 2**14 registers give a standard error of about 0.8%.
_SKETCH_BITS = 14


def estimate_distinct_models(silver: DataFrame) -> DataFrame:
    """Estimate distinct model and municipality counts per state, by month and over all months.

    The monthly HyperLogLog sketches are merged for the full history, so rows are read once and
    only sketches are shuffled.
    """
    # Hash the values because sketches ignore empty strings, which are valid names here.
    hashes = {
        "models": xxhash64("montadora", "modelo"),
        "municipalities": when(isnotnull("municipio"), xxhash64("municipio")),
    }
    sketches = (
        hll_sketch_agg(value, _SKETCH_BITS).alias(name)
        for name, value in hashes.items()
    )
    return (
        filter_not_null(silver, "uf")
        .groupBy(*SNAPSHOT_KEY, "uf")
        .agg(count("*").alias("row_count"), *sketches)
        .withColumn("snapshot", explode(array("snapshot", lit(ALL_MONTHS))))
        .groupBy(*SNAPSHOT_KEY, "uf")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(hll_union_agg(name).alias(name) for name in hashes),
        )
        .withColumns({name: _stable_estimate(name) for name in hashes})
    )


def age_quantiles(
    silver: DataFrame, percentiles: tuple[int, ...] = (25, 50, 90)
) -> DataFrame:
    """Compute vehicle-weighted age quantiles per state, which are robust to outlier build years.

    Age has low cardinality, so a histogram is as small as a sketch. It is also exact and, unlike
    Spark's percentile functions, supports fractional weights.
    """
    state_key = [*SNAPSHOT_KEY, "uf"]
    histogram = aggregate_non_null_totals(
        silver.filter("quantidade_veiculos > 0"), "uf", "idade_veiculo"
    )
    cumulative_share = col("running_total") / col("group_total")
    quantiles = (
        F.min(when(cumulative_share >= pct / 100, col("idade_veiculo"))).alias(
            f"age_p{pct}"
        )
        for pct in percentiles
    )
    return (
        with_running_total(histogram, state_key, ["idade_veiculo"], "total_veiculos")
        .groupBy(state_key)
        .agg(F.sum("total_veiculos").alias("vehicles"), *quantiles)
    )


def frequent_texts(raw_lines: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find maker/model texts that account for at least ``min_share`` of their dataset's vehicles.

    Rows are pre-aggregated by text before the shuffle, so the weights can be exact.
    """
    totals = text_totals(
        filter_not_null(raw_lines, "marca_modelo"),
        "marca_modelo",
        "dataset",
        positive_only=True,
    ).select("dataset", "marca_modelo", "vehicles")
    dataset_aggs = {"dataset_vehicles": (F.sum, "vehicles")}
    # The tolerance prevents rounding errors from excluding a text exactly at the threshold.
    threshold = col("dataset_vehicles") * min_share * (1 - 1e-9)
    return with_group_aggregates(
        totals, ["dataset"], "marca_modelo", dataset_aggs
    ).filter(col("vehicles") >= threshold)


def _stable_estimate(sketch_col: str) -> Column:
    """Estimate cardinality deterministically, using only the sketch's registers.

    The estimate of an unmerged sketch also depends on insertion order, so it can vary between
    runs. Merging the sketch with itself removes that dependency.
    """
    return hll_sketch_estimate(hll_union(sketch_col, sketch_col))
