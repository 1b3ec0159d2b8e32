"""Detailed fleet breakdowns per snapshot."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    grouping,
    isnotnull,
    row_number,
    try_divide,
    when,
)

from fleetcensus.functions.numbers import sum_or_zero
from fleetcensus.operators.metrics import compute_pareto
from fleetcensus.operators.totals import (
    aggregate_fleet_totals,
    aggregate_non_null_totals,
    weighted_mean_age,
    filter_not_null,
    with_share,
)
from fleetcensus.schemas import SNAPSHOT_KEY
from fleetcensus.workspace import checkpoint

# Maps each age band to its exclusive upper bound.
AGE_BANDS = {"under_5": 5, "5_to_9": 10, "10_to_19": 20, "20_plus": float("inf")}


def age_band() -> Column:
    """Bucket ``idade_veiculo`` into age bands, mapping null to ``unknown``."""
    band = when(col("idade_veiculo").isNull(), "unknown")
    for name, upper_bound in AGE_BANDS.items():
        band = band.when(col("idade_veiculo") < upper_bound, name)
    return band.alias("age_band")


def top_models_by_state(silver: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each state's ``top_n`` most common models and their share of its fleet."""
    state_keys = [*SNAPSHOT_KEY, "uf"]
    models = aggregate_non_null_totals(silver, "uf", "modelo")
    # Spark also applies the rank limit before the shuffle, so no task gets all of a state's rows.
    rank_window = Window.partitionBy(state_keys).orderBy(
        desc("total_veiculos"), "modelo"
    )
    return (
        models.withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= top_n)
        .join(
            models.groupBy(state_keys).agg(
                F.sum("total_veiculos").alias("state_total")
            ),
            state_keys,
        )
        .select(
            *state_keys,
            col("rank").cast("bigint").alias("ranking_modelo"),
            "modelo",
            "total_veiculos",
            try_divide("total_veiculos", "state_total").alias("participacao_pct"),
        )
    )


def maker_share_by_state(silver: DataFrame) -> DataFrame:
    """Compare each maker's share in a state with its overall share.

    A ``strength`` above 1 means the maker is over-represented. Vehicles with a null state count
    only towards the overall share.
    """
    totals = checkpoint(aggregate_fleet_totals(silver, "uf", "montadora"))
    overall_shares = with_share(
        aggregate_fleet_totals(totals, "montadora"), "montadora", name="overall_share"
    )
    maker_keys = [*SNAPSHOT_KEY, "montadora"]
    return (
        with_share(filter_not_null(totals, "uf"), "montadora", ("uf",), "state_share")
        .join(overall_shares.select(*maker_keys, "overall_share"), maker_keys)
        .select(
            *SNAPSHOT_KEY,
            "uf",
            "montadora",
            "total_veiculos",
            "state_share",
            "overall_share",
            try_divide("state_share", "overall_share").alias("strength"),
        )
    )


def fleet_rollup(silver: DataFrame) -> DataFrame:
    """Roll up fleet size and age at the municipality, state and overall levels.

    A null state or municipality forms its own group, so totals reconcile across levels.
    """
    location_totals = aggregate_fleet_totals(
        silver, "uf", "municipio", isnotnull("idade_veiculo").alias("has_age")
    )
    keys = [*SNAPSHOT_KEY, "uf", "municipio"]
    level = (
        when(grouping("uf") == 1, "total")
        .when(grouping("municipio") == 1, "state")
        .otherwise("municipality")
    )
    return (
        location_totals.groupingSets([keys[:-2], keys[:-1], keys], *keys)
        .agg(
            level.alias("level"),
            F.sum("total_veiculos").alias("total_veiculos"),
            sum_or_zero(when(col("has_age"), col("total_veiculos"))).alias(
                "known_age_vehicles"
            ),
            F.sum("vehicle_years").alias("vehicle_years"),
        )
        .select(
            *SNAPSHOT_KEY,
            "level",
            "uf",
            "municipio",
            "total_veiculos",
            "known_age_vehicles",
            weighted_mean_age(),
            try_divide("vehicle_years", "known_age_vehicles").alias("known_age_mean"),
        )
    )


def state_age_distribution(silver: DataFrame) -> DataFrame:
    """Break each state's fleet down by age band."""
    state_keys = [*SNAPSHOT_KEY, "uf"]
    state_total = F.sum("total_veiculos").over(Window.partitionBy(state_keys))
    return aggregate_fleet_totals(
        filter_not_null(silver, "uf"), "uf", age_band()
    ).select(
        *state_keys,
        "age_band",
        "total_veiculos",
        try_divide("total_veiculos", state_total).alias("participacao_pct"),
    )


def market_concentration(
    silver: DataFrame, thresholds_pct: tuple[int, ...] = (50, 80)
) -> DataFrame:
    """Compute market concentration metrics, with one row per snapshot for tracking over time.

    ``maker_index`` is the Herfindahl index, the sum of the makers' squared shares: 1 for a single
    maker. The ``models_for_*_pct`` columns count the top models needed to cover each percentage of
    the fleet.
    """
    totals = checkpoint(aggregate_fleet_totals(silver, "montadora", "modelo"))
    maker_stats = (
        with_share(
            aggregate_fleet_totals(totals, "montadora"), "montadora", name="share"
        )
        .groupBy(*SNAPSHOT_KEY)
        .agg(count("*").alias("makers"), F.sum(F.pow("share", 2)).alias("maker_index"))
    )
    rank = col("rank")
    cumulative_share = col("participacao_pct")
    coverage_aggs = (
        F.min(when(cumulative_share >= percent / 100, rank)).alias(
            f"models_for_{percent}_pct"
        )
        for percent in thresholds_pct
    )
    model_stats = (
        compute_pareto(totals, "modelo", rank="rank")
        .groupBy(*SNAPSHOT_KEY)
        .agg(count("*").alias("models"), *coverage_aggs)
    )
    return maker_stats.join(model_stats, list(SNAPSHOT_KEY))
