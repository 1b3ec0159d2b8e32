"""The six Gold metrics, computed for every snapshot in the input.

Each takes Silver rows, or their ``aggregate_fleet_totals`` grouped by at least the keys it needs.
Duplicate rows and negative counts are included, a null count is treated as 0, and division by zero
returns null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, desc_nulls_last, try_divide

from fleetcensus.operators.history import (
    COMPARISON_COLUMNS,
    compare_with_previous_snapshot,
)
from fleetcensus.operators.ordering import with_running_total
from fleetcensus.operators.totals import (
    aggregate_fleet_totals,
    aggregate_non_null_totals,
    weighted_mean_age,
    filter_not_null,
    materialize_totals,
    with_share,
)
from fleetcensus.schemas import SNAPSHOT_KEY


def state_profile(df: DataFrame) -> DataFrame:
    """Return each state's fleet size and count-weighted mean age."""
    return compute_fleet_profile(df, "uf")


def municipal_maturity(df: DataFrame) -> DataFrame:
    """Return each municipality's fleet size and mean age, oldest fleets first."""
    profile_df = compute_fleet_profile(df, "uf", "municipio")
    return sort_within_snapshots(
        profile_df, desc_nulls_last("idade_media"), "uf", "municipio"
    )


def compute_maker_share(df: DataFrame) -> DataFrame:
    """Return each maker's vehicle count and fleet share, largest first."""
    return sort_within_snapshots(
        compute_fleet_shares(df, "montadora"), desc("participacao_pct"), "montadora"
    )


def compute_model_share(df: DataFrame) -> DataFrame:
    """Return each model's vehicle count and fleet share, grouping by name across makers."""
    return sort_within_snapshots(
        compute_fleet_shares(df, "modelo"), desc("participacao_pct"), "modelo"
    )


def compute_model_pareto(df: DataFrame) -> DataFrame:
    """Rank all models by vehicle count, with the cumulative fleet share at each rank."""
    return sort_within_snapshots(
        compute_pareto(df, "modelo", rank="ranking_modelo"), "ranking_modelo"
    )


def compute_pareto(df: DataFrame, *keys: str, rank: str) -> DataFrame:
    """Rank keys by vehicle count, breaking ties by key, with cumulative ``participacao_pct``."""
    order_by = [desc("total_veiculos"), *keys]
    totals = aggregate_non_null_totals(df, *keys).select(
        *SNAPSHOT_KEY, *keys, "total_veiculos"
    )
    return with_running_total(totals, SNAPSHOT_KEY, order_by, "total_veiculos").select(
        *totals.columns,
        col("position").alias(rank),
        try_divide("running_total", "group_total").alias("participacao_pct"),
    )


def compute_net_additions(df: DataFrame, *keys: str) -> DataFrame:
    """Estimate new registrations per key as the change since the previous snapshot.

    A new key contributes its full count. No rows are returned for keys missing from the current
    snapshot, or for a dataset's first snapshot.
    """
    comparison_df = compare_with_previous_snapshot(
        materialize_totals(df, *keys), *keys
    ).filter("in_current")
    return filter_not_null(comparison_df, "previous_snapshot", *keys).select(
        *SNAPSHOT_KEY, *keys, *COMPARISON_COLUMNS
    )


def sort_within_snapshots(metric_df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort within each snapshot. Range partitioning spreads a large snapshot over many tasks."""
    return metric_df.orderBy(*SNAPSHOT_KEY, *order_by)


def compute_fleet_profile(df: DataFrame, *keys: str) -> DataFrame:
    """Return each key's fleet size and count-weighted mean age, unsorted."""
    return aggregate_non_null_totals(df, *keys).select(
        *SNAPSHOT_KEY, *keys, "total_veiculos", weighted_mean_age()
    )


def compute_fleet_shares(df: DataFrame, key: str) -> DataFrame:
    """Return each key's vehicle count and fleet share (as a fraction), unsorted."""
    shares_df = with_share(aggregate_fleet_totals(df, key), key)
    return shares_df.select(*SNAPSHOT_KEY, key, "total_veiculos", "participacao_pct")
