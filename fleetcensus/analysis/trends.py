"""Fleet trends across snapshots.

Each window partition is the time series of one key, so it holds at most one row per calendar month.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    isnull,
    lag,
    lit,
    median,
    sequence,
    struct,
    try_divide,
    when,
)

from fleetcensus.functions.months import add_months, months_between, year_of
from fleetcensus.functions.numbers import sum_or_zero
from fleetcensus.operators.history import (
    COMPARISON_COLUMNS,
    snapshot_calendar,
    compare_with_previous_snapshot,
    with_adjacent_snapshots,
)
from fleetcensus.operators.metrics import compute_net_additions
from fleetcensus.operators.ordering import with_rank, with_running_total
from fleetcensus.operators.skew import join_lookup
from fleetcensus.operators.totals import (
    aggregate_non_null_totals,
    filter_not_null,
    materialize_totals,
)
from fleetcensus.schemas import SNAPSHOT_KEY

# Difference between two yyyymm values exactly one year apart.
_ONE_YEAR = 100


def snapshot_history(silver: DataFrame) -> DataFrame:
    """List each snapshot with its row count and the previous snapshot used as its baseline."""
    snapshots = with_adjacent_snapshots(
        silver.groupBy(*SNAPSHOT_KEY).agg(count("*").alias("row_count"))
    )
    return snapshots.select(
        *SNAPSHOT_KEY,
        "previous_snapshot",
        months_between(col("previous_snapshot"), col("snapshot")).alias(
            "months_between"
        ),
        "row_count",
        isnull("next_snapshot").alias("is_current"),
    )


def model_net_additions(silver: DataFrame) -> DataFrame:
    """Rank models by net additions and label each ``new``, ``stayed``, ``left`` or ``returned``."""
    model_keys = ("montadora", "modelo")
    first_seen = F.min("snapshot").over(Window.partitionBy("dataset", *model_keys))
    presence = (
        when(~col("in_current"), "left")
        .when(col("in_previous"), "stayed")
        .when(first_seen < col("snapshot"), "returned")
        .otherwise("new")
    )
    changes = (
        compare_with_previous_snapshot(
            materialize_totals(silver, *model_keys), *model_keys
        )
        .select(
            *SNAPSHOT_KEY, *model_keys, *COMPARISON_COLUMNS, presence.alias("presence")
        )
        .filter("previous_snapshot IS NOT NULL")
    )
    return with_rank(
        changes, SNAPSHOT_KEY, [desc("entrada_liquida"), *model_keys], "ranking"
    )


def snapshot_diff(silver: DataFrame) -> DataFrame:
    """Build a change feed between consecutive snapshots by location, model and build year."""
    location_keys = ("uf", "municipio")
    model_keys = ("montadora", "modelo")
    keys = (*location_keys, *model_keys, "ano_fabricacao")
    change_type = (
        when(~col("in_previous"), "added")
        .when(~col("in_current"), "removed")
        .when(col("frota_atual") != col("frota_anterior"), "changed")
    )
    # The keys are nearly unique per row, so pre-aggregating would only add a shuffle.
    comparison = compare_with_previous_snapshot(
        silver, *keys, vehicles="quantidade_veiculos", names=[location_keys, model_keys]
    )
    previous_snapshot, *measure_cols = COMPARISON_COLUMNS
    change_feed = comparison.select(
        *SNAPSHOT_KEY,
        *keys,
        previous_snapshot,
        change_type.alias("change_type"),
        *measure_cols,
    )
    return filter_not_null(change_feed, previous_snapshot, "change_type")


def gross_fleet_flows(silver: DataFrame) -> DataFrame:
    """Split each state's net change into gross inflow and outflow over model-and-year cohorts.

    ``recent_inflow``, the growth of cohorts built in or after the year before the snapshot, is the
    closest available estimate of new registrations.
    """
    cohort_keys = ("uf", "montadora", "modelo", "ano_fabricacao")
    net_change = col("entrada_liquida")
    is_recent = col("ano_fabricacao") >= year_of(col("snapshot")) - 1
    comparison = compare_with_previous_snapshot(
        silver, *cohort_keys, vehicles="quantidade_veiculos"
    )
    return (
        filter_not_null(comparison, "previous_snapshot", "uf")
        .groupBy(*SNAPSHOT_KEY, "uf", "previous_snapshot")
        .agg(
            sum_or_zero(when(net_change > 0, net_change)).alias("inflow"),
            sum_or_zero(when((net_change > 0) & is_recent, net_change)).alias(
                "recent_inflow"
            ),
            sum_or_zero(when(net_change < 0, -net_change)).alias("outflow"),
            bool_or("in_current").alias("in_current"),
        )
        .filter("in_current")
        .drop("in_current")
    )


def maker_share_trend(silver: DataFrame) -> DataFrame:
    """Compare each maker's share and rank with the previous snapshot."""
    sort_order = [desc("total_veiculos"), "montadora"]
    maker_totals = materialize_totals(silver, "montadora")
    rankings = with_running_total(
        maker_totals, SNAPSHOT_KEY, sort_order, "total_veiculos"
    ).select(
        *SNAPSHOT_KEY,
        "montadora",
        try_divide("total_veiculos", "group_total").alias("participacao_pct"),
        col("position").alias("ranking"),
    )
    maker_window = Window.partitionBy("dataset", "montadora").orderBy("snapshot")
    last_seen = lag(struct("snapshot", "participacao_pct", "ranking")).over(
        maker_window
    )
    in_previous = col("last_seen.snapshot") == col("previous_snapshot")
    previous_share = when(in_previous, col("last_seen.participacao_pct")).when(
        col("previous_snapshot").isNotNull(), 0.0
    )
    return (
        join_lookup(rankings, snapshot_calendar(maker_totals), SNAPSHOT_KEY)
        .withColumn("last_seen", last_seen)
        .select(
            *rankings.columns,
            previous_share.alias("previous_share"),
            when(in_previous, col("last_seen.ranking")).alias("previous_ranking"),
            (col("participacao_pct") - previous_share).alias("share_change"),
        )
    )


def year_over_year_growth(silver: DataFrame) -> DataFrame:
    """Compare each state's fleet with exactly the same month a year earlier."""
    state_window = Window.partitionBy("dataset", "uf").orderBy("snapshot")
    year_ago = F.sum("total_veiculos").over(
        state_window.rangeBetween(-_ONE_YEAR, -_ONE_YEAR)
    )
    return (
        aggregate_non_null_totals(silver, "uf")
        .select(*SNAPSHOT_KEY, "uf", "total_veiculos", year_ago.alias("year_ago"))
        .withColumn(
            "growth", try_divide(col("total_veiculos") - col("year_ago"), "year_ago")
        )
    )


def cohort_retention(silver: DataFrame) -> DataFrame:
    """Track retention of the maker and build-year cohorts in each dataset's first snapshot."""
    cohort_keys = ["dataset", "montadora", "ano_fabricacao"]
    all_totals = materialize_totals(silver, *cohort_keys[1:])
    totals = filter_not_null(all_totals, *cohort_keys[1:])
    dataset_months = (
        snapshot_calendar(all_totals)
        .groupBy("dataset")
        .agg(
            F.min("snapshot").alias("snapshot"),
            collect_list("snapshot").alias("months"),
        )
    )
    cohort_spine = join_lookup(totals, dataset_months, SNAPSHOT_KEY).select(
        *cohort_keys,
        col("snapshot").alias("first_snapshot"),
        col("total_veiculos").alias("base_vehicles"),
        explode("months").alias("snapshot"),
    )
    return (
        cohort_spine.join(totals, [*cohort_keys, "snapshot"], "left")
        .fillna({"total_veiculos": 0.0})
        .select(
            *cohort_keys,
            "snapshot",
            months_between(col("first_snapshot"), col("snapshot")).alias(
                "months_elapsed"
            ),
            "total_veiculos",
            "base_vehicles",
            try_divide("total_veiculos", "base_vehicles").alias("retention"),
        )
    )


def net_addition_outliers(silver: DataFrame, min_months: int = 5) -> DataFrame:
    """Score each state's monthly net additions using its median absolute deviation (MAD).

    Medians are used because a duplicated or missing load would skew the mean. The MAD is floored at
    one vehicle, so that a flat history doesn't make every change an outlier.
    """
    state_window = Window.partitionBy("dataset", "uf")
    gap_months = months_between(col("previous_snapshot"), col("snapshot"))
    deviation = col("monthly_rate") - col("median_rate")
    return (
        compute_net_additions(silver, "uf")
        .select(
            *SNAPSHOT_KEY,
            "uf",
            (col("entrada_liquida") / gap_months).alias("monthly_rate"),
        )
        .withColumn("months", count("*").over(state_window))
        .withColumn("median_rate", median("monthly_rate").over(state_window))
        .withColumn("spread", median(F.abs(deviation)).over(state_window))
        .withColumn("score", deviation / greatest("spread", lit(1.0)))
        .filter(col("months") >= min_months)
        .drop("months")
    )


def monthly_fleet_as_of(silver: DataFrame) -> DataFrame:
    """Build a gap-free monthly series of state fleet totals by forward-filling snapshots."""
    state_totals = materialize_totals(silver, "uf")
    snapshot = col("snapshot")
    calendar = snapshot_calendar(state_totals)
    last_month = calendar.agg(F.max("snapshot")).scalar()
    valid_to = coalesce(add_months(col("next_snapshot"), -1), last_month)
    validity_periods = calendar.withColumn("until", valid_to).select(
        *SNAPSHOT_KEY, months_between(snapshot, col("until")).alias("longest")
    )
    return (
        join_lookup(filter_not_null(state_totals, "uf"), validity_periods, SNAPSHOT_KEY)
        .withColumn("months_stale", explode(sequence(lit(0), "longest")))
        .withColumn("report_month", add_months(snapshot, col("months_stale")))
        .select(
            "dataset",
            "report_month",
            "uf",
            "snapshot",
            "months_stale",
            "total_veiculos",
        )
    )
