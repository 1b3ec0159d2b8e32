"""Fleet metrics and trends by dataset and month."""

from pyspark.sql import DataFrame, SparkSession

from fleetcensus.analysis import breakdowns, trends
from fleetcensus.operators import metrics
from fleetcensus.operators.conform import conform_snapshots
from fleetcensus.sources.tables import Tables


def raw_to_state_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute fleet size and mean age per state from raw lines, without persisting Silver."""
    tables = Tables(spark, folder)
    silver_df = conform_snapshots(tables.read("fleet_bronze"), tables.dimensions())
    return metrics.state_profile(silver_df)


def state_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute fleet size and count-weighted mean age per state."""
    return metrics.state_profile(_read_snapshots(spark, folder))


def municipal_maturity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute fleet size and mean age per municipality, oldest fleets first."""
    return metrics.municipal_maturity(_read_snapshots(spark, folder))


def maker_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute vehicle count and fleet share per maker."""
    return metrics.compute_maker_share(_read_snapshots(spark, folder))


def model_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute vehicle count and fleet share per model."""
    return metrics.compute_model_share(_read_snapshots(spark, folder))


def model_pareto(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all models and compute their cumulative share to measure fleet concentration."""
    return metrics.compute_model_pareto(_read_snapshots(spark, folder))


def market_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the maker concentration index and the number of models covering most of the fleet."""
    return breakdowns.market_concentration(_read_snapshots(spark, folder))


def snapshot_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate new registrations per state as the change since the previous snapshot."""
    return metrics.compute_net_additions(_read_snapshots(spark, folder), "uf")


def municipal_net_additions(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate new registrations per municipality as the change since the previous snapshot."""
    return metrics.compute_net_additions(
        _read_snapshots(spark, folder), "uf", "municipio"
    )


def top_models_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """List the ten most common models in each state."""
    return breakdowns.top_models_by_state(_read_snapshots(spark, folder))


def maker_share_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each maker's share per state with its overall fleet share."""
    return breakdowns.maker_share_by_state(_read_snapshots(spark, folder))


def fleet_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up fleet size and age at the municipality, state and overall levels."""
    return breakdowns.fleet_rollup(_read_snapshots(spark, folder))


def state_age_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each state's fleet by age band."""
    return breakdowns.state_age_distribution(_read_snapshots(spark, folder))


def previous_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """List each stored snapshot with the previous snapshot used as its baseline."""
    return trends.snapshot_history(_read_snapshots(spark, folder))


def model_net_additions(spark: SparkSession, folder: str) -> DataFrame:
    """Rank models by net additions and flag those entering or leaving the fleet."""
    return trends.model_net_additions(_read_snapshots(spark, folder))


def snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Diff consecutive full snapshots to produce a change feed at the finest grain."""
    return trends.snapshot_diff(_read_snapshots(spark, folder))


def gross_fleet_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Split each state's net change into inflows, recent-model inflows and outflows."""
    return trends.gross_fleet_flows(_read_snapshots(spark, folder))


def maker_share_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Track changes in each maker's share and rank between snapshots."""
    return trends.maker_share_trend(_read_snapshots(spark, folder))


def year_over_year_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each state's fleet with the same month a year earlier."""
    return trends.year_over_year_growth(_read_snapshots(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute fleet retention by maker and build-year cohort."""
    return trends.cohort_retention(_read_snapshots(spark, folder))


def net_addition_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Score each state's net additions against its history to detect bad loads."""
    return trends.net_addition_outliers(_read_snapshots(spark, folder))


def monthly_fleet_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return a gap-filled monthly time series of each state's fleet."""
    return trends.monthly_fleet_as_of(_read_snapshots(spark, folder))


def _read_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).read("fleet_snapshots")
