"""Queries that return estimates or suggestions."""

from pyspark.sql import DataFrame, SparkSession

from fleetcensus.estimators import (
    build_years,
    distributions,
    families,
    forecast,
    maker_model,
    segments,
    spellings,
)
from fleetcensus.sources.tables import Tables


def approx_distinct_models(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct model and municipality counts per state, by month and overall."""
    return distributions.estimate_distinct_models(
        Tables(spark, folder).read("fleet_snapshots")
    )


def approx_age_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate age quantiles per state, weighted by vehicle count."""
    return distributions.age_quantiles(Tables(spark, folder).read("fleet_snapshots"))


def approx_frequent_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Find the raw texts with the highest vehicle counts, to prioritize work on maker rules."""
    return distributions.frequent_texts(Tables(spark, folder).read("fleet_bronze"))


def municipality_spelling_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group spelling variants of municipality names and suggest a canonical name per group."""
    return spellings.spelling_groups(Tables(spark, folder).read("fleet_snapshots"))


def maker_suggestion(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest makers for unclassified texts, as candidates for manually written rules."""
    tables = Tables(spark, folder)
    return maker_model.suggest_makers(tables.read("fleet_bronze"), tables.maker_rules())


def municipal_fleet_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Segment municipalities by the age distribution of their current fleets."""
    return segments.age_segments(Tables(spark, folder).read("fleet_snapshots"))


def fleet_trend_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each municipality's fleet size for the next month."""
    return forecast.trend_forecast(Tables(spark, folder).read("fleet_snapshots"))


def build_year_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Impute build years for vehicles of unknown age."""
    return build_years.impute_build_years(Tables(spark, folder).read("fleet_snapshots"))


def model_family_grouping(spark: SparkSession, folder: str) -> DataFrame:
    """Map model names that differ only by alias, import prefix, engine or trim to one family."""
    tables = Tables(spark, folder)
    return families.model_families(tables.read("fleet_snapshots"), tables.maker_rules())


def model_family_pareto(spark: SparkSession, folder: str) -> DataFrame:
    """Run a Pareto analysis of fleet concentration by model family."""
    tables = Tables(spark, folder)
    return families.family_pareto(tables.read("fleet_snapshots"), tables.maker_rules())
