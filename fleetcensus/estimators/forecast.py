"""Forecast each municipality's fleet size from its own history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regr_intercept, regr_slope

from fleetcensus.functions.months import add_months, months_between
from fleetcensus.operators.skew import join_lookup
from fleetcensus.operators.totals import aggregate_non_null_totals
from fleetcensus.workspace import checkpoint


def trend_forecast(silver: DataFrame, min_points: int = 3) -> DataFrame:
    """Fit a least-squares trend per municipality and forecast the dataset's next month."""
    next_month = add_months(F.max("snapshot"), 1).alias("forecast_month")
    horizons = checkpoint(silver.groupBy("dataset").agg(next_month))
    # With the forecast month as the origin, the intercept is the forecast. This also avoids the
    # precision loss of counting from year zero, which would subtract two large numbers.
    month_offset = months_between(col("forecast_month"), col("snapshot"))
    series_key = ["dataset", "uf", "municipio"]
    return (
        join_lookup(
            aggregate_non_null_totals(silver, "uf", "municipio"), horizons, ["dataset"]
        )
        .groupBy(*series_key, "forecast_month")
        .agg(
            count("*").alias("points"),
            regr_slope("total_veiculos", month_offset).alias("monthly_growth"),
            regr_intercept("total_veiculos", month_offset).alias("forecast"),
        )
        .filter(col("points") >= min_points)
        .select(*series_key, "points", "monthly_growth", "forecast_month", "forecast")
    )
