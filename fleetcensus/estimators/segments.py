"""Segment municipalities by the age distribution of their current fleets."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, when

from fleetcensus.analysis.breakdowns import AGE_BANDS, age_band
from fleetcensus.functions.numbers import sum_or_zero
from fleetcensus.operators.history import current_snapshots, filter_by_snapshots
from fleetcensus.operators.totals import filter_not_null
from fleetcensus.workspace import checkpoint


def age_segments(silver: DataFrame, num_segments: int = 4, seed: int = 0) -> DataFrame:
    """Cluster all municipalities, equally weighted, with k-means on their age band shares."""
    age_shares = checkpoint(
        age_band_shares(filter_by_snapshots(silver, current_snapshots(silver)))
    )
    share_array = array(*(f"share_{band}" for band in AGE_BANDS))
    # Spark's k-means fails on fewer than two distinct points.
    if len(age_shares.select(share_array).distinct().take(2)) < 2:
        return age_shares.withColumn("segment", lit(0))
    features = age_shares.withColumn("features", array_to_vector(share_array))
    model = KMeans(k=num_segments, seed=seed, maxIter=100, predictionCol="segment").fit(
        features
    )
    return model.transform(features).drop("features")


def age_band_shares(silver: DataFrame) -> DataFrame:
    """Compute each age band's share of a municipality's vehicles, excluding null ages."""
    count = col("quantidade_veiculos")
    shares = (
        (sum_or_zero(when(col("age_band") == band, count)) / F.sum(count)).alias(
            f"share_{band}"
        )
        for band in AGE_BANDS
    )
    return (
        filter_not_null(silver, "uf", "municipio", "idade_veiculo")
        .filter(count > 0)
        .withColumn("age_band", age_band())
        .groupBy("dataset", "uf", "municipio")
        .agg(*shares)
    )
