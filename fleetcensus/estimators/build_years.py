"""Impute build years for vehicles of unknown age, which bias mean ages towards zero."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, isnotnull, when

from fleetcensus.estimators.splits import holdout_split
from fleetcensus.functions.months import year_of
from fleetcensus.functions.numbers import sum_or_zero
from fleetcensus.operators.skew import join_lookup
from fleetcensus.workspace import checkpoint

EARLIEST_PLAUSIBLE_YEAR = 1901

# Prior weight, as a number of models, used to smooth a maker's mean towards the global mean.
_PRIOR_MODELS = 10


def impute_build_years(silver: DataFrame) -> DataFrame:
    """Predict a build year for each municipality, maker and model.

    A model is only built for a few years, so the prediction is its mean year in the training
    municipalities. Unseen models fall back to the mean of their maker's models, smoothed towards
    the global mean for makers with few models. Some municipalities are held out as ``test``.
    """
    observations = checkpoint(_observed_years(silver))
    training = observations.filter("split = 'train'")
    model_key = ["montadora", "modelo"]
    model_means = checkpoint(
        training.groupBy(model_key).agg(avg("known_year").alias("mean"))
    )
    maker_stats = model_means.groupBy("montadora").agg(
        F.sum("mean").alias("sum_of_means"), F.count("*").alias("models")
    )
    prior = col("overall")
    maker_mean = (col("sum_of_means") + prior * _PRIOR_MODELS) / (
        col("models") + _PRIOR_MODELS
    )
    return (
        observations.transform(join_lookup, model_means, model_key, "left")
        .transform(join_lookup, maker_stats, ["montadora"], "left")
        .withColumn("overall", training.agg(avg("known_year")).scalar())
        .select(
            *observations.columns,
            coalesce("mean", maker_mean, prior).alias("predicted_year")
        )
    )


def _observed_years(silver: DataFrame) -> DataFrame:
    year = col("ano_fabricacao")
    count = col("quantidade_veiculos")
    known = year.between(
        EARLIEST_PLAUSIBLE_YEAR, year_of(col("snapshot")) + 1
    ).eqNullSafe(True)
    return (
        silver.filter(isnotnull("municipio") & (count > 0))
        .groupBy("municipio", "montadora", "modelo")
        .agg(
            (F.sum(when(known, year * count)) / F.sum(when(known, count))).alias(
                "known_year"
            ),
            sum_or_zero(when(~known, count)).alias("unknown_vehicles"),
        )
        .withColumn("split", holdout_split("municipio", label="known_year"))
    )
