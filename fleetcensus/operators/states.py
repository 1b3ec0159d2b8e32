"""The state lookup, which maps state name variants to canonical state codes."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, lit

from fleetcensus.errors import DimensionError
from fleetcensus.functions.text import fill_missing_text, standardize

_MAX_KEYS_IN_ERROR = 10


def find_duplicate_active_keys(lookup: DataFrame) -> DataFrame:
    """Return the ``uf_original`` keys that occur in more than one active row."""
    return (
        lookup.filter("ativo")
        .groupBy("uf_original")
        .agg(
            count("*").alias("active_rows"),
            count_distinct("uf_canonica").alias("distinct_codes"),
        )
        .filter(col("active_rows") > 1)
    )


@dataclass(frozen=True)
class StateLookup:
    """The active rows of a state lookup, validated to have unique join keys."""

    codes: DataFrame

    @classmethod
    def load(cls, lookup: DataFrame) -> "StateLookup":
        """Load a lookup table, raising on duplicate active keys, which would fan out the join."""
        duplicates = (
            find_duplicate_active_keys(lookup)
            .select("uf_original")
            .take(_MAX_KEYS_IN_ERROR)
        )
        if duplicates:
            keys = [row.uf_original for row in duplicates]
            raise DimensionError(
                f"active uf_original repeats in the state lookup: {keys}"
            )
        return cls(
            lookup.filter("ativo").select(
                col("uf_original").alias("uf_text"),
                lit(True).alias("matched"),
                col("uf_canonica").alias("uf"),
            )
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace the raw ``uf`` with its code or null, adding ``uf_text`` and ``matched``."""
        return (
            df.withColumn("uf_text", standardize(fill_missing_text("uf")))
            .drop("uf")
            .join(self.codes, "uf_text", "left")
            .withColumn("matched", col("matched").isNotNull())
        )
