"""Dictionary-encode frequent names as integers to reduce shuffle size.

Parquet stores a repeated name once, but a shuffle serializes it in every row. The dictionary holds
a bounded number of short names, so it can be broadcast regardless of input size. All other names
are shuffled unencoded, so the dictionary's contents affect performance but never the result.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    desc,
    isnotnull,
    monotonically_increasing_id,
    octet_length,
    when,
)

from fleetcensus.workspace import checkpoint

MOST_CODES = 100_000
LONGEST_NAME_BYTES = 100


@dataclass(frozen=True)
class NameCodes:
    """A dictionary whose ``entries`` map values of string ``columns`` to an integer ``code`` column."""

    columns: Sequence[str]
    code: str
    entries: DataFrame

    @classmethod
    def of(cls, sample: DataFrame, columns: Sequence[str]) -> "NameCodes":
        """Assign codes to the most frequent names in a sample, skipping any with a null column."""
        code_column = "_".join(["_code", *columns])
        entries = (
            sample.filter(octet_length(concat(*columns)) <= LONGEST_NAME_BYTES)
            .groupBy(*columns)
            .count()
            .orderBy(desc("count"), *columns)
            .limit(MOST_CODES)
            .select(*columns, monotonically_increasing_id().alias(code_column))
        )
        return cls(columns, code_column, checkpoint(entries))

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the code column and blank out the encoded names. Distinct rows remain distinct."""
        # Use an empty string rather than null, as Spark aggregates null keys on a slower path.
        blank_if_encoded = when(isnotnull(self.code), "")
        joined = df.join(broadcast(self.entries), list(self.columns), "left")
        return joined.withColumns(
            {name: blank_if_encoded.otherwise(col(name)) for name in self.columns}
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Restore the names replaced by :meth:`encode` and drop the code column."""
        aliases = {name: f"_spelt_{name}" for name in self.columns}
        return (
            df.join(
                broadcast(self.entries.withColumnsRenamed(aliases)), self.code, "left"
            )
            .withColumns({name: coalesce(aliases[name], name) for name in self.columns})
            .drop(self.code, *aliases.values())
        )
