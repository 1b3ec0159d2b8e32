"""Parquet helpers shared by the stores."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, left, lit, regexp_replace, sha2
from pyspark.sql.types import StringType, StructField, StructType

from fleetcensus.schemas import Schema, to_ddl
from fleetcensus.workspace import exists

_READABLE_CHARACTERS = 60
_DIGEST_CHARACTERS = 24


def empty_table(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty at planning time."""
    null_exprs = (
        f"CAST(NULL AS {sql_type}) AS {name}" for name, sql_type in schema.items()
    )
    return spark.range(0).selectExpr(*null_exprs).filter("false")


def build_string_schema(column_names: Iterable[str]) -> StructType:
    """Build an all-string schema. Column names may contain any characters."""
    return StructType([StructField(name, StringType()) for name in column_names])


def read_or_empty(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if the path does not exist."""
    if not exists(spark, path):
        return empty_table(spark, schema)
    return spark.read.schema(to_ddl(schema)).parquet(path).select(*schema)


def replace_partitions(df: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
    # Dynamic overwrite moves partition folders into place one at a time, so skip it for new tables.
    mode = "overwrite" if exists(df.sparkSession, path) else "errorifexists"
    writer = df.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, mode=mode, partitionBy=list(partition_by))


def clear_partition(template_df: DataFrame, partition_path: str) -> None:
    """Overwrite one partition with zero rows, which :func:`replace_partitions` cannot do."""
    template_df.limit(0).write.parquet(partition_path, mode="overwrite")


def folder_name(name: Column | str) -> Column:
    """Build a path-safe folder name from a sanitized prefix and a hash of the full name.

    Names come from remote catalogs and may be empty, very long or contain control characters.
    This encoding handles all of those cases. The original name is always stored as data.
    """
    prefix = left(regexp_replace(name, r"\W+", "_"), lit(_READABLE_CHARACTERS))
    return concat(prefix, lit("-"), left(sha2(name, 256), lit(_DIGEST_CHARACTERS)))
