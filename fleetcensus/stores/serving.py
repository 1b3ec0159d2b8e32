"""Relational database that serves Gold tables to reporting tools. It can be rebuilt at any time."""

import math
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field
from itertools import pairwise

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from fleetcensus.errors import ConfigurationError
from fleetcensus.schemas import Schema
from fleetcensus.stores.parquet import empty_table
from fleetcensus.workspace import is_local

URL_SETTING = "spark.fleetcensus.serving.url"
OPTION_PREFIX = "spark.fleetcensus.serving.option."

_ROWS_PER_REQUEST = 10_000


@dataclass(frozen=True)
class ServingDatabase:
    """A JDBC database. ``options`` are Spark JDBC options, such as ``user`` and ``password``."""

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections_per_table: int = 4

    def recreate(self, table: str, schema: Schema) -> None:
        """Create an empty table, replacing any existing table with the same name."""
        empty_df = empty_table(self.spark, schema)
        empty_df.write.save(format="jdbc", mode="overwrite", **self._options(table))

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to a table, writing from the executors."""
        df.write.save(format="jdbc", mode="append", **self._options(table))

    def read(
        self, table: str, partition_column: str, bounds: Iterable[float]
    ) -> DataFrame:
        """Read a table in parallel, with one connection per range of a numeric column.

        The first and last ranges are unbounded, so ``bounds`` only affect partition sizes.
        """
        dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        column = dialect.quoteIdentifier(partition_column)
        splits = sorted(set(filter(math.isfinite, bounds))) or [0.0]
        predicates = [
            f"{column} IS NULL OR {column} <= {splits[0]:e}",
            *(
                f"{column} > {low:e} AND {column} <= {high:e}"
                for low, high in pairwise(splits)
            ),
            f"{column} > {splits[-1]:e}",
        ]
        options = {"fetchsize": str(_ROWS_PER_REQUEST), **self.options}
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=options
        )

    def promote(
        self, staging_tables: Mapping[str, str], schemas: Mapping[str, Schema]
    ) -> None:
        """Replace each target table's rows with those of its staging table, all in one transaction.

        Missing targets are created. Existing ones keep their grants, indexes and views.
        """
        for table in staging_tables:
            empty_df = empty_table(self.spark, schemas[table])
            empty_df.write.save(format="jdbc", mode="ignore", **self._options(table))
        with self._transaction() as statement:
            for table, staging_table in staging_tables.items():
                statement.executeUpdate(f"DELETE FROM {table}")
                statement.executeUpdate(
                    f"INSERT INTO {table} SELECT * FROM {staging_table}"
                )
        with self._transaction() as statement:
            for staging_table in staging_tables.values():
                statement.executeUpdate(f"DROP TABLE {staging_table}")

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection.createStatement()
                connection.commit()
            finally:
                connection.rollback()

    def _options(self, table: str) -> dict:
        return {
            "url": self.url,
            "dbtable": table,
            "numPartitions": self.connections_per_table,
            "batchsize": _ROWS_PER_REQUEST,
            "fetchsize": _ROWS_PER_REQUEST,
            **self.options,
        }


@contextmanager
def serving_database(spark: SparkSession) -> Iterator[ServingDatabase]:
    """Open the serving database using the URL and JDBC options in the session config.

    A local session with no URL falls back to a temporary in-memory Derby database. That database
    is only visible within the driver process, so a cluster must configure an external one.
    """
    if url := spark.conf.get(URL_SETTING, None):
        options = {
            key.removeprefix(OPTION_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(OPTION_PREFIX)
        }
        yield ServingDatabase(spark, url, options)
        return
    if not is_local(spark):
        raise ConfigurationError(
            f"set {URL_SETTING} to a database that every executor can reach"
        )

    java = spark._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:serving_{uuid.uuid4().hex}"
    try:
        yield ServingDatabase(spark, f"{url};create=true")
    finally:
        # Derby reports a successful drop by raising an exception.
        with suppress(Py4JJavaError):
            java.sql.DriverManager.getConnection(f"{url};drop=true")
