"""Read and write large numbers of small tables, each in its own Parquet folder.

Spark's writer sets up and commits every folder, largely serially, and its reader lists and plans
every file. That overhead dominates for tables of a few dozen rows. On a mounted file system, Spark
therefore only distributes these tables across tasks, which do the file I/O with Arrow.

Spark's native reader and writer still handle large tables, folders containing Spark part files, and
all other file systems. A table's ``path`` is its folder relative to ``root``.
"""

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnotnull, isnull, lit, to_json

from fleetcensus.schemas import Schema, to_ddl
from fleetcensus.session import get_shuffle_partitions
from fleetcensus.stores import single_files
from fleetcensus.stores.parquet import empty_table
from fleetcensus.workspace import checkpoint, mounted_path

# Pickle the file helpers by value so that executors don't need this library installed.
cloudpickle.register_pickle_by_value(single_files)

SMALL_ROWS = 20_000

FIELDS_SCHEMA: Schema = {"fields": "array<string>"}


def is_small_table() -> Column:
    """Return whether a table's ``row_count`` is small enough for one task and one file."""
    return col("row_count") <= SMALL_ROWS


def with_folder_layout(tables: DataFrame, root: str) -> DataFrame:
    """Add a ``holds`` column with each folder's layout: ``nothing``, ``single`` or ``parts``.

    If ``root`` is not on a mounted file system, every folder is assumed to contain Spark part files.
    """
    if (local_root := mounted_path(tables.sparkSession, root)) is None:
        return checkpoint(tables.withColumn("holds", lit("parts")))
    schema = to_ddl({**dict(tables.dtypes), "holds": "string"})
    return checkpoint(
        tables.mapInArrow(partial(single_files.inspect, root=local_root), schema)
    )


def with_write_strategy(tables: DataFrame, root: str, is_small: Column) -> DataFrame:
    """Add ``holds`` and a ``single`` flag for tables eligible for :func:`write_small_tables`."""
    flagged = tables.withColumn(
        "single", coalesce(is_small & isnotnull("path"), lit(False))
    )
    return with_folder_layout(flagged, root).withColumn(
        "single", expr("single AND holds != 'parts'")
    )


def write_small_tables(
    df: DataFrame, root: str, *sort_by: Column | str, headings: DataFrame | None = None
) -> DataFrame:
    """Overwrite the table at each ``path`` in ``df`` and return the paths written.

    ``sort_by`` orders the rows of each table; sort columns passed as strings are not stored. Tables
    listed in ``headings`` are written even if empty, using the column ``names`` given there. If the
    only data column is ``fields``, it is unpacked into one column per name.
    """
    spark = df.sparkSession
    excluded_columns = ["path", *(key for key in sort_by if isinstance(key, str))]
    data_columns = [name for name in df.columns if name not in excluded_columns]
    num_partitions = get_shuffle_partitions(spark)
    if headings is None:
        headings = empty_table(spark, {"path": "string", "names": "array<string>"})
    else:
        num_partitions = min(num_partitions, headings.count() or 1)
    # Encode the names as JSON: Arrow's cost for a mostly null list is quadratic in the batch size.
    headings = headings.select("path", to_json("names").alias("names"))
    write_files = partial(single_files.write, root=mounted_path(spark, root))
    return checkpoint(
        df.unionByName(headings, allowMissingColumns=True)
        .repartition(num_partitions, "path")
        .sortWithinPartitions("path", isnull("names"), *sort_by)
        .select("path", "names", *data_columns)
        .mapInArrow(write_files, "path string")
    )


def read_small(tables: DataFrame, root: str, stored: Schema) -> DataFrame:
    """Read single-file tables, adding the columns of the matching ``tables`` entry to each row.

    ``stored`` is the file schema, or :data:`FIELDS_SCHEMA` for all-string tables with any columns.
    """
    spark = tables.sparkSession
    schema = {**dict(tables.dtypes), **stored}
    if not (num_tables := tables.count()):
        return empty_table(spark, schema)
    read_files = partial(
        single_files.read,
        root=mounted_path(spark, root),
        as_fields=stored == FIELDS_SCHEMA,
    )
    repartitioned = tables.repartition(
        min(num_tables, get_shuffle_partitions(spark)), "path"
    )
    return repartitioned.mapInArrow(read_files, to_ddl(schema))
