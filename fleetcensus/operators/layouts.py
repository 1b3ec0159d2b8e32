"""Locate the required source columns in files with varying headers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_max,
    arrays_zip,
    col,
    count,
    get,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from fleetcensus.functions.headers import bronze_columns, silver_columns
from fleetcensus.functions.text import repair_encoding
from fleetcensus.operators.ordering import with_previous
from fleetcensus.operators.skew import join_lookup
from fleetcensus.schemas import SNAPSHOT_KEY, SOURCE_COLUMNS
from fleetcensus.workspace import checkpoint

_REQUIRED_COLUMNS = sorted(SOURCE_COLUMNS.values())


def with_column_names(files: DataFrame) -> DataFrame:
    """Repair the encoding of ``headers`` and add ``bronze_columns`` and ``silver_columns``.

    Files that already have ``bronze_columns``, as stored tables do, are not repaired again.
    """
    if "bronze_columns" not in files.columns:
        repaired_df = files.withColumn("headers", transform("headers", repair_encoding))
        files = repaired_df.withColumn("bronze_columns", bronze_columns("headers"))
    return files.withColumn("silver_columns", silver_columns("bronze_columns"))


def header_mapping(files: DataFrame, records: DataFrame) -> DataFrame:
    """Return the names and non-null count of every column in every readable file.

    For each required name, the file's first matching column with a non-null value is ``used``.
    """
    non_null_counts = (
        records.select("file_id", posexplode("fields").alias("position", "cell"))
        .groupBy("file_id", "position")
        .agg(count("cell").alias("filled_cells"))
    )
    names = arrays_zip("headers", "bronze_columns", "silver_columns")
    columns_df = (
        with_column_names(files)
        .select("file_id", posexplode(names).alias("position", "names"))
        .select("file_id", "position", "names.*")
        .toDF("file_id", "position", "header", "bronze_column", "silver_column")
        .join(non_null_counts, ["file_id", "position"], "left")
        .fillna({"filled_cells": 0})
    )
    is_eligible = col("silver_column").isin(_REQUIRED_COLUMNS) & (
        col("filled_cells") > 0
    )
    first_position = F.min(when(is_eligible, col("position")))
    name_window = Window.partitionBy("file_id", "silver_column")
    return columns_df.withColumn(
        "used", col("position").eqNullSafe(first_position.over(name_window))
    )


def with_layout(files: DataFrame, records: DataFrame) -> DataFrame:
    """Add the ``positions`` of each file's required columns and the names of those ``missing``.

    ``missing`` is null for an unreadable file.
    """
    position_exprs = (
        F.min(when(col("silver_column") == name, col("position"))).alias(name)
        for name in _REQUIRED_COLUMNS
    )
    layouts = (
        header_mapping(files, records)
        .filter("filled_cells > 0")
        .groupBy("file_id")
        .agg(struct(*position_exprs).alias("positions"))
    )
    missing_exprs = (
        when(col("positions")[name].isNull(), name) for name in _REQUIRED_COLUMNS
    )
    missing_columns = when(
        col("problem").isNull(), array_compact(array(*missing_exprs))
    )
    return checkpoint(
        files.join(layouts, "file_id", "left").withColumn("missing", missing_columns)
    )


def required_cells(files: DataFrame, records: DataFrame) -> DataFrame:
    """Extract the five source columns from the non-empty records of files that have all five.

    ``files`` must include each file's layout, dataset and snapshot.
    """
    complete_files = files.filter("array_size(missing) = 0").select(
        "file_id", *SNAPSHOT_KEY, "positions"
    )
    non_empty_records = records.filter(array_max("fields").isNotNull())
    return join_lookup(non_empty_records, complete_files, ["file_id"]).select(
        "file_id",
        *SNAPSHOT_KEY,
        *(
            get("fields", col("positions")[name]).alias(name)
            for name in _REQUIRED_COLUMNS
        ),
    )


def header_drift(files: DataFrame) -> DataFrame:
    """Detect schema drift between consecutive readable files in each dataset."""
    layouts = with_column_names(files.filter("problem IS NULL")).select(
        "file_id", "dataset", "landed_at", col("silver_columns").alias("layout")
    )
    layout_pairs = with_previous(
        layouts, ["dataset"], ["landed_at", "file_id"], ["file_id", "layout"]
    )
    return layout_pairs.filter("layout != previous.layout").select(
        "file_id",
        "dataset",
        col("previous.file_id").alias("previous_file_id"),
        sort_array(array_except("layout", "previous.layout")).alias("added"),
        sort_array(array_except("previous.layout", "layout")).alias("removed"),
    )
