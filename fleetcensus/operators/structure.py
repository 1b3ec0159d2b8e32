"""Structural clean-up of raw tables: headers, empty columns, empty rows and required columns."""

import unicodedata
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_or,
    coalesce,
    col,
    getbit,
    isnotnull,
    lit,
    size,
    when,
)

from fleetcensus.errors import MissingColumnsError
from fleetcensus.schemas import (
    RAW_CELLS,
    REQUIRED_CELLS,
    SNAPSHOT_KEY,
    SOURCE_COLUMNS,
    Schema,
)


def named(name: str) -> Column:
    """Return a quoted column reference, as source names may contain dots or backticks."""
    return col("`{}`".format(name.replace("`", "``")))


def make_names_unique(names: Iterable[str]) -> list[str]:
    """Add numeric suffixes to duplicate names, ignoring case: ``a``, ``a_2``, ``a_3``."""
    seen = {}
    for name in names:
        candidate, suffix = name, 1
        while candidate.lower() in seen:
            suffix += 1
            candidate = f"{name}_{suffix}"
        seen[candidate.lower()] = candidate
    return list(seen.values())


def normalize_headers(table: DataFrame) -> DataFrame:
    """Normalize column names for Bronze: trim, lowercase and replace spaces with underscores."""
    names = (name.strip().lower().replace(" ", "_") for name in table.columns)
    return table.toDF(*make_names_unique(names))


def map_columns(table: DataFrame) -> DataFrame:
    """Rename Bronze columns to their Silver names and validate that the required five exist."""
    renamed_df = table.toDF(*make_names_unique(map(_to_silver_name, table.columns)))
    return require_columns(renamed_df, SOURCE_COLUMNS.values())


def drop_empty_columns(table: DataFrame) -> DataFrame:
    """Drop the columns that are null in every row."""
    counts = table.agg(*(F.count(named(name)) for name in table.columns)).first()
    return table.select(
        *(named(name) for name, count in zip(table.columns, counts) if count)
    )


def has_non_null_cell(cells: Iterable[str]) -> Column:
    """Return whether any of ``cells`` is non-null. Empty strings and whitespace count as values."""
    return coalesce(*(named(name).cast("string") for name in cells)).isNotNull()


def drop_empty_rows(table: DataFrame, cells: Sequence[str] | None = None) -> DataFrame:
    """Drop rows where every column in ``cells`` (default: all columns) is null."""
    return table.filter(has_non_null_cell(cells or table.columns))


def require_columns(table: DataFrame, names: Iterable[str]) -> DataFrame:
    """Return the table unchanged, or raise ``MissingColumnsError`` listing the missing columns."""
    actual_columns = table.columns
    if missing := [name for name in names if name not in actual_columns]:
        raise MissingColumnsError(missing, actual_columns)
    return table


def enforce_schema(table: DataFrame, schema: Schema) -> DataFrame:
    """Select the schema's columns in order and cast them to their declared types."""
    return require_columns(table, schema).selectExpr(
        *(f"CAST({name} AS {sql_type}) AS {name}" for name, sql_type in schema.items())
    )


def non_null_bitmask() -> Column:
    """Return a bitmask with one bit set for each non-null cell in a raw line."""
    return sum(
        isnotnull(cell).cast("int") * 2**bit for bit, cell in enumerate(RAW_CELLS)
    )


def describe_snapshot_structure(raw_lines: DataFrame) -> DataFrame:
    """Report the empty rows and all-null columns in each raw snapshot.

    ``missing`` lists the required columns in ``dropped_columns``. A snapshot is ``complete`` if
    that list is empty. The Silver jobs reject incomplete snapshots.
    """
    return describe_structure_from_bitmasks(
        raw_lines.withColumns({"filled_cells": non_null_bitmask(), "uses": lit(1)})
    )


def describe_structure_from_bitmasks(bitmask_counts: DataFrame) -> DataFrame:
    """Build the :func:`describe_snapshot_structure` report from pre-aggregated bitmasks.

    ``uses`` is the row count for each ``filled_cells`` bitmask in a snapshot.
    """
    is_empty = col("filled_cells") == 0
    snapshot_stats = bitmask_counts.groupBy(*SNAPSHOT_KEY).agg(
        F.sum(when(is_empty, col("uses")).otherwise(0)).alias("empty_rows"),
        F.sum(when(is_empty, 0).otherwise(col("uses"))).alias("kept_rows"),
        bit_or("filled_cells").alias("filled_cells"),
    )
    missing = _all_null_columns(REQUIRED_CELLS)
    return snapshot_stats.select(
        *SNAPSHOT_KEY,
        "empty_rows",
        "kept_rows",
        _all_null_columns(RAW_CELLS).alias("dropped_columns"),
        (size(missing) == 0).alias("complete"),
        missing.alias("missing"),
    )


def _all_null_columns(cells: Iterable[str]) -> Column:
    bits = {cell: getbit("filled_cells", lit(RAW_CELLS.index(cell))) for cell in cells}
    return array_compact(array(*(when(bit == 0, cell) for cell, bit in bits.items())))


def _to_silver_name(bronze_name: str) -> str:
    decomposed = unicodedata.normalize("NFKD", bronze_name.strip().upper())
    header = "".join(
        char for char in decomposed if char != "." and not unicodedata.combining(char)
    )
    return SOURCE_COLUMNS.get(header, header)
