"""Normalise source headers into Bronze and Silver column names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    replace,
    transform,
    translate,
    try_element_at,
)

from fleetcensus.functions.literals import nested_literal
from fleetcensus.functions.text import standardize, strip
from fleetcensus.schemas import SOURCE_COLUMNS


def bronze_columns(headers: Column | str) -> Column:
    """Strip and lower-case each header and replace its spaces with underscores."""
    return transform(headers, lambda header: translate(lower(strip(header)), " ", "_"))


def silver_columns(bronze_names: Column | str) -> Column:
    """Standardise each Bronze name, remove its dots and rename the five required columns."""
    rename_map = nested_literal(dict(SOURCE_COLUMNS), "map<string, string>")
    normalized = transform(
        bronze_names, lambda name: replace(standardize(name), lit("."))
    )
    return transform(
        normalized, lambda name: coalesce(try_element_at(rename_map, name), name)
    )
