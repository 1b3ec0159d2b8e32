"""Literals that are too large to send to the JVM one element at a time."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def nested_literal(value: list | dict, sql_type: str) -> Column:
    """Convert a list or dictionary to a literal that Spark parses once during query planning."""
    return from_json(lit(json.dumps(value)), sql_type)
