"""Predefined queries. Each takes a session and a folder of input tables and returns a DataFrame.

Queries that write data use a new folder under ``spark.checkpoint.dir``, so they are safe for trial
runs. To persist a lake across runs, use ``fleetcensus.jobs`` or the CLI.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetcensus.plans import cleaning, estimates, fleet, intake, rules, streams

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in this package's query modules, keyed by name."""
    return {
        name: function
        for module in (intake, cleaning, rules, fleet, estimates, streams)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
