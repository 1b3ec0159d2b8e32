import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from fleetcensus.plans import discover_queries
from fleetcensus.session import create_local_session
from fleetcensus.sources.tables import Tables
from fleetcensus.stores.lake import Lake
from tests import awkward, brute_force


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a large UTC offset to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = create_local_session(4, settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test."""
    originals = {}

    def set_conf(settings):
        for key, value in settings.items():
            originals.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in originals.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure, monkeypatch):
    """Force large-table query plans: many partitions, and lookups too large to broadcast."""
    monkeypatch.setattr("fleetcensus.operators.skew.BROADCAST_BYTES", 400)
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "7",
        }
    )


@pytest.fixture(scope="module")
def run_selected(request, spark):
    """Run the queries for a test's selected cases concurrently and return their futures by name.

    On small tables, Spark scheduling overhead dominates, so concurrency saves most of the runtime.
    """

    def run(test, folder):
        cases = (item for item in request.session.items if item.function is test)
        names = dict.fromkeys(case.callspec.params["name"] for case in cases)
        with ThreadPoolExecutor(6) as pool:
            return {
                name: pool.submit(_run_query_as_arrow, spark, folder, name)
                for name in names
            }

    return run


def _run_query_as_arrow(spark, folder, name):
    return discover_queries()[name](spark, folder).toArrow()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of the sample tables", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return awkward.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session", params=["sample", "awkward_tables"])
def folder(request):
    """Parametrize a test over the sample and edge-case input folders."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def inputs(folder):
    return brute_force.InputTables(folder)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def dimensions(spark, awkward_tables):
    return Tables(spark, awkward_tables).dimensions()
