"""Tests for upserts into Parquet-backed keyed tables."""

from pathlib import Path

import pytest

from fleetcensus.stores.keyed import KeyedTable
from tests.support import assert_same_rows, create_df

SCHEMA = {"key": "string", "value": "int"}


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "table"), SCHEMA, ["key"])


def test_upsert_keeps_latest_row_per_key_across_compactions(spark, table, monkeypatch):
    monkeypatch.setattr("fleetcensus.stores.keyed.FOLDERS_BEFORE_COMPACTION", 3)
    monkeypatch.setattr("fleetcensus.stores.keyed._VERSIONS_PER_SHELF", 2)
    expected = {}
    for version in range(8):
        changes = {f"k{version % 5}": version, None: version}
        table.upsert(create_df(spark, changes.items(), SCHEMA))
        expected |= changes
        assert_same_rows(table.read(), list(expected.items()))
        assert len({Path(file).parent for file in table.read().inputFiles()}) <= 3
    assert_same_rows(table.read(before=2), [("k0", 0), ("k1", 1), (None, 1)])


def test_replaying_a_version_is_idempotent(spark, table):
    for version in (0, 0, 1, 1):
        table.upsert(create_df(spark, [(f"k{version}", version)], SCHEMA), version)
    assert_same_rows(table.read(), [("k0", 0), ("k1", 1)])


def test_uncommitted_write_is_ignored(spark, table):
    assert table.read().isEmpty()
    table.replace(create_df(spark, [("a", 1)], SCHEMA))
    table.replace(create_df(spark, [("b", 2)], SCHEMA))
    assert_same_rows(table.read(), [("b", 2)])
    max(Path(table.path).rglob("_SUCCESS")).unlink()
    assert_same_rows(table.read(), [("a", 1)])
