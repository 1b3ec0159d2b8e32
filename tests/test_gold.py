"""Tests for overwriting and publishing Gold tables."""

from dataclasses import dataclass, field

import pyarrow.parquet as pq
import pytest
from fleetcensus.plans import fleet
from fleetcensus.schemas import SNAPSHOTS, to_ddl
from fleetcensus.stores.gold import union_gold_tables
from fleetcensus.stores.serving import ServingDatabase, serving_database


@dataclass(frozen=True)
class DuplicateInsertDatabase(ServingDatabase):
    """Simulates a task retry after commit by inserting twice into the tables in `repeats`."""

    repeats: list[str] = field(default_factory=list)

    def append(self, table, df):
        super().append(table, df)
        if table in self.repeats:
            self.repeats.remove(table)
            super().append(table, df)


def test_serving_database_reads_options_from_spark_conf(spark, configure):
    prefix = "spark.fleetcensus.serving"
    configure(
        {f"{prefix}.url": "jdbc:example:fleet", f"{prefix}.option.user": "reports"}
    )
    with serving_database(spark) as database:
        assert database.options == {"user": "reports"}


@pytest.mark.parametrize(
    ("query", "measure", "keys"),
    [
        (fleet.municipal_maturity, "idade_media", ["uf", "municipio"]),
        (fleet.maker_share, "participacao_pct", ["montadora"]),
        (fleet.model_share, "participacao_pct", ["modelo"]),
        (fleet.model_pareto, "total_veiculos", ["modelo"]),
    ],
)
def test_metrics_are_sorted_by_measure_descending(
    spark, awkward_tables, as_if_large, query, measure, keys
):
    def sort_key(row):
        desc_nulls_last = row[measure] is None, -(row[measure] or 0)
        return row.dataset, row.snapshot, desc_nulls_last, [row[key] for key in keys]

    rows = query(spark, awkward_tables).collect()
    assert rows == sorted(rows, key=sort_key)
