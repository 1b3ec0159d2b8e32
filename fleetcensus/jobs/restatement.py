"""Restate Silver under revised maker rules, any number of times, keeping each version for audit."""

import re
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, inline, lit, when

from fleetcensus.analysis.maker_rules import restatement_impact
from fleetcensus.functions.literals import nested_literal
from fleetcensus.jobs.silver import build_snapshots
from fleetcensus.operators.conform import Census, Dimensions
from fleetcensus.operators.makers import MakerRules
from fleetcensus.schemas import MAKER_RULES, SNAPSHOT_KEY, SNAPSHOTS, to_ddl
from fleetcensus.session import run_concurrently
from fleetcensus.stores.keyed import KeyedTable
from fleetcensus.stores.lake import Lake
from fleetcensus.stores.parquet import empty_table
from fleetcensus.workspace import checkpoint, list_child_names

ORIGINAL_VERSION = 1

# ``version`` points to a snapshot's current rows, which match the rules of ``rules_version``.
_POINTER_SCHEMA = {**SNAPSHOT_KEY, "version": "int", "rules_version": "int"}


class SnapshotVersions:
    """One lake per version, plus a pointer table of each snapshot's ``current`` version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.current = KeyedTable(
            spark, f"{root}/current", _POINTER_SCHEMA, SNAPSHOT_KEY
        )

    def lake(self, version: int) -> Lake:
        """Return the lake for the given version."""
        return Lake(self.spark, f"{self.root}/version={version}")

    def current_rows(self) -> DataFrame:
        """Read the current version of every snapshot."""
        pointers = checkpoint(self.current.read())
        version_dfs = (
            self.lake(version).silver.rows(pointers.filter(col("version") == version))
            for (version,) in pointers.select("version").distinct().collect()
        )
        return reduce(
            DataFrame.unionByName, version_dfs, empty_table(self.spark, SNAPSHOTS)
        )

    def begin(self, rules: MakerRules) -> int:
        """Allocate a version unused by any run, even an interrupted one, and store its rules."""
        matches = map(
            re.compile(r"version=(\d+)").fullmatch,
            list_child_names(self.spark, self.root),
        )
        version = (
            max([ORIGINAL_VERSION, *(int(match[1]) for match in matches if match)]) + 1
        )
        rows = [dict(zip(MAKER_RULES, rule)) for rule in rules.rules]
        rules_expr = inline(
            nested_literal(rows, f"array<struct<{to_ddl(MAKER_RULES)}>>")
        )
        self.spark.range(1).select(rules_expr).write.parquet(
            f"{self.lake(version).root}/rules"
        )
        return version

    def rules(self, version: int) -> MakerRules:
        """Read the rules under which a version was restated."""
        return MakerRules.load(
            self.spark.read.parquet(f"{self.lake(version).root}/rules")
        )


def restate(
    raw_lines: DataFrame,
    dimensions: Dimensions,
    revised_rules: MakerRules,
    versions: SnapshotVersions,
) -> DataFrame:
    """Apply the revised rules to every month in the raw lines, and return the impact report.

    A new month is stored as version 1, using the rules in ``dimensions``. Changes are measured
    against the rules of the last restatement, or those in ``dimensions`` if there was none. A month
    that changes, or that missed the last restatement, is written as a new version. The version
    pointers are updated only after the writes finish.
    """
    join_keys = list(SNAPSHOT_KEY)
    census = Census.of(raw_lines)
    pointers = versions.current.read()
    active_version = pointers.agg(F.max("rules_version")).first()[0] or ORIGINAL_VERSION
    active_rules = (
        dimensions.makers
        if active_version == ORIGINAL_VERSION
        else versions.rules(active_version)
    )
    new_version = versions.begin(revised_rules)

    def write_revision() -> tuple[DataFrame, DataFrame]:
        impact = checkpoint(
            restatement_impact(raw_lines, census, active_rules, revised_rules)
        )
        needs_rewrite = col("restated") | (
            coalesce("rules_version", lit(ORIGINAL_VERSION)) < active_version
        )
        months = checkpoint(
            census.structure.filter("complete")
            .join(impact.select(*join_keys, "restated"), join_keys, "left")
            .join(pointers, join_keys, "left")
            .withColumn(
                "version",
                coalesce(
                    when(needs_rewrite, new_version), "version", lit(ORIGINAL_VERSION)
                ),
            )
        )
        rewrite_census = replace(
            census, structure=months.filter(col("version") == new_version)
        )
        build_snapshots(
            raw_lines,
            replace(dimensions, makers=revised_rules),
            versions.lake(new_version),
            rewrite_census,
        )
        return impact, months

    original_lake = versions.lake(ORIGINAL_VERSION)
    write_original = partial(
        build_snapshots, raw_lines, dimensions, original_lake, census
    )
    _, (impact, months) = run_concurrently(
        versions.spark, [write_original, write_revision]
    )
    versions.current.upsert(months.withColumn("rules_version", lit(new_version)))
    return impact
