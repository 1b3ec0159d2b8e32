"""Incrementally scan a corpus's history for secrets, processing each distinct text once per rule.

Every document version is identified by the SHA-256 of its text, its *blob*. A ledger records the
rule versions each blob has been scanned with and the match offsets, but never the secrets
themselves. Each run scans only the (blob, rule version) pairs missing from the ledger and joins the
findings back to every path. Only built-in Spark functions are used; no Python runs on executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    element_at,
    flatten,
    get,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from fleetcensus.llm.secret_rules import RULES, Rule
from fleetcensus.operators.skew import join_lookup
from fleetcensus.stores.parquet import read_or_empty
from fleetcensus.workspace import checkpoint

_SCAN_SCHEMA = {
    "blob": "binary",
    "rule_versions": "array<long>",
    "matches": "array<struct<rule_version: long, start: int, end: int>>",
}


def content_hash(text: Column | str) -> Column:
    """Return the binary SHA-256 hash of ``text``, treating null as the empty string."""
    return unhex(sha2(coalesce(text, lit("")), 256))


@dataclass(frozen=True)
class BlobLedger:
    """An append-only Parquet table with one row per blob scan.

    Rows are self-contained and findings are deduplicated on read, so the ledger remains valid
    after an interrupted or repeated run.
    """

    spark: SparkSession
    folder: str

    def scans(self) -> DataFrame:
        """Return each scan's ``blob``, ``rule_versions`` and ``matches``."""
        return read_or_empty(self.spark, self.folder, _SCAN_SCHEMA)

    def find_secrets(
        self,
        versions: DataFrame,
        path_cols: Sequence[str] = ("doc_id",),
        rules: Sequence[Rule] = RULES,
    ) -> DataFrame:
        """Run any pending scans for ``versions``, update the ledger and return findings per row.

        ``versions`` must contain ``text`` and the ``path_cols`` identifying where and when it was
        seen. The result has those columns in a ``path`` struct, plus ``blob`` and ``findings``.
        Each finding has a ``kind`` and ``start`` and ``end`` offsets in code points. Findings are
        sorted by start offset, then by rule order.

        Null or empty texts have no findings, and long texts are not truncated. Every input row is
        returned, including duplicates and rows with null path values. Empty input produces an
        empty result. Extra columns are ignored regardless of their names.
        """
        contents = versions.select(
            struct(*path_cols).alias("path"),
            content_hash("text").alias("blob"),
            coalesce("text", lit("")).alias("text"),
        )
        blob_paths = checkpoint(contents.drop("text"))
        pending = checkpoint(self._unseen(blob_paths, rules))
        if not pending.isEmpty():
            matches = concat(*(_matches_if_pending(rule) for rule in rules)).alias(
                "matches"
            )
            # Including path in the join key selects one copy per blob and avoids skew on hot blobs.
            scans = contents.join(pending, ["path", "blob"]).select(
                "blob", "rule_versions", matches
            )
            scans.distinct().write.mode("append").parquet(self.folder)

        joined = join_lookup(
            blob_paths, checkpoint(self._findings(rules)), ["blob"], "left"
        )
        return joined.select(
            "path", "blob", coalesce("findings", array()).alias("findings")
        )

    def _unseen(self, blob_paths: DataFrame, rules: Sequence[Rule]) -> DataFrame:
        """Return each blob's pending rule versions and one path to read the blob from."""
        scanned_versions = flatten(collect_set("rule_versions")).alias("done")
        pending_versions = array_except(
            _rule_versions(rules), coalesce("done", array())
        )
        return (
            blob_paths.groupBy("blob")
            .agg(F.min("path").alias("path"))
            .join(self.scans().groupBy("blob").agg(scanned_versions), "blob", "left")
            .select("path", "blob", pending_versions.alias("rule_versions"))
            .filter(size("rule_versions") > 0)
        )

    def _findings(self, rules: Sequence[Rule]) -> DataFrame:
        """Aggregate each blob's matches for ``rules``, excluding obsolete rule versions."""
        kinds = array(*(lit(rule.kind) for rule in rules))

        def add_rule_rank(match: Column) -> Column:
            rank = array_position(_rule_versions(rules), match["rule_version"]).cast(
                "int"
            )
            start, end = (match[name].alias(name) for name in ("start", "end"))
            return struct(start, rank.alias("rank"), end)

        def to_finding(match: Column) -> Column:
            kind = element_at(kinds, match["rank"]).alias("kind")
            return struct(
                kind, match["start"].alias("start"), match["end"].alias("end")
            )

        matches = transform(flatten(collect_set("matches")), add_rule_rank)
        current_matches = sort_array(F.filter(matches, lambda match: match["rank"] > 0))
        distinct_matches = F.filter(
            "current", lambda match, i: ~match.eqNullSafe(get("current", i - 1))
        )
        return (
            self.scans()
            .filter(size("matches") > 0)
            .groupBy("blob")
            .agg(current_matches.alias("current"))
            .select("blob", transform(distinct_matches, to_finding).alias("findings"))
        )


def _rule_versions(rules: Sequence[Rule]) -> Column:
    return array(*(lit(rule.version).cast("long") for rule in rules))


def _matches_if_pending(rule: Rule) -> Column:
    version = lit(rule.version).cast("long")

    def add_rule_version(span: Column) -> Column:
        return struct(
            version.alias("rule_version"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        )

    matches = transform(rule.spans(col("text")), add_rule_version)
    return when(array_contains("rule_versions", version), matches).otherwise(array())
