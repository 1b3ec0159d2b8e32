"""Queries for maintaining the state lookup and the maker rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fleetcensus.analysis import maker_rules, state_lookup
from fleetcensus.operators.states import find_duplicate_active_keys
from fleetcensus.sources.tables import Tables


def dimension_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate active keys in the current and draft state lookups before they fail a run."""
    tables = Tables(spark, folder)
    current_duplicates, draft_duplicates = (
        find_duplicate_active_keys(tables.read(name)).select(
            lit(name).alias("dimension"), "*"
        )
        for name in ("dim_uf", "dim_uf_draft")
    )
    return current_duplicates.union(draft_duplicates)


def unmatched_states(spark: SparkSession, folder: str) -> DataFrame:
    """List raw state spellings that do not map to a state code, with the reason."""
    tables = Tables(spark, folder)
    return state_lookup.unmatched_states(
        tables.read("fleet_bronze"), tables.read("dim_uf")
    )


def state_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Show which spellings and vehicles the draft state lookup would map differently."""
    tables = Tables(spark, folder)
    return state_lookup.state_change_impact(
        tables.read("fleet_bronze"), tables.read("dim_uf"), tables.read("dim_uf_draft")
    )


def unclassified_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Rank unclassified texts by the number of vehicles excluded from the metrics."""
    tables = Tables(spark, folder)
    return maker_rules.unclassified_backlog(
        tables.read("fleet_bronze"), tables.maker_rules()
    )


def rule_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Count how often each maker rule matches and is applied, to find unused and shadowed rules."""
    tables = Tables(spark, folder)
    return maker_rules.rule_usage(tables.read("fleet_bronze"), tables.rule_table())


def rule_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find texts whose assigned maker depends on rule order."""
    tables = Tables(spark, folder)
    return maker_rules.rule_conflicts(tables.read("fleet_bronze"), tables.maker_rules())


def rule_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Count the lines and vehicles that would change maker under the draft rules."""
    tables = Tables(spark, folder)
    draft_rules = tables.maker_rules("dim_montadoras_draft")
    return maker_rules.rule_change_impact(
        tables.read("fleet_bronze"), tables.maker_rules(), draft_rules
    )


def rule_word_cover(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest ten keywords for new rules that would cover the most unclassified vehicles."""
    tables = Tables(spark, folder)
    return maker_rules.suggest_rule_keywords(
        tables.read("fleet_bronze"), tables.maker_rules()
    )
