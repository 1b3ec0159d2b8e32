"""Reports for maintaining the state lookup. Duplicate lookup keys are tolerated."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    sort_array,
    when,
)

from fleetcensus.analysis.texts import text_totals


def unmatched_states(raw_lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """List unmapped state values with a reason: ``no_code``, ``inactive`` or ``unknown``."""
    reason = (
        when(col("active"), "no_code")
        .when(~col("active"), "inactive")
        .otherwise("unknown")
    )
    return (
        _state_spelling_totals(raw_lines)
        .join(_aggregate_lookup_by_key(lookup), "uf_text", "left")
        .filter("codes IS NULL OR size(codes) = 0")
        .select("uf_text", reason.alias("reason"), "row_count", "vehicles")
    )


def state_change_impact(
    raw_lines: DataFrame, lookup: DataFrame, draft_lookup: DataFrame
) -> DataFrame:
    """List state values that a draft lookup would remap. Multiple codes mean an ambiguous key."""
    comparison = _state_spelling_totals(raw_lines)
    for name, table in {"old_codes": lookup, "new_codes": draft_lookup}.items():
        comparison = (
            comparison.join(_aggregate_lookup_by_key(table), "uf_text", "left")
            .withColumn(name, coalesce("codes", array()))
            .drop("codes", "active")
        )
    return comparison.filter("old_codes != new_codes").select(
        "uf_text", "old_codes", "new_codes", "row_count", "vehicles"
    )


def _state_spelling_totals(raw_lines: DataFrame) -> DataFrame:
    return text_totals(raw_lines, "uf").withColumnRenamed("uf", "uf_text")


def _aggregate_lookup_by_key(lookup: DataFrame) -> DataFrame:
    is_active = col("ativo").eqNullSafe(True)
    return lookup.groupBy(col("uf_original").alias("uf_text")).agg(
        sort_array(collect_set(when(is_active, col("uf_canonica")))).alias("codes"),
        bool_or(is_active).alias("active"),
    )
