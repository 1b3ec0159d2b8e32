"""Evaluate expensive expressions once per distinct value instead of once per row.

Registry text is highly repetitive: a few thousand distinct values cover nearly every row. Cleaning
and classifying a value costs many times more than looking up the result, and the lookups fuse with
the scan into a single whole-stage codegen stage.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit

from fleetcensus.functions.text import fill_missing_text
from fleetcensus.operators.skew import (
    check_broadcastable,
    select_hot_keys,
    estimate_row_bytes,
)
from fleetcensus.session import run_concurrently
from fleetcensus.workspace import checkpoint

Step = Callable[[DataFrame], DataFrame]


def count_by_key_sets(df: DataFrame, *key_sets: Sequence[str]) -> list[DataFrame]:
    """Return the row counts (``uses``) for each grouping set, computed in a single pass."""
    columns = list(dict.fromkeys(name for keys in key_sets for name in keys))
    grouped = df.groupingSets([list(keys) for keys in key_sets], *columns)
    counts = checkpoint(
        grouped.agg(F.grouping_id().alias("_set"), count("*").alias("uses"))
    )

    def select_counts(keys: Sequence[str]) -> DataFrame:
        grouping_id = sum(
            1 << bit for bit, name in enumerate(reversed(columns)) if name not in keys
        )
        return counts.filter(col("_set") == grouping_id).select(*keys, "uses")

    return [select_counts(keys) for keys in key_sets]


def apply_per_distinct_value(
    df: DataFrame,
    steps: Mapping[str, Step],
    value_counts: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Transform each named text column with a row-wise step that depends only on that column.

    A step receives nulls as ``NAN``. It may replace its column or add others, but must preserve
    all rows and unrelated columns. Distinct values for all columns are computed in one pass, unless
    ``value_counts`` supplies each column's :func:`count_by_key_sets` result, with null as ``NAN``,
    for ``df`` or a superset of it.

    The input rows are never shuffled. Each step's results for the distinct values are broadcast as
    a dictionary. If it is too large, only the entries for the most frequent values are broadcast,
    and the step is applied directly to the remaining rows.
    """
    if value_counts is None:
        filled_df = df.select(
            *(fill_missing_text(column).alias(column) for column in steps)
        )
        value_counts = dict(
            zip(steps, count_by_key_sets(filled_df, *([column] for column in steps)))
        )
    dictionaries = _build_dictionaries(df.sparkSession, value_counts, steps)
    result = df.withColumns(
        {_join_key_name(column): fill_missing_text(column) for column in steps}
    ).drop(*steps)
    for dictionary in dictionaries:
        if dictionary.complete:
            result = dictionary.look_up(result, "left")
    if partial_dicts := [
        dictionary for dictionary in dictionaries if not dictionary.complete
    ]:
        result = _look_up_common_rows(result, partial_dicts).unionByName(
            _compute_rare_rows(result, partial_dicts)
        )
    return result.drop(*map(_join_key_name, steps))


@dataclass(frozen=True)
class _Dictionary:
    """A step's precomputed results for all of a column's values, or a broadcastable subset."""

    cell: str
    step: Step
    entries: DataFrame
    complete: bool

    def look_up(self, df: DataFrame, how: str) -> DataFrame:
        return df.join(broadcast(self.entries), _join_key_name(self.cell), how)


def _build_dictionaries(
    spark: SparkSession,
    value_counts: Mapping[str, DataFrame],
    steps: Mapping[str, Step],
) -> list[_Dictionary]:
    def evaluate_step(cell: str) -> DataFrame:
        values = (
            value_counts[cell]
            .toDF(_join_key_name(cell), "_uses")
            .withColumn(cell, col(_join_key_name(cell)))
        )
        return checkpoint(steps[cell](values))

    results = run_concurrently(
        spark, (partial(evaluate_step, column) for column in steps)
    )
    dictionaries = []
    for column, entries, is_complete in zip(
        steps, results, check_broadcastable(*results)
    ):
        broadcast_entries = (
            entries
            if is_complete
            else checkpoint(
                select_hot_keys(entries, "_uses", estimate_row_bytes(entries))
            )
        )
        dictionaries.append(
            _Dictionary(
                column, steps[column], broadcast_entries.drop("_uses"), is_complete
            )
        )
    return dictionaries


def _look_up_common_rows(df: DataFrame, partial_dicts: list[_Dictionary]) -> DataFrame:
    """Look up the results for rows that have a match in every partial dictionary."""
    for dictionary in partial_dicts:
        df = dictionary.look_up(df, "inner")
    return df


def _compute_rare_rows(df: DataFrame, partial_dicts: list[_Dictionary]) -> DataFrame:
    """Apply the steps directly to rows that are unmatched in at least one partial dictionary."""
    match_flags = [f"_has_{dictionary.cell}" for dictionary in partial_dicts]
    for dictionary, flag in zip(partial_dicts, match_flags):
        join_key = _join_key_name(dictionary.cell)
        known_keys = dictionary.entries.select(join_key, lit(True).alias(flag))
        df = df.join(broadcast(known_keys), join_key, "left")
    df = df.filter(" OR ".join(f"{flag} IS NULL" for flag in match_flags)).drop(
        *match_flags
    )
    for dictionary in partial_dicts:
        df = dictionary.step(
            df.withColumn(dictionary.cell, col(_join_key_name(dictionary.cell)))
        )
    return df


def _join_key_name(cell: str) -> str:
    return f"_raw_{cell}"
