"""Ranks, running totals and lagged values within groups of any size.

A standard window sorts a whole group in one task. Here rows are range-partitioned into slices, so
a large group spans many tasks. Windows run within each slice, and a summary table with one row per
group and slice supplies the offsets or last value from preceding slices. ``order_by`` must have no
ties within a group.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from fleetcensus.operators.skew import join_lookup
from fleetcensus.workspace import checkpoint

SortOrder = Sequence[Column | str]

_SLICE_KEY = ("_group", "_slice")


def with_rank(
    df: DataFrame, group_by: Collection[str], order_by: SortOrder, rank_col: str
) -> DataFrame:
    """Add each row's 1-based rank within its group."""
    ranked_df = _with_offsets(_assign_range_slices(df, group_by, order_by), lit(0))
    return ranked_df.select(*df.columns, col("position").alias(rank_col))


def with_running_total(
    df: DataFrame, group_by: Collection[str], order_by: SortOrder, weight: Column | str
) -> DataFrame:
    """Add ``position`` (1-based), ``running_total`` and ``group_total`` of a non-null weight."""
    cumulative_window = _within_slice_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_total = col("_weight_before") + F.sum(weight).over(cumulative_window)
    sliced_df = _assign_range_slices(df, group_by, order_by)
    ranked_df = _repartition_by_slice(_with_offsets(sliced_df, weight), sliced_df)
    return ranked_df.select(
        *df.columns, "position", running_total.alias("running_total"), "group_total"
    )


def with_previous(
    df: DataFrame,
    group_by: Collection[str],
    order_by: SortOrder,
    columns: Sequence[str],
) -> DataFrame:
    """Add ``previous``, a struct of the preceding row's ``columns``; null for a group's first."""
    sliced_df = _assign_range_slices(df, group_by, order_by)
    value_struct = struct(*columns)
    boundary_values = (
        sliced_df.groupBy(*_SLICE_KEY)
        .agg(max_by(value_struct, "_sequence").alias("last"))
        .select(
            *_SLICE_KEY, lag("last").over(_across_slices_window()).alias("_carried")
        )
    )
    previous = coalesce(lag(value_struct).over(_within_slice_window()), "_carried")
    joined_df = _repartition_by_slice(
        join_lookup(sliced_df, checkpoint(boundary_values), _SLICE_KEY), sliced_df
    )
    return joined_df.select(*df.columns, previous.alias("previous"))


def _assign_range_slices(
    df: DataFrame, group_by: Collection[str], order_by: SortOrder
) -> DataFrame:
    """Add group, slice and sequence IDs, checkpointed because range bounds are sampled."""
    slice_columns = {
        "_group": struct(*group_by),
        "_slice": spark_partition_id(),
        "_sequence": monotonically_increasing_id(),
    }
    sorted_df = df.repartitionByRange(*group_by, *order_by).sortWithinPartitions(
        *group_by, *order_by
    )
    return checkpoint(sorted_df.withColumns(slice_columns))


def _with_offsets(sliced_df: DataFrame, weight: Column | str) -> DataFrame:
    preceding_window = _across_slices_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    group_window = _across_slices_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_offset = coalesce(F.sum("rows").over(preceding_window), lit(0))
    slice_offsets = (
        sliced_df.groupBy(*_SLICE_KEY)
        .agg(
            count("*").alias("rows"),
            F.sum(weight).alias("weight"),
            F.min("_sequence").alias("first"),
        )
        .select(
            *_SLICE_KEY,
            (row_offset + 1 - col("first")).alias("_shift"),
            coalesce(F.sum("weight").over(preceding_window), lit(0)).alias(
                "_weight_before"
            ),
            F.sum("weight").over(group_window).alias("group_total"),
        )
    )
    joined_df = join_lookup(sliced_df, checkpoint(slice_offsets), _SLICE_KEY)
    return joined_df.withColumn("position", col("_sequence") + col("_shift"))


def _repartition_by_slice(df: DataFrame, sliced_df: DataFrame) -> DataFrame:
    """Use the slice ID as the partition ID; hashing it would put several slices into one task."""
    return df.repartitionById(max(sliced_df.rdd.getNumPartitions(), 1), col("_slice"))


def _within_slice_window() -> WindowSpec:
    return Window.partitionBy(*_SLICE_KEY).orderBy("_sequence")


def _across_slices_window() -> WindowSpec:
    return Window.partitionBy("_group").orderBy("_slice")
