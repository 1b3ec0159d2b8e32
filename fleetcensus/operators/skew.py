"""Joins and aggregations that keep tasks balanced when keys are skewed."""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from fleetcensus.session import get_shuffle_partitions
from fleetcensus.workspace import checkpoint

BROADCAST_BYTES = 64 * 1024 * 1024
ROWS_PER_TASK = 400_000

_SAMPLES_PER_TASK = 100
_ROW_OVERHEAD_BYTES = 48
_SALTS_PER_PARTITION = 4


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate each row's in-memory size when broadcast, erring on the high side."""
    return octet_length(to_json(struct(*df.columns))) + _ROW_OVERHEAD_BYTES


def check_broadcastable(*dfs: DataFrame) -> list[bool]:
    """Check in a single job whether each DataFrame fits within the broadcast limit.

    This executes their plans, so checkpoint any expensive ones first.
    """
    row_sizes = (
        df.select(lit(index), estimate_row_bytes(df)) for index, df in enumerate(dfs)
    )
    totals = (
        reduce(DataFrame.union, row_sizes)
        .toDF("table", "bytes")
        .groupBy("table")
        .sum("bytes")
    )
    table_sizes = dict(totals.collect())
    return [table_sizes.get(index, 0) <= BROADCAST_BYTES for index in range(len(dfs))]


def select_hot_keys(
    key_counts: DataFrame, count_col: str, row_bytes: Column
) -> DataFrame:
    """Select the keys whose relative frequency is at least their share of the broadcast limit.

    Relative frequencies sum to one, so the selected rows always fit in a single broadcast.
    """
    total_count = key_counts.agg(F.sum(count_col)).scalar()
    return key_counts.filter(
        col(count_col) / total_count >= row_bytes / BROADCAST_BYTES
    )


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Iterable[str], how: str = "inner"
) -> DataFrame:
    """Join a large, possibly skewed table to a lookup that has one row per key.

    The lookup's measured size determines the join strategy. A small lookup is broadcast and
    ``rows`` is never shuffled. For a large one, only the hot keys' entries are broadcast and the
    remaining rows use a shuffle join. ``how`` is ``inner``, ``left``, ``semi`` or ``anti``.
    """
    keys = list(keys)
    if all(check_broadcastable(lookup)):
        return rows.join(broadcast(lookup), keys, how)

    # Struct comparison is null-safe, so null can also be a hot key.
    join_key = struct(*keys)
    key_counts = rows.groupBy(join_key.alias("_hot_key")).count()
    entry_sizes = lookup.select(
        join_key.alias("_hot_key"), estimate_row_bytes(lookup).alias("bytes")
    )
    key_stats = checkpoint(key_counts.join(entry_sizes, "_hot_key", "left"))
    row_bytes = coalesce("bytes", estimate_row_bytes(key_counts))
    hot_keys = checkpoint(
        select_hot_keys(key_stats, "count", row_bytes).select("_hot_key")
    )

    def join_hot_keys(df: DataFrame, join_type: str) -> DataFrame:
        return df.join(broadcast(hot_keys), join_key == col("_hot_key"), join_type)

    hot_df = join_hot_keys(rows, "semi").join(
        broadcast(join_hot_keys(lookup, "semi")), keys, how
    )
    return hot_df.unionByName(join_hot_keys(rows, "anti").join(lookup, keys, how))


def fits_one_task(row_count: int) -> bool:
    """Return whether this many rows fit in one task, making repartitioning unnecessary."""
    return row_count <= ROWS_PER_TASK


def draw(rows: DataFrame, input_fraction: float = 1.0) -> DataFrame:
    """Sample just enough rows to detect hot keys that would fill a task on their own.

    If ``rows`` is already a sample, ``input_fraction`` is its fraction of the full table.
    """
    return rows.sample(
        min(_SAMPLES_PER_TASK / ROWS_PER_TASK / input_fraction, 1.0), seed=0
    )


def estimate_row_count(skew_sample: DataFrame) -> int:
    """Estimate the full table's row count from a :func:`draw` sample."""
    return skew_sample.count() * ROWS_PER_TASK // _SAMPLES_PER_TASK


def aggregate_high_cardinality(
    rows: DataFrame,
    row_count: int,
    keys: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
    skew_sample: DataFrame | None = None,
) -> DataFrame:
    """Run an aggregation, grouped by at least ``keys``, that may have almost one group per row.

    Spark partially aggregates before the shuffle, so a task would hold nearly all of its input
    split. To avoid that, rows are first repartitioned by key, with the partition count scaled to
    the row count. Only hot keys, which would fill a task on their own, are still aggregated
    map-side. They are detected from a sample, at most about one per task; sampling affects load
    balance, never the result. If the keys are expensive to compute, sample with :func:`draw` first,
    compute the keys on that sample and pass it as ``skew_sample``.
    """
    if fits_one_task(row_count):
        return aggregate(rows)
    num_partitions = max(
        math.ceil(row_count / ROWS_PER_TASK), get_shuffle_partitions(rows.sparkSession)
    )
    key_hash = xxhash64(*keys)
    counts = (
        (draw(rows) if skew_sample is None else skew_sample).groupBy(key_hash).count()
    )
    hot_hashes = [
        hash_value
        for hash_value, _ in counts.filter(col("count") >= _SAMPLES_PER_TASK).collect()
    ]
    if not hot_hashes:
        return aggregate(rows.repartition(num_partitions, *keys))
    non_hot_df = rows.filter(~key_hash.isin(hot_hashes)).repartition(
        num_partitions, *keys
    )
    return aggregate(non_hot_df).unionByName(
        aggregate(rows.filter(key_hash.isin(hot_hashes)))
    )


def with_group_aggregates(
    rows: DataFrame,
    group_by: Iterable[str],
    salt_by: str,
    aggregates: Mapping[str, tuple[Callable[[Column | str], Column], Column | str]],
) -> DataFrame:
    """Add group-level aggregates to every row, without shuffling a whole group into one task.

    Groups are salted by hashing ``salt_by``, a column that distinguishes their rows. Partial
    aggregates are computed per salted key (a few per group and shuffle partition), merged per
    group, and joined back on the salted key. ``aggregates`` maps each new column to a function and
    its input; the function must be able to merge its own results, like ``sum``, ``min`` or ``max``.
    """
    num_salts = get_shuffle_partitions(rows.sparkSession) * _SALTS_PER_PARTITION
    salted_key = struct(
        struct(*group_by).alias("group"),
        pmod(xxhash64(salt_by), lit(num_salts)).alias("salt"),
    )
    salted_df = rows.withColumn("_part", salted_key)
    merge_exprs = (
        agg_func(name).alias(name) for name, (agg_func, _) in aggregates.items()
    )
    aggregated_df = (
        salted_df.groupBy("_part")
        .agg(
            *(
                agg_func(value).alias(name)
                for name, (agg_func, value) in aggregates.items()
            )
        )
        .groupBy("_part.group")
        .agg(*merge_exprs, collect_list("_part.salt").alias("_salts"))
        .withColumn("salt", explode("_salts"))
        .select(struct("group", "salt").alias("_part"), *aggregates)
    )
    return salted_df.join(aggregated_df, "_part").drop("_part")
