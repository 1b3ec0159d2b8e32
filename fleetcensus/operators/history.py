"""Order each dataset's snapshots and compare each snapshot with the previous one."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lag, lead, lit, when

from fleetcensus.functions.numbers import sum_or_zero
from fleetcensus.operators.codes import NameCodes
from fleetcensus.operators.skew import (
    aggregate_high_cardinality,
    draw,
    fits_one_task,
    join_lookup,
)
from fleetcensus.schemas import SNAPSHOT_KEY
from fleetcensus.workspace import checkpoint

COMPARISON_COLUMNS = (
    "previous_snapshot",
    "frota_atual",
    "frota_anterior",
    "entrada_liquida",
)

_SAMPLED_FOR_CODES = 0.05


def with_adjacent_snapshots(months: DataFrame) -> DataFrame:
    """Add ``previous_snapshot`` and ``next_snapshot`` to a table with one row per snapshot.

    Months need not be consecutive. A window partition has one row per month, so it stays small.
    """
    dataset_window = Window.partitionBy("dataset").orderBy("snapshot")
    return months.withColumns(
        {
            "previous_snapshot": lag("snapshot").over(dataset_window),
            "next_snapshot": lead("snapshot").over(dataset_window),
        }
    )


def snapshot_calendar(df: DataFrame) -> DataFrame:
    """Return the distinct snapshots in ``df``, each with its previous and next snapshot."""
    return checkpoint(with_adjacent_snapshots(df.select(*SNAPSHOT_KEY).distinct()))


def calendar_months(snapshot_keys: DataFrame) -> list[int]:
    """Collect the distinct months: at most twelve per year, regardless of the dataset count."""
    return [
        row.snapshot for row in snapshot_keys.select("snapshot").distinct().collect()
    ]


def filter_by_months(df: DataFrame, snapshot_keys: DataFrame) -> DataFrame:
    """Filter to the months in ``snapshot_keys``, using a predicate pushed down to the scan."""
    return df.filter(col("snapshot").isin(calendar_months(snapshot_keys)))


def filter_by_snapshots(df: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Filter to the rows whose snapshot key is in ``snapshots``."""
    snapshot_keys = snapshots.select(*SNAPSHOT_KEY)
    return join_lookup(
        filter_by_months(df, snapshot_keys), snapshot_keys, SNAPSHOT_KEY, "semi"
    )


def current_snapshots(months: DataFrame) -> DataFrame:
    """Return each dataset's latest snapshot, with its ``previous_snapshot``."""
    return (
        snapshot_calendar(months).filter("next_snapshot IS NULL").drop("next_snapshot")
    )


def compare_with_previous_snapshot(
    df: DataFrame,
    *keys: str,
    vehicles: str = "total_veiculos",
    names: Sequence[Sequence[str]] = (),
) -> DataFrame:
    """Compare each key's vehicle count in a snapshot with its count in the previous snapshot.

    The result has a row for every key in either snapshot, flagged by ``in_current`` and
    ``in_previous``; a missing side counts as 0. For a dataset's first snapshot,
    ``previous_snapshot`` is null.

    Each input row is emitted twice: as the current value for its own snapshot and as the previous
    value for the next. This needs a single aggregation instead of a full outer self-join, and null
    keys match each other.

    ``names`` lists groups of text keys with frequently repeated values. For large inputs, these
    are dictionary-encoded with :class:`NameCodes` before the shuffle.
    """
    comparison_sides = expr("""inline(array(
            named_struct('snapshot', snapshot, 'previous_snapshot', previous_snapshot, 'own', true),
            named_struct('snapshot', next_snapshot, 'previous_snapshot', snapshot, 'own', false)
        ))""")
    is_current = col("own")
    vehicle_count = coalesce(vehicles, lit(0))
    current_count = when(is_current, vehicle_count)
    previous_count = when(~is_current, vehicle_count)
    calendar_df = checkpoint(with_adjacent_snapshots(df.groupBy(*SNAPSHOT_KEY).count()))
    row_count = calendar_df.agg(sum_or_zero("count")).first()[0]

    def join_calendar(input_df: DataFrame) -> DataFrame:
        return join_lookup(input_df, calendar_df.drop("count"), SNAPSHOT_KEY)

    encoders, skew_sample = [], None
    if names and not fits_one_task(row_count):
        encoding_sample = checkpoint(
            df.select("dataset", *keys).sample(_SAMPLED_FOR_CODES, seed=1)
        )
        encoders = [NameCodes.of(encoding_sample, columns) for columns in names]
        skew_sample = draw(encoding_sample, _SAMPLED_FOR_CODES)
        # Join the calendar before the shuffle: post-shuffle tasks already hold the code tables.
        df = join_calendar(df)
        for encoder in encoders:
            df, skew_sample, keys = (
                encoder.encode(df),
                encoder.encode(skew_sample),
                (*keys, encoder.code),
            )

    def aggregate_counts(input_df: DataFrame) -> DataFrame:
        return (
            (input_df if encoders else join_calendar(input_df))
            .select("dataset", *keys, vehicles, comparison_sides)
            .filter(col("snapshot").isNotNull())
            .groupBy(*SNAPSHOT_KEY, *keys, "previous_snapshot")
            .agg(
                sum_or_zero(current_count).alias("frota_atual"),
                sum_or_zero(previous_count).alias("frota_anterior"),
                F.sum(current_count).isNotNull().alias("in_current"),
                F.sum(previous_count).isNotNull().alias("in_previous"),
            )
        )

    comparison_df = aggregate_high_cardinality(
        df, row_count, ["dataset", *keys], aggregate_counts, skew_sample
    )
    for encoder in encoders:
        comparison_df = encoder.decode(comparison_df)
    return comparison_df.withColumn(
        "entrada_liquida", col("frota_atual") - col("frota_anterior")
    )
