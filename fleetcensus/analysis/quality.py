"""Data quality reports: issues that affect the metrics, and dropped or duplicated raw lines."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, rint, when

from fleetcensus.functions.numbers import sum_or_zero
from fleetcensus.functions.text import MISSING_TEXT, fill_missing_text
from fleetcensus.operators import conform
from fleetcensus.operators.dictionary import apply_per_distinct_value
from fleetcensus.operators.history import filter_by_snapshots
from fleetcensus.operators.makers import MakerRules
from fleetcensus.operators.skew import (
    aggregate_high_cardinality,
    draw,
    estimate_row_count,
)
from fleetcensus.operators.structure import (
    has_non_null_cell,
    require_columns,
    describe_snapshot_structure,
)
from fleetcensus.operators.totals import aggregate_fleet_totals
from fleetcensus.schemas import RAW_CELLS, SNAPSHOT_KEY, SNAPSHOTS
from fleetcensus.workspace import checkpoint


def model_violations(silver: DataFrame) -> DataFrame:
    """Find models whose name still contains the maker's name as a substring."""
    violations = silver.filter(col("modelo").contains(col("montadora")))
    return aggregate_fleet_totals(violations, "montadora", "modelo").drop(
        "vehicle_years"
    )


def snapshot_quality(silver: DataFrame) -> DataFrame:
    """Count rows failing each quality check per snapshot. Raises if a Silver column is missing."""
    age = col("idade_veiculo")
    count = col("quantidade_veiculos")
    checks = {
        "unknown_state": isnull("uf"),
        "unknown_municipality": fill_missing_text("municipio") == MISSING_TEXT,
        "empty_model": col("modelo") == "",
        "unknown_age": age.isNull(),
        "negative_age": age < 0,
        "unknown_count": count.isNull(),
        "odd_count": (count <= 0) | (count != rint(count)),
    }
    df = require_columns(silver, SNAPSHOTS)
    occurrences = col("count")
    keys = list(SNAPSHOTS)
    return (
        aggregate_high_cardinality(
            df, df.count(), keys, lambda subset: subset.groupBy(keys).count()
        )
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            F.sum(occurrences).alias("row_count"),
            *(
                sum_or_zero(when(condition, occurrences)).alias(name)
                for name, condition in checks.items()
            ),
            F.sum(occurrences - 1).alias("repeated_rows"),
        )
    )


def reconcile(
    raw_lines: DataFrame, state_lookup: DataFrame, rules: MakerRules
) -> DataFrame:
    """Reconcile raw line and vehicle counts by their outcome in the conform step.

    ``outcome`` is the first match among ``rejected_snapshot``, ``empty_row``, ``unclassified``,
    ``kept_without_state`` and ``kept``. Duplicate lookup keys are tolerated, because this report is
    most useful after a failed build.
    """
    active_mappings = state_lookup.filter("ativo AND uf_canonica IS NOT NULL")
    known_states = active_mappings.selectExpr(
        "uf_original AS uf", "true AS has_state"
    ).distinct()
    lines = apply_per_distinct_value(
        raw_lines.withColumn("filled", has_non_null_cell(RAW_CELLS)),
        {
            "marca_modelo": partial(conform.with_maker, rules=rules),
            "uf": lambda df: conform.with_standard_text(df, "uf").join(
                known_states, "uf", "left"
            ),
            "qtd_veiculos": partial(conform.with_number, cell="qtd_veiculos"),
        },
    )
    line_outcome = (
        when(~col("filled"), "empty_row")
        .when(isnull("montadora"), "unclassified")
        .when(isnull("has_state"), "kept_without_state")
        .otherwise("kept")
    )
    final_outcome = when(col("complete"), col("outcome")).otherwise("rejected_snapshot")
    return (
        lines.groupBy(*SNAPSHOT_KEY, line_outcome.alias("outcome"))
        .agg(
            F.count("*").alias("row_count"),
            sum_or_zero("qtd_veiculos").alias("vehicles"),
        )
        .join(describe_snapshot_structure(raw_lines), list(SNAPSHOT_KEY))
        .groupBy(*SNAPSHOT_KEY, final_outcome.alias("outcome"))
        .agg(F.sum("row_count").alias("row_count"), F.sum("vehicles").alias("vehicles"))
    )


def repeated_lines(raw_lines: DataFrame) -> DataFrame:
    """Find lines that are duplicates after standardisation, and count their excess vehicles."""
    flagged = conform.source_cells(
        raw_lines.withColumn("filled", has_non_null_cell(RAW_CELLS))
    )
    excess = coalesce((col("copies") - 1) * col("quantidade_veiculos"), lit(0.0))
    keys = [*SNAPSHOT_KEY, *conform.TEXT_CELLS, *conform.NUMBER_CELLS]

    def count_occurrences(df: DataFrame) -> DataFrame:
        first_row_id = F.min("row_id").alias("first_row_id")
        return df.groupBy(keys).agg(first_row_id, F.count("*").alias("copies"))

    column_groups = conform.TEXT_CELLS, conform.NUMBER_CELLS
    lines = conform.clean_cells(flagged, *column_groups).filter("filled")
    sample = checkpoint(
        conform.with_clean_cells(
            draw(flagged.filter("filled").select(keys)), *column_groups
        )
    )
    return (
        aggregate_high_cardinality(
            lines, estimate_row_count(sample), keys, count_occurrences, sample
        )
        .filter("copies > 1")
        .select(
            "first_row_id", *SNAPSHOT_KEY, "copies", excess.alias("excess_vehicles")
        )
    )


def compare_redeliveries(
    raw_lines: DataFrame, silver: DataFrame, dimensions: conform.Dimensions
) -> DataFrame:
    """Compare each redelivered month with its stored snapshot, by state.

    Snapshots are write-once, so redeliveries are rejected; this report shows the impact. Only
    redelivered months are conformed, and a null state forms its own group. ``status`` is
    ``compared``, or ``missing_columns`` if the redelivery lacks a required column, in which case
    its totals are null.
    """
    stored_months = silver.select(*SNAPSHOT_KEY).distinct()
    delivered_months = describe_snapshot_structure(raw_lines).select(
        *SNAPSHOT_KEY, "complete"
    )
    redelivered_months = checkpoint(
        delivered_months.join(stored_months, list(SNAPSHOT_KEY), "semi")
    )
    redelivered_lines = filter_by_snapshots(
        raw_lines, redelivered_months.filter("complete")
    )
    versions = {
        "stored_vehicles": filter_by_snapshots(silver, redelivered_months),
        "recounted_vehicles": conform.conform_lines(redelivered_lines, dimensions),
    }
    stored, redelivered = (
        df.select(*SNAPSHOT_KEY, "uf", col("quantidade_veiculos").alias(name))
        for name, df in versions.items()
    )
    totals = (
        stored.unionByName(redelivered, allowMissingColumns=True)
        .groupBy(*SNAPSHOT_KEY, "uf")
        .agg(*(sum_or_zero(name).alias(name) for name in versions))
    )
    redelivered_total = when(col("complete"), col("recounted_vehicles"))
    return totals.join(redelivered_months, list(SNAPSHOT_KEY)).select(
        *SNAPSHOT_KEY,
        "uf",
        "stored_vehicles",
        redelivered_total.alias("recounted_vehicles"),
        (redelivered_total - col("stored_vehicles")).alias("difference"),
        when(col("complete"), "compared").otherwise("missing_columns").alias("status"),
    )
