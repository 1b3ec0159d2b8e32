"""Build write-once Silver snapshots from raw lines, Bronze or a raw table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    coalesce,
    col,
    count,
    lit,
    pmod,
    when,
    xxhash64,
)

from fleetcensus.analysis.quality import model_violations
from fleetcensus.errors import ModelContractError
from fleetcensus.operators import structure
from fleetcensus.operators.conform import Census, Dimensions, conform, conform_lines
from fleetcensus.operators.history import filter_by_months
from fleetcensus.operators.layouts import required_cells, with_layout
from fleetcensus.operators.skew import join_lookup
from fleetcensus.schemas import LINE_KEY, SNAPSHOT_KEY, SOURCE_COLUMNS
from fleetcensus.session import get_shuffle_partitions
from fleetcensus.stores.lake import Lake
from fleetcensus.workspace import checkpoint, scratch_folder


def build_snapshots(
    raw_lines: DataFrame,
    dimensions: Dimensions,
    lake: Lake,
    census: Census | None = None,
) -> DataFrame:
    """Write each eligible month of the raw lines to Silver, and return every month's ``status``.

    The status is ``refused`` if the month is already stored, ``missing_columns`` (listed in
    ``missing``) if a required column is entirely null, ``no_rows`` if no row is classified, and
    ``written`` otherwise. Months that are not written are reported as ``rejected_snapshots``.

    The lines are read twice, or once if ``census`` is given. Only months in the census are used.
    """
    census = census or Census.of(raw_lines)
    join_keys = list(SNAPSHOT_KEY)
    stored = lake.silver.months().withColumn("stored", lit(True))
    rejection_reason = when(col("stored"), "refused").when(
        ~col("complete"), "missing_columns"
    )
    candidates = checkpoint(
        census.structure.join(stored, join_keys, "left").select(
            *join_keys, rejection_reason.alias("verdict"), "missing", "kept_rows"
        )
    )
    accepted = candidates.filter("verdict IS NULL")
    silver = conform_lines(
        filter_by_months(raw_lines, accepted), dimensions, LINE_KEY, census
    )
    added = lake.silver.add(_repartition_for_write(silver, accepted), accepted)

    written = added.withColumn("outcome", lit("written"))
    status = coalesce("verdict", "outcome", lit("no_rows")).alias("status")
    statuses = candidates.join(written, join_keys, "left").select(
        *join_keys, status, "missing"
    )
    lake.add_report("rejected_snapshots", statuses.filter("status != 'written'"))
    return statuses


def snapshots_from_bronze(
    tables: DataFrame, snapshot: int, dimensions: Dimensions, lake: Lake
) -> DataFrame:
    """Load Bronze tables into Silver as month ``snapshot`` of their datasets, without downloading.

    ``tables`` has one entry of ``lake.bronze.tables`` per dataset. Returns each table's ``status``
    and ``missing`` columns as :func:`build_snapshots` does, and reports those not written as
    ``rejected_tables``. Bronze and the stored hashes are left unchanged.
    """
    join_keys = list(SNAPSHOT_KEY)
    file_id = col("path").alias("file_id")
    header_columns = (
        col("column_names").alias(name) for name in ("headers", "bronze_columns")
    )
    files = tables.select(
        file_id, "dataset", "bronze_name", "row_count", *header_columns
    ).withColumns({"snapshot": lit(snapshot), "problem": lit(None)})
    stored = lake.silver.months().withColumn("stored", lit(True))
    with scratch_folder(lake.spark, "conforming") as folder:
        # The records are read several times, so scan each table once and stage them together.
        bronze_records = lake.bronze.records(tables).select(file_id, "fields")
        bronze_records.write.parquet(f"{folder}/records")
        records = lake.spark.read.schema(bronze_records.schema).parquet(
            f"{folder}/records"
        )
        candidates = with_layout(files.join(stored, join_keys, "left"), records)
        silver = conform(
            required_cells(candidates.filter("stored IS NULL"), records), dimensions
        )
        written = lake.silver.add(silver, candidates).withColumn(
            "outcome", lit("written")
        )

    status = (
        when(col("stored"), "refused")
        .when(array_size("missing") > 0, "missing_columns")
        .otherwise(coalesce("outcome", lit("no_rows")))
    )
    statuses = candidates.join(written, join_keys, "left").select(
        *join_keys, "bronze_name", status.alias("status"), "missing"
    )
    lake.add_report("rejected_tables", statuses.filter("status != 'written'"))
    return statuses


def describe_store(lake: Lake, statuses: DataFrame) -> DataFrame:
    """Count rows and vehicles per month; stored months absent from ``statuses`` are ``kept``."""
    by_snapshot = lake.silver.rows().groupBy(*SNAPSHOT_KEY)
    totals = by_snapshot.agg(
        count("*").alias("row_count"),
        F.sum("quantidade_veiculos").alias("total_veiculos"),
    )
    return (
        statuses.select(*SNAPSHOT_KEY, "status")
        .join(totals, list(SNAPSHOT_KEY), "full")
        .fillna({"status": "kept", "row_count": 0, "total_veiculos": 0.0})
    )


def snapshot_from_table(
    table: DataFrame,
    dataset: str,
    snapshot: int,
    dimensions: Dimensions,
    lake: Lake,
    strict: bool = False,
) -> None:
    """Write a raw table with the publisher's original headers as one month of a dataset.

    Fails if a required column is absent or all null, the month is already stored or no row is
    classified. With ``strict`` it also fails if a model still contains its maker's name; that is
    off by default because some real model names do.
    """
    cells = (
        structure.normalize_headers(table)
        .transform(structure.drop_empty_columns)
        .transform(structure.map_columns)
        .transform(structure.drop_empty_rows)
        .transform(
            structure.enforce_schema, dict.fromkeys(SOURCE_COLUMNS.values(), "string")
        )
        .withColumns({"dataset": lit(dataset), "snapshot": lit(snapshot)})
    )
    silver = conform(cells, dimensions)
    if strict and (violation := model_violations(silver).first()):
        raise ModelContractError(
            f"model {violation.modelo!r} contains {violation.montadora!r}"
        )
    lake.silver.write(silver, dataset, snapshot)


def _repartition_for_write(silver: DataFrame, months: DataFrame) -> DataFrame:
    """Compact each small month into one file, and salt large ones in proportion to row count.

    Rebalancing then splits any partition that still exceeds the target file size.
    """
    row_fraction = col("kept_rows") / months.agg(F.sum("kept_rows")).scalar()
    num_salts = ceil(
        row_fraction * 2 * get_shuffle_partitions(silver.sparkSession)
    ).alias("salts")
    return (
        join_lookup(silver, months.select(*SNAPSHOT_KEY, num_salts), SNAPSHOT_KEY)
        .withColumn("salt", pmod(xxhash64("row_id"), col("salts")))
        .hint("rebalance", *SNAPSHOT_KEY, "salt")
    )
