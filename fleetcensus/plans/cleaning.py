"""Individual Bronze-to-Silver cleaning steps and their data quality reports."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from fleetcensus.analysis import quality
from fleetcensus.functions import text
from fleetcensus.operators import conform, structure
from fleetcensus.operators.dictionary import apply_per_distinct_value
from fleetcensus.operators.states import StateLookup
from fleetcensus.sources.tables import Tables


def structure_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """Report the all-null rows and columns dropped from each raw snapshot."""
    return structure.describe_snapshot_structure(
        Tables(spark, folder).read("fleet_bronze")
    ).drop("missing")


def repair_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Repair mojibake (UTF-8 decoded as Latin-1) in the raw text columns."""
    repaired = {cell: text.repair_encoding(col(cell)) for cell in conform.TEXT_CELLS}
    change_flags = (
        (~col(cell).eqNullSafe(col(f"new.{cell}"))).cast("int") for cell in repaired
    )
    return (
        Tables(spark, folder)
        .read("fleet_bronze")
        .withColumn(
            "new", struct(*(value.alias(cell) for cell, value in repaired.items()))
        )
        .select("row_id", "new.*", sum(change_flags).alias("repaired_cells"))
    )


def standardize_text(spark: SparkSession, folder: str) -> DataFrame:
    """Trim, uppercase and strip accents from the raw text columns."""
    text_columns = (*conform.TEXT_CELLS, "observacao")
    raw_lines = Tables(spark, folder).read("fleet_bronze")
    return conform.clean_cells(raw_lines, texts=text_columns).select(
        "row_id", *text_columns
    )


def conform_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Map raw state spellings to state codes."""
    tables = Tables(spark, folder)
    state_lookup = StateLookup.load(tables.read("dim_uf"))
    mapped_df = apply_per_distinct_value(
        tables.read("fleet_bronze"), {"uf": state_lookup.apply}
    )
    return mapped_df.select("row_id", "uf_text", "matched", "uf")


def classify_by_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """Assign a maker to each raw line and drop unclassified lines."""
    classified_df = _read_classified_lines(Tables(spark, folder), conform.with_maker)
    return classified_df.select("row_id", "marca_modelo", "rule_order", "montadora")


def extract_model(spark: SparkSession, folder: str) -> DataFrame:
    """Derive each classified line's model by removing the maker from its text."""
    classified_df = _read_classified_lines(
        Tables(spark, folder), conform.with_maker_and_model
    )
    return classified_df.select("row_id", "montadora", "modelo")


def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each raw line's build year and vehicle count, and derive the vehicle age."""
    source_df = conform.source_cells(Tables(spark, folder).read("fleet_bronze"))
    parsed_df = conform.with_age(
        conform.clean_cells(source_df, numbers=conform.NUMBER_CELLS)
    )
    return parsed_df.select("row_id", *conform.NUMBER_CELLS, "idade_veiculo")


def model_contract_check(spark: SparkSession, folder: str) -> DataFrame:
    """Report stored models that still contain their maker's name."""
    return quality.model_violations(Tables(spark, folder).read("fleet_snapshots"))


def snapshot_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the stored snapshots' columns and count rows with data quality issues."""
    return quality.snapshot_quality(Tables(spark, folder).checked("fleet_snapshots"))


def silver_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile row and vehicle counts from Bronze to Silver, showing where data is dropped."""
    tables = Tables(spark, folder)
    raw_lines = tables.read("fleet_bronze")
    return quality.reconcile(raw_lines, tables.read("dim_uf"), tables.maker_rules())


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate raw lines, which inflate the metrics."""
    return quality.repeated_lines(Tables(spark, folder).read("fleet_bronze"))


def recount_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare redelivered months with the stored snapshots, by state."""
    tables = Tables(spark, folder)
    raw_lines = tables.read("fleet_bronze")
    silver_df = tables.read("fleet_snapshots")
    return quality.compare_redeliveries(raw_lines, silver_df, tables.dimensions())


def _read_classified_lines(
    tables: Tables, classify: Callable[..., DataFrame]
) -> DataFrame:
    transforms = {"marca_modelo": partial(classify, rules=tables.maker_rules())}
    return conform.drop_unclassified(
        apply_per_distinct_value(tables.read("fleet_bronze"), transforms)
    )
