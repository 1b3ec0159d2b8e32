"""Five-stage pipeline from raw documents to packed training sequences.

Each stage takes a session, the output of the previous stage, and the directory of input tables.
All but the last preserve their input columns, regardless of column names. Every stage processes
the full text of each document and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    inline,
    isnotnull,
    length,
    size,
    struct,
    when,
)

from fleetcensus.llm import jaccard, queries
from fleetcensus.llm.rows import deduplicate_by_key
from fleetcensus.llm.secret_rules import redact
from fleetcensus.llm.secret_scan import BlobLedger, content_hash
from fleetcensus.workspace import make_unique_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter rows with a quality classifier trained on the labelled documents in ``sf_dir``.

    The score depends only on the text, so duplicates and rows with nulls get no special handling.
    Null text is scored as an empty string, and the threshold is inclusive.
    """
    return docs.filter(
        queries.quality_model(spark, sf_dir).score("text") >= queries.MIN_QUALITY
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ``doc_id`` in each cluster of exact and near duplicates.

    Null and blank texts are never treated as duplicates. Rows with a null ID are dropped, and rows
    that share an ID are deduplicated to the one with the maximum text value.
    """
    docs = deduplicate_by_key(docs, "doc_id", "text")
    duplicates = jaccard.find_duplicate_clusters(docs).filter("doc_id != component_id")
    return _wrap_in_struct(docs).join(duplicates, "doc_id", "anti").select("row.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder, and update ``n_chars`` where the text changed.

    All rows are kept, including duplicates and rows with nulls. Rows without secrets are unchanged.
    """
    findings = BlobLedger(spark, make_unique_path(spark, "blob-ledger")).find_secrets(
        docs
    )
    findings = findings.filter(size("findings") > 0).distinct()
    keyed_docs = _wrap_in_struct(docs).select(
        struct("doc_id").alias("path"), content_hash("row.text").alias("blob"), "row"
    )
    redacted = col("row").withField("text", col("clean"))
    if "n_chars" in docs.columns:
        redacted = redacted.withField(
            "n_chars", length("clean").cast(docs.schema["n_chars"].dataType)
        )
    return (
        keyed_docs.join(findings, ["path", "blob"], "left")
        .withColumn("clean", redact(col("row.text"), col("findings")))
        .select(
            inline(array(when(isnotnull("findings"), redacted).otherwise(col("row"))))
        )
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source mix, emitting each zero, one or two times.

    A null source forms its own group, and null text counts as zero words. Rows with a null ID are
    dropped, and rows that share an ID are deduplicated to the one with the maximum text value.
    """
    docs = deduplicate_by_key(docs, "doc_id", "text")
    sampled = _wrap_in_struct(docs).join(
        queries.plan_mix(docs).select("doc_id", "copies"), "doc_id"
    )
    return sampled.select(inline(array_repeat("row", col("copies"))))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences, returning one row per chunk.

    Long texts are split into chunks. Upsampled copies of a document never share a sequence. Rows
    with no words are not assigned a sequence; nulls in other columns do not affect packing.
    """
    return queries.plan_sequences(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each output to shared storage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    output_dir = make_unique_path(spark, "corpus")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
    return docs


def _wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Wrap each row in a struct to avoid name collisions with a stage's own columns."""
    return docs.select("doc_id", struct("*").alias("row"))
