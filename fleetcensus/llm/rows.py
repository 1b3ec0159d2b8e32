"""Shared helpers for input normalisation, deduplication, sampling and partition sizing."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    octet_length,
    pmod,
    regexp_count,
    struct,
    to_json,
    xxhash64,
)

WORD = r"[^\x20\x09-\x0D]+"


def deduplicate_by_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the highest ``order_col`` per key.

    The duplicate check reads only the key column, so full rows are not shuffled if keys are unique.
    """
    df = df.filter(col(key).isNotNull())
    if df.groupBy(key).count().filter("count > 1").isEmpty():
        return df
    row_structs = df.select(key, struct("*").alias("row"))
    ordering = struct(col("row")[order_col], xxhash64(to_json("row")))
    return (
        row_structs.groupBy(key)
        .agg(max_by("row", ordering).alias("row"))
        .select("row.*")
    )


def texts_by_id(documents: DataFrame) -> DataFrame:
    """Return one ``text`` per ``doc_id`` via :func:`deduplicate_by_key`. Null text becomes empty."""
    texts = documents.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )
    return deduplicate_by_key(texts, "doc_id", "text")


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null text."""
    return regexp_count(coalesce(text, lit("")), lit(WORD)).cast("long")


def text_bytes(texts: DataFrame) -> int:
    """Return the total size of the ``text`` column in UTF-8 bytes."""
    return texts.agg(F.sum(octet_length("text"))).first()[0] or 0


def partition_count(spark: SparkSession, total_size: int, partition_size: int) -> int:
    """Return the partition count needed to stay within ``partition_size``, at least one per core."""
    return max(-(-total_size // partition_size), spark.sparkContext.defaultParallelism)


def bounded_sample(df: DataFrame, key: str, max_rows: int, seed: int) -> DataFrame:
    """Deterministically sample up to ``max_rows`` rows by taking the lowest key hashes."""
    normalised_hash = pmod(xxhash64(lit(seed), key), lit(1 << 53)) / (1 << 53)
    # Pre-filter to avoid fetching ``max_rows`` rows from each of a large number of partitions.
    fraction = (1.1 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(normalised_hash < fraction)
        .orderBy(normalised_hash, key)
        .limit(max_rows)
    )
