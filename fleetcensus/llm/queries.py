"""Predefined jobs that run each operator over a full table with production settings.

Each job takes a Spark session and a folder containing ``documents.parquet``, ``labels.parquet`` or
``embeddings.parquet``. Jobs that write output use a new folder under ``spark.checkpoint.dir``.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    isnotnull,
    isnull,
    lit,
    md5,
    sha2,
    size,
    transform,
    when,
    xxhash64,
)

from fleetcensus.llm import (
    embedding_dedup,
    jaccard,
    mixing,
    packing,
    quality,
    substrings,
)
from fleetcensus.llm.neighbours import TreeIndex
from fleetcensus.llm.rows import deduplicate_by_key, texts_by_id, word_count
from fleetcensus.llm.secret_rules import BASE_RULES, PLACEHOLDER, RULES, merge_spans
from fleetcensus.llm.secret_scan import BlobLedger
from fleetcensus.llm.token_counts import apply_edits, build_trees
from fleetcensus.llm.token_store import TokenStore
from fleetcensus.llm.tokenizing import Vocabulary
from fleetcensus.operators.skew import join_lookup
from fleetcensus.workspace import checkpoint, make_unique_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
MIN_QUALITY = 0.3
SEQUENCE_WORDS = 2048
SEQUENCE_SOURCES = 4


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the production tokenizer from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return Vocabulary.load(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def is_held_out() -> Column:
    """Flag the 20% of document ids whose labels are held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def quality_model(spark: SparkSession, folder: str) -> quality.QualityModel:
    """Fit the quality classifier on the labelled documents, excluding the held-out set."""
    labels = read_table(spark, folder, "labels").filter(~is_held_out())
    return quality.fit(read_table(spark, folder, "documents"), labels)


def plan_mix(documents: DataFrame) -> DataFrame:
    """Allocate a budget of 150% of the total word count across sources.

    Source weights cycle through 5, 2, 1, and each source is capped at two epochs.
    """
    doc_stats = documents.select(
        "doc_id",
        "source",
        word_count("text").alias("size"),
        mixing.prose_share("text").alias("quality"),
    )
    doc_stats = deduplicate_by_key(checkpoint(doc_stats), "doc_id", "size")
    weights = mixing.cycled_weights(doc_stats, (5, 2, 1))
    return mixing.mix_sources(doc_stats, weights, budget=1.5, max_epochs=2)


def plan_sequences(documents: DataFrame) -> DataFrame:
    """Pack 2,048-word sequences, each with at most four sources and no exact duplicate texts."""
    items = documents.select(
        "doc_id",
        "source",
        word_count("text").alias("size"),
        md5("text").alias("cluster"),
    )
    return packing.pack_documents(items, SEQUENCE_WORDS, SEQUENCE_SOURCES)


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 inner-product neighbours of each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, folder, "embeddings")
    return TreeIndex.build(embeddings).search(
        embeddings.filter("vec_id % 20 = 0"), k=20
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return plan_mix(read_table(spark, folder, "documents"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return jaccard.find_duplicate_clusters(
        read_table(spark, folder, "documents"), width=5, percent=80
    )


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token ids, then read them back and return a checksum for each."""
    documents = read_table(spark, folder, "documents")
    output_path = make_unique_path(spark, "tokens")
    TokenStore.write(documents, default_vocabulary(), output_path, END_OF_DOCUMENT)
    stored = TokenStore.open(output_path).read(documents)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Count and locate each document's secrets, with a digest of the base-rule findings."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    ledger = BlobLedger(spark, make_unique_path(spark, "blob-ledger"))
    return ledger.find_secrets(read_table(spark, folder, "documents")).select(
        "path.doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def token_counts_after_redaction(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's tokens, then incrementally update the count for redacted secrets."""
    texts = texts_by_id(read_table(spark, folder, "documents"))
    vocabulary = default_vocabulary()
    trees = checkpoint(build_trees(texts, vocabulary))
    secret_spans = merge_spans(concat(*(rule.spans(col("text")) for rule in RULES)))
    edits = transform(
        secret_spans, lambda span: span.withField("text", lit(PLACEHOLDER))
    )
    texts_with_edits = checkpoint(
        texts.withColumn("edits", edits).filter(size("edits") > 0)
    )
    updated_counts = apply_edits(trees, texts_with_edits, vocabulary).select(
        "doc_id", col("n_tokens").alias("updated"), "reencoded_chars"
    )
    return trees.join(updated_counts, "doc_id", "left").select(
        "doc_id",
        "n_tokens",
        coalesce("updated", "n_tokens").alias("n_tokens_redacted"),
        coalesce("reencoded_chars", lit(0)).alias("reencoded_chars"),
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster embeddings with cosine similarity >= 0.9, keeping the lowest id in each cluster."""
    return embedding_dedup.find_near_duplicates(
        read_table(spark, folder, "embeddings"), threshold=0.9
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all repeated passages of at least 35 words and hash the remaining text."""
    cleaned = substrings.remove_repeated_passages(
        read_table(spark, folder, "documents"), window=35
    )
    digest = sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Assign every document, or each chunk of a long document, to a training sequence.

    No sequence contains exact or near duplicates, as defined by :func:`near_duplicate_classes`.
    Rows with null or duplicate ids are also packed, and each is clustered by its own text.
    """
    keyed_docs = _with_text_keys(read_table(spark, folder, "documents"))
    texts = keyed_docs.selectExpr("key AS doc_id", "text")
    components = jaccard.find_duplicate_clusters(texts, width=5, percent=80)
    clusters = components.selectExpr("doc_id AS key", "component_id AS cluster")
    items = keyed_docs.select(
        "key", "doc_id", "source", word_count("text").alias("size")
    )
    return packing.pack_documents(
        items.join(clusters, "key"), SEQUENCE_WORDS, SEQUENCE_SOURCES
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a classifier trained without the held-out labels."""
    score = quality_model(spark, folder).score("text")
    texts = texts_by_id(read_table(spark, folder, "documents"))
    scored = texts.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def _with_text_keys(documents: DataFrame) -> DataFrame:
    """Add a join ``key``: ``doc_id``, or a hash of id and text if the id is null or duplicated."""
    df = documents.select(col("doc_id").cast("long"), "source", "text")
    ambiguous_ids = checkpoint(
        df.groupBy("doc_id").count().filter("count > 1 OR doc_id IS NULL")
    )
    if ambiguous_ids.isEmpty():
        return df.withColumn("key", col("doc_id"))
    has_unique_id = isnotnull("doc_id") & isnull("count")
    key = when(has_unique_id, col("doc_id")).otherwise(xxhash64("doc_id", "text"))
    return join_lookup(df, ambiguous_ids, ["doc_id"], "left").select(
        *df.columns, key.alias("key")
    )
