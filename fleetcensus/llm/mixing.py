"""Mix sources to target weights: full epochs first, then a quality-weighted sample for the rest.

Sampling follows Efraimidis and Spirakis, "Weighted Random Sampling with a Reservoir" (2006). Each
document's sort key is an exponential random value divided by its weight. A source's documents are
selected in key order until their cumulative size reaches the source's remaining budget. The sort
and the running total are range-partitioned, so even a very large source is spread over many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    nanvl,
    pmod,
    regexp_replace,
    struct,
    try_divide,
    when,
    xxhash64,
)

from fleetcensus.llm.rows import deduplicate_by_key
from fleetcensus.operators.ordering import with_rank, with_running_total
from fleetcensus.operators.skew import join_lookup
from fleetcensus.workspace import checkpoint


def prose_share(text: Column | str) -> Column:
    """Return the fraction of lower-case letters and spaces, as a model-free quality weight."""
    non_prose_length = length(regexp_replace(text, r"[a-z \p{Ll}\p{Lo}]+", ""))
    return 1 - try_divide(non_prose_length, length(text))


def cycled_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with null last."""
    sources = documents.select("source", lit(0).alias("all")).distinct()
    ranked = with_rank(sources, ["all"], [asc_nulls_last("source")], "rank")
    weights = array(*(lit(float(weight)) for weight in cycle))
    weight_idx = ((col("rank") - 1) % len(cycle)).cast("int")
    return ranked.select("source", get(weights, weight_idx).alias("weight"))


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    budget: float,
    max_epochs: int,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    ``documents`` has ``doc_id``, ``source``, ``size`` and ``quality``; ``weights`` has a ``weight``
    per ``source``. ``budget`` times the total size is allocated to sources by weight. Each source
    is capped at ``max_epochs`` times its size, and the excess is redistributed among the others.

    Returns ``doc_id``, ``size``, ``source_size``, the source's ``target``, ``taken`` (size times
    copies), ``copies`` and ``source``. Documents are never split, so a source can miss its target
    by up to half a document. The result is deterministic for a given seed, regardless of row order
    or partitioning.

    A null source is treated as its own source, and a source without a positive weight gets no
    budget. Null or negative sizes count as 0. Documents without a positive quality are sampled
    last, and ties go to the smaller id. Rows with a null ``doc_id`` are dropped; rows that share
    one are deduplicated, keeping the largest. Empty input returns an empty result. Other columns
    are ignored, regardless of name.
    """
    docs = documents.select(
        col("doc_id").cast("long"),
        struct("source").alias("origin"),
        greatest(col("size").cast("long"), lit(0)).alias("size"),
        nanvl(col("quality").cast("double"), lit(0.0)).alias("quality"),
    )
    docs = deduplicate_by_key(docs, "doc_id", "size")

    uniform = (pmod(xxhash64(lit(seed), "doc_id"), lit(1 << 52)) + 0.5) / (1 << 52)
    sort_key = when(col("quality") > 0, -log(uniform) / col("quality"))
    order_by = [asc_nulls_last("key"), "doc_id"]
    with_totals = with_running_total(
        docs.withColumn("key", sort_key), ["origin"], order_by, "size"
    )

    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    remainder = col("target") - epochs * col("source_size")
    in_sample = col("running_total") - col("size") / 2 < remainder
    copies = epochs + in_sample.cast("long")
    return join_lookup(
        with_totals, _allocate_budget(docs, weights, budget, max_epochs), ["origin"]
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * col("size")).alias("taken"),
        copies.cast("int").alias("copies"),
        "origin.source",
    )


def _allocate_budget(
    docs: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by weighted water-filling until it is spent or all sources are capped."""
    source_key = struct("source").alias("origin")
    source_weights = weights.groupBy(source_key).agg(F.max("weight").alias("given"))
    sources = checkpoint(
        docs.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "origin", "left")
        .withColumn("weight", greatest(nanvl("given", lit(0.0)), lit(0.0)))
    )
    cap = col("source_size") * max_epochs
    level = 0.0
    while True:
        is_capped = col("weight") * level >= cap
        remaining = budget * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        level_df = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, col("weight"))))
        )
        if (new_level := level_df.first()[0] or 0.0) <= level:
            target = least(col("weight") * level, cap).alias("target")
            return sources.select("origin", "source_size", target)
        level = new_level
