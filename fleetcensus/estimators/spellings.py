"""Group misspelt municipality names, which otherwise split a municipality's metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    floor,
    isnotnull,
    left,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    sha2,
    struct,
    substr,
    unhex,
)

from fleetcensus.functions.text import MISSING_TEXT
from fleetcensus.operators.components import component_roots
from fleetcensus.operators.skew import with_group_aggregates
from fleetcensus.session import get_shuffle_partitions
from fleetcensus.workspace import checkpoint


def spelling_groups(silver: DataFrame) -> DataFrame:
    """Group similar municipality names per state and propose each group's most frequent spelling.

    Groups are the connected components of a graph that links names at edit distance 1 (one
    insertion, deletion or substitution).
    """
    names = checkpoint(
        silver.filter(isnotnull("uf") & (col("municipio") != MISSING_TEXT))
        .groupBy("uf", "municipio")
        .agg(count("*").alias("row_count"))
        .withColumn("node", monotonically_increasing_id())
    )
    roots = component_roots(_one_edit_edges(names))
    members = names.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    group_aggs = {
        "best": (F.min, struct(-col("row_count"), "municipio")),
        "group_size": (F.sum, lit(1)),
    }
    return with_group_aggregates(members, ["root"], "node", group_aggs).select(
        "uf",
        "municipio",
        "row_count",
        col("best.municipio").alias("proposed_name"),
        "group_size",
    )


def _one_edit_edges(names: DataFrame) -> DataFrame:
    """Build edges between names at edit distance 1, without pairwise comparison.

    Each name is expanded into blocking keys with a wildcard at every position, once replacing the
    character and once inserted before it. Two names are one edit apart if and only if they share a
    key. Names sharing a key form a clique, so linking each to the minimum node ID preserves the
    connected components. They differ only at the wildcard, so the alphabet bounds the block size.
    """
    gap = col("gap")
    prefix = left("municipio", floor(gap / 2).cast("int"))
    suffix = substr("municipio", ceil(gap / 2).cast("int") + 1)
    blocking_key = unhex(sha2(concat_ws(":", length(prefix), prefix, suffix), 256))
    return (
        names.repartition(get_shuffle_partitions(names.sparkSession), "node")
        .withColumn("gap", explode(sequence(lit(0), length("municipio") * 2)))
        .select("node", "uf", blocking_key.alias("form"))
        .select("node", F.min("node").over(Window.partitionBy("uf", "form")))
    )
