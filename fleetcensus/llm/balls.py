"""Collapse dense clusters of near-identical embeddings into single nodes, with exact link counts.

The members of a *ball* lie within half the threshold angle of its centroid, so they all link to
each other. By the triangle inequality, the radii of two balls and the angle between their centroids
usually determine whether all or none of their members link. Only ambiguous pairs are compared
member by member, in tiles that return counts, so a cluster never explodes into one row per pair.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    explode,
    first,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from fleetcensus.llm.arrays import slice_by_rows
from fleetcensus.llm.vectors import Vectors, to_matrix, l2_normalize
from fleetcensus.operators.skew import join_lookup
from fleetcensus.workspace import checkpoint

CROWD = 16
MEMBERS_PER_TILE = 1024

# Tolerance in radians, well above the rounding error of arccos.
_MARGIN = 1e-6


@dataclass(frozen=True)
class Balls:
    """The ``nodes`` of a graph, and its ``members``: every vector with its ``node`` and ``part``.

    A node has the minimum ``vec_id`` of its members, their centroid as ``embedding``, a ``radius``,
    the sum of their ``copies`` and their number of ``parts``. Most nodes are single vectors.
    """

    nodes: DataFrame
    members: DataFrame
    dimension: int
    threshold: float

    @classmethod
    def gather(cls, vectors: Vectors, threshold: float, seed: int) -> "Balls":
        """Build a ball per dense LSH bucket, using enough bits to separate unrelated vectors."""
        df, num_vectors, dimension = vectors
        num_bits = min(num_vectors.bit_length() + 2, 62)

        @arrow_udf("bucket long, direction array<double>")
        def assign_buckets(embeddings: pa.Array) -> pa.Array:
            unit_vectors = l2_normalize(to_matrix(embeddings, dimension))
            hyperplanes = np.random.default_rng(seed).standard_normal(
                (dimension, num_bits)
            )
            bucket = (unit_vectors @ hyperplanes > 0) @ (1 << np.arange(num_bits))
            list_array = pa.FixedSizeListArray.from_arrays(
                unit_vectors.ravel(), dimension
            )
            columns = [bucket, list_array.cast(pa.list_(pa.float64()))]
            return pa.StructArray.from_arrays(columns, ["bucket", "direction"])

        bucketed = df.withColumn("at", assign_buckets("embedding")).select(
            *df.columns, "at.*"
        )
        mean = vector_to_array(Summarizer.mean(array_to_vector(col("direction"))))
        centroid = mean.cast(df.schema["embedding"].dataType).alias("centre")
        buckets = bucketed.groupBy("bucket").agg(count("*").alias("crowd"), centroid)
        dense_buckets = checkpoint(buckets.filter(col("crowd") >= CROWD))

        ball_members = checkpoint(
            join_lookup(bucketed.drop("direction"), dense_buckets, ["bucket"])
            .withColumn("angle", _angle("embedding", "centre", dimension))
            .filter(col("angle") <= math.acos(threshold) / 2 - _MARGIN)
        )
        balls = checkpoint(
            ball_members.groupBy("bucket").agg(
                F.min("vec_id").alias("node"),
                first("centre").alias("centre"),
                (F.max("angle") + _MARGIN).alias("radius"),
                F.sum("copies").alias("all_copies"),
                ceil(count("*") / MEMBERS_PER_TILE).alias("parts"),
            )
        )
        singletons = df.join(ball_members, "vec_id", "anti")
        nodes = singletons.selectExpr(
            "vec_id", "embedding", "0D AS radius", "copies", "1L AS parts"
        )
        members = join_lookup(
            ball_members, balls.select("bucket", "node", "parts"), ["bucket"]
        ).select(
            *df.columns, "node", pmod(xxhash64("vec_id"), col("parts")).alias("part")
        )
        members = members.union(singletons.select(*df.columns, "vec_id", lit(0)))
        return cls(
            checkpoint(nodes.union(balls.drop("bucket"))), members, dimension, threshold
        )

    def settle(self, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Verify candidate edges, given in both directions, between nodes whose members may link.

        Returns the confirmed node pairs, and each member's ``node`` and ``n_links``.
        """
        left, right = (
            self.nodes.select("vec_id", struct("*").alias(side)) for side in "ab"
        )
        radius_sum = col("a.radius") + col("b.radius")
        max_angle = _angle("a.embedding", "b.embedding", self.dimension) + radius_sum
        pairs = checkpoint(
            edges.join(left, "vec_id")
            .join(right.withColumnRenamed("vec_id", "other"), "other")
            .withColumn(
                "all_link", (radius_sum == 0) | (max_angle <= math.acos(self.threshold))
            )
            .select("vec_id", "other", "all_link", "b.copies", "a.parts", "b.parts")
            .toDF("node", "other", "all_link", "links", "parts", "other_parts")
        )
        fully_linked = pairs.filter("all_link")
        ambiguous = pairs.filter("NOT all_link")
        internal_counts = self.nodes.selectExpr("vec_id AS node", "copies - 1 AS links")
        node_counts = (
            internal_counts.union(fully_linked.select("node", "links"))
            .groupBy("node")
            .agg(F.sum("links"))
        )
        node_counts = checkpoint(node_counts.toDF("node", "links"))
        link_counts = join_lookup(
            self.members.select("vec_id", "node"), node_counts, ["node"]
        )
        linked_pairs = fully_linked.select("node", "other")
        if not ambiguous.isEmpty():
            member_links = checkpoint(self._compare(ambiguous))
            linked_pairs = linked_pairs.union(member_links.select("node", "other"))
            link_counts = link_counts.unionByName(member_links.drop("other"))
        return linked_pairs, link_counts.groupBy("vec_id", "node").agg(
            F.sum("links").alias("n_links")
        )

    def _compare(self, pairs: DataFrame) -> DataFrame:
        """Count the links from each member of ``node`` to the members of ``other``."""
        dimension = self.dimension
        threshold = self.threshold

        def count_links(batches):
            for tile in slice_by_rows(batches, 1):
                left_members = tile["ours"].flatten()
                right_members = tile["theirs"].flatten()
                left = l2_normalize(
                    to_matrix(left_members.field("embedding"), dimension)
                )
                right = l2_normalize(
                    to_matrix(right_members.field("embedding"), dimension)
                )
                link_counts = (left @ right.T >= threshold) @ right_members.field(
                    "copies"
                ).to_numpy()
                linked_indices = np.flatnonzero(link_counts)
                result = tile.select(["node", "other"]).take(
                    np.zeros_like(linked_indices)
                )
                result = result.append_column(
                    "vec_id", left_members.field("vec_id").take(linked_indices)
                )
                yield result.append_column(
                    "links", pa.array(link_counts[linked_indices])
                )

        member = struct("vec_id", "copies", "embedding")
        blocks = self.members.groupBy("node", "part").agg(collect_list(member))
        return (
            pairs.withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
            .withColumn("other_part", explode(sequence(lit(0), col("other_parts") - 1)))
            .join(blocks.toDF("node", "part", "ours"), ["node", "part"])
            .join(blocks.toDF("other", "other_part", "theirs"), ["other", "other_part"])
            .mapInArrow(count_links, "node long, other long, vec_id long, links long")
        )


def cosine_upper_bounds(
    left: np.ndarray, left_radii: np.ndarray, right: np.ndarray, right_radii: np.ndarray
) -> np.ndarray:
    """Upper-bound the cosine between members of normalised nodes; exact for single vectors."""
    cosines = left @ right.T
    if left_radii.any() or right_radii.any():
        radius_sums = left_radii[:, None] + right_radii
        has_radius = radius_sums > 0
        cosines[has_radius] = np.cos(
            np.maximum(
                np.arccos(cosines[has_radius].clip(-1, 1)) - radius_sums[has_radius], 0
            )
        )
    return cosines


def _angle(left_column: str, right_column: str, dimension: int) -> Column:
    @arrow_udf("double")
    def compute_angle(left: pa.Array, right: pa.Array) -> pa.Array:
        cosines = (
            l2_normalize(to_matrix(left, dimension))
            * l2_normalize(to_matrix(right, dimension))
        ).sum(axis=1)
        return pa.array(np.arccos(cosines.clip(-1, 1)))

    return compute_angle(left_column, right_column)
