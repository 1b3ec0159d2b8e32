"""Find near-duplicate embeddings using a nearest-neighbour graph refined by NN-descent.

The method is that of Dong et al., "Efficient K-Nearest Neighbor Graph Construction for Generic
Similarity Measures" (WWW 2011): a neighbour of a neighbour is likely to be a neighbour too.

1. Identical vectors and dense clusters of near-identical ones are collapsed into single nodes (see
   ``balls``). Neighbour lists are seeded from random-hyperplane LSH buckets.
2. A *local join* generates candidate pairs among each vector's neighbours and reverse neighbours,
   and each list keeps the candidates that improve it. Vectors linked to the same minimum id merge
   their neighbourhoods, so a dense group is joined once rather than once per member.
3. A neighbour list that is saturated with links grows beyond its size limit, so no link is dropped.
4. When a pass adds no link, recall is audited by brute force on a sample, which grows until enough
   of its nodes have links. If recall is below target, the graph is reseeded and descent continues.

Neighbourhoods of any size are compared in tiles of bounded size.
"""

import math
import warnings
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from fleetcensus.llm.arrays import list_bounds, slice_by_rows, slice_by_cost
from fleetcensus.llm.balls import Balls, cosine_upper_bounds
from fleetcensus.llm.vectors import (
    Vectors,
    to_matrix,
    l2_normalize,
    filter_valid_vectors,
)
from fleetcensus.operators.components import component_roots
from fleetcensus.operators.skew import join_lookup, with_group_aggregates
from fleetcensus.workspace import checkpoint

TILE_SIDE = 512

_CELLS_PER_BATCH = 1 << 19
_TRUE_LINKS_SCHEMA = pa.schema(
    dict.fromkeys(["vec_id", "copies", "nodes", "vectors"], pa.int64())
)


@dataclass(frozen=True)
class NNDescentConfig:
    """Tuning parameters for the NN-descent search.

    ``neighbours`` is the size of an unsaturated neighbour list. A pair at the threshold shares a
    seed bucket, of about ``seed_bucket`` vectors, with probability ``seed_coverage``. The audit
    samples about ``audit_size`` nodes at a time, until it has that many and ``audit_linked`` of
    them have true links. If fewer nodes have links, it ends up comparing all pairs of nodes.
    """

    neighbours: int = 8
    seed_bucket: int = 256
    seed_coverage: float = 0.99
    target_recall: float = 0.98
    audit_size: int = 2048
    max_passes: int = 20
    seed: int = 0
    audit_linked: int = 256


def find_near_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.9,
    descent: NNDescentConfig = NNDescentConfig(),
) -> DataFrame:
    """Link vectors found to have cosine similarity of at least ``threshold``, in double precision.

    Returns for every ``vec_id`` its ``n_links``, ``component_id`` (the minimum id in its connected
    component), ``kept`` (whether it is that id) and the ``audited_recall`` of the links between
    graph nodes, which is null if there are none to find. Warns if recall is still below the target
    after the last pass.

    An ``embedding`` that is null, zero, non-finite or not of the most common length has no links
    and is kept. Identical vectors all link to each other. Rows with a null id are dropped; for
    duplicate ids, the maximum embedding is used. Empty input returns an empty result. Other
    columns are ignored, regardless of their names.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    vectors, num_vectors, dimension = filter_valid_vectors(embeddings)
    duplicate_aggs = {"original": (F.min, "vec_id"), "copies": (F.sum, lit(1))}
    vectors = checkpoint(
        with_group_aggregates(vectors, ["embedding"], "vec_id", duplicate_aggs)
    )
    deduplicated = vectors.filter("vec_id = original").select(
        "vec_id", "embedding", "copies"
    )
    balls = Balls.gather(
        Vectors(deduplicated, num_vectors, dimension), threshold, descent.seed
    )
    edges, recall = _NNDescent(
        balls.nodes.drop("parts"), num_vectors, dimension, threshold, descent
    ).run()
    links, link_counts = balls.settle(edges)

    component_id = coalesce("root", "node", "vec_id")
    components = join_lookup(link_counts, component_roots(links), ["node"], "left")
    components = checkpoint(components.withColumnRenamed("vec_id", "original"))
    assignments = join_lookup(
        vectors.select("vec_id", "original"), components, ["original"]
    )
    all_ids = embeddings.select(col("vec_id").cast("long")).dropna().distinct()
    return all_ids.join(assignments, "vec_id", "left").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("vec_id")).alias("kept"),
        lit(recall).cast("double").alias("audited_recall"),
    )


@dataclass(frozen=True)
class _NNDescent:
    """NN-descent over edge lists with columns ``vec_id``, ``other``, ``cosine`` and ``is_new``."""

    points: DataFrame
    count: int
    dimension: int
    threshold: float
    descent: NNDescentConfig

    def run(self) -> tuple[DataFrame, float | None]:
        """Return the links in both directions, and their audited recall."""
        is_link = col("cosine") >= self.threshold
        graph = self._merge(self._seeds(0))
        for iteration in range(1, max(self.descent.max_passes, 1) + 1):
            graph = self._merge(self._local_join(graph), graph)
            is_last = iteration >= self.descent.max_passes
            if not is_last and not graph.filter(is_link & col("is_new")).isEmpty():
                continue
            links = checkpoint(
                _symmetrize_edges(graph.filter(is_link)).drop("is_new").distinct()
            )
            recall = self._audit(links, iteration)
            if recall is None or recall >= self.descent.target_recall:
                return links, recall
            if not is_last:
                graph = self._merge(self._seeds(iteration), graph)
        warnings.warn(
            f"the audited recall is only {recall:.3f}; allow more passes", stacklevel=3
        )
        return links, recall

    def _seeds(self, iteration: int) -> DataFrame:
        """Generate seed candidates: each vector's links and nearest neighbours per LSH bucket."""
        descent, dimension = self.descent, self.dimension
        num_bits = max(
            math.ceil(math.log2(max(self.count, 1) / descent.seed_bucket)), 1
        )
        miss_probability = 1 - (1 - math.acos(self.threshold) / math.pi) ** num_bits
        num_tables = math.ceil(
            math.log(1 - descent.seed_coverage) / math.log(max(miss_probability, 1e-9))
        )

        def assign_buckets(batches):
            rng = np.random.default_rng([descent.seed, iteration])
            hyperplanes = rng.standard_normal((dimension, num_tables * num_bits))
            for block in slice_by_rows(batches, TILE_SIDE):
                sign_bits = (
                    l2_normalize(to_matrix(block["embedding"], dimension)) @ hyperplanes
                    > 0
                )
                bucket = sign_bits.reshape(-1, num_tables, num_bits) @ (
                    1 << np.arange(num_bits)
                )
                yield pa.record_batch(
                    {
                        "group": (bucket * num_tables + np.arange(num_tables)).ravel(),
                        "vec_id": np.repeat(block["vec_id"].to_numpy(), num_tables),
                    }
                )

        members = self.points.mapInArrow(assign_buckets, "group long, vec_id long")
        points = self.points.withColumn("worst", lit(-2.0))
        neighbours_per_table = math.ceil(descent.neighbours / num_tables)
        return self._compare(
            members.withColumn("is_new", lit(True)), points, neighbours_per_table
        )

    def _local_join(self, graph: DataFrame) -> DataFrame:
        """Generate candidate pairs among each vector's neighbours and reverse neighbours."""
        min_linked_id = F.min(when(col("cosine") >= self.threshold, col("other")))
        is_full = F.count("*") >= self.descent.neighbours
        neighbour_stats = graph.groupBy("vec_id").agg(
            min_linked_id.alias("least_link"),
            when(is_full, F.min("cosine")).alias("worst"),
        )
        members = (
            _symmetrize_edges(graph)
            .join(neighbour_stats, "vec_id", "left")
            .groupBy(least("vec_id", "least_link"), "other")
            .agg(F.max("is_new"))
            .toDF("group", "vec_id", "is_new")
        )
        points = self.points.join(neighbour_stats, "vec_id", "left").fillna(
            {"worst": -2.0}
        )
        return self._compare(members, points, self.descent.neighbours)

    def _compare(self, members: DataFrame, points: DataFrame, top_k: int) -> DataFrame:
        """Compare the members of each group pairwise, skipping tiles with no new member."""
        dimension = self.dimension
        threshold = self.threshold

        def compare_tiles(batches):
            for batch in batches:
                sizes = np.diff(list_bounds(batch["tile"])).astype(np.int64)
                for chunk in slice_by_cost(
                    batch, sizes * (sizes + dimension), _CELLS_PER_BATCH
                ):
                    yield _generate_candidates(
                        chunk["tile"], dimension, threshold, top_k
                    )

        members = checkpoint(members)
        part_counts = members.groupBy("group").agg(
            ceil(F.count("*") / TILE_SIDE).alias("parts")
        )
        num_parts = coalesce("parts", lit(1))
        member = struct("vec_id", "part", "worst", "radius", "embedding")
        return (
            join_lookup(
                members, checkpoint(part_counts.filter("parts > 1")), ["group"], "left"
            )
            .join(points, "vec_id")
            .withColumn("part", pmod(xxhash64("group", "vec_id"), num_parts))
            .withColumn("facing", explode(sequence(lit(0), num_parts - 1)))
            .groupBy("group", least("part", "facing"), greatest("part", "facing"))
            .agg(collect_list(member).alias("tile"), F.max("is_new").alias("has_new"))
            .filter(col("has_new") & (size("tile") > 1))
            .select(sort_array("tile").alias("tile"))
            .mapInArrow(compare_tiles, "vec_id long, other long, cosine double")
        )

    def _merge(
        self, candidates: DataFrame, graph: DataFrame | None = None
    ) -> DataFrame:
        """Merge in candidates, keeping each vector's nearest neighbours and all of its links."""
        edges = candidates.withColumn("is_new", lit(True))
        if graph is not None:
            edges = edges.union(graph.withColumn("is_new", lit(False)))
        rank = row_number().over(
            Window.partitionBy("vec_id").orderBy(desc("cosine"), "other")
        )
        return checkpoint(
            edges.repartition("vec_id")
            .groupBy("vec_id", "other")
            .agg(F.max("cosine").alias("cosine"), F.min("is_new").alias("is_new"))
            .withColumn("rank", rank)
            .filter(
                (col("rank") <= self.descent.neighbours)
                | (col("cosine") >= self.threshold)
            )
            .drop("rank")
        )

    def _audit(self, links: DataFrame, iteration: int) -> float | None:
        """Estimate mean recall over the sampled nodes that have true links.

        Returns the lower of node-level and vector-level recall. A dense cluster's missed link is
        thus weighted by its copies, and its found links do not mask misses elsewhere.
        """
        ground_truth, sampling_rate = self._audit_sample(iteration)
        if not ground_truth.num_rows:
            return None
        ground_truth = self.points.sparkSession.createDataFrame(ground_truth)
        found_counts = (
            links.join(broadcast(ground_truth), "vec_id", "semi")
            .join(self.points.selectExpr("vec_id AS other", "copies"), "other")
            .groupBy("vec_id")
            .agg(
                F.count("*").alias("found_nodes"),
                F.sum("copies").alias("found_vectors"),
            )
        )
        inclusion_prob = least(col("copies") * sampling_rate, lit(1.0))

        def estimate_recall(level: str, weight: Column) -> Column:
            recall = least(coalesce(f"found_{level}", lit(0)) / col(level), lit(1.0))
            return F.sum(recall * weight / inclusion_prob) / F.sum(
                weight / inclusion_prob
            )

        min_recall = least(
            estimate_recall("nodes", lit(1)), estimate_recall("vectors", col("copies"))
        )
        return (
            ground_truth.join(found_counts, "vec_id", "left").agg(min_recall).first()[0]
        )

    def _audit_sample(self, iteration: int) -> tuple[pa.Table, float]:
        """Return ground-truth link counts for a sample of nodes, and the per-copy sampling rate."""
        descent = self.descent
        id_hash = pmod(xxhash64(lit(descent.seed + iteration), "vec_id"), lit(1 << 53))
        sample_key = id_hash / (1 << 53) / col("copies")
        rate = 0.0
        step = max(descent.audit_size, 1) / max(self.count, 1)
        ground_truth = _TRUE_LINKS_SCHEMA.empty_table()
        num_sampled = 0
        num_linked = 0
        num_nodes = self.points.count()
        while num_sampled < num_nodes and (
            num_sampled < descent.audit_size or num_linked < descent.audit_linked
        ):
            sample = self.points.filter(
                (sample_key >= rate) & (sample_key < rate + step)
            ).toArrow()
            if sample.num_rows:
                ground_truth = pa.concat_tables(
                    [ground_truth, self._true_links(sample)]
                )
            rate = rate + step
            num_sampled = num_sampled + sample.num_rows
            num_linked = ground_truth.num_rows
            # Sample key density never increases with the key, so the next sample stays bounded.
            if 2 * sample.num_rows <= descent.audit_size:
                step *= 2
        return ground_truth, rate if num_sampled < num_nodes else 1.0

    def _true_links(self, sample: pa.Table) -> pa.Table:
        """Count the ``nodes`` and ``vectors`` each sampled node links to; omit unlinked nodes."""
        dimension = self.dimension
        threshold = self.threshold
        ids = sample["vec_id"].to_numpy()
        copies = sample["copies"].to_numpy()
        queries = (
            l2_normalize(to_matrix(sample["embedding"], dimension)),
            sample["radius"].to_numpy(),
        )

        def count_links(batches):
            node_counts, vector_counts = np.zeros((2, len(ids)), np.int64)
            for block in slice_by_rows(batches, TILE_SIDE):
                targets = (
                    l2_normalize(to_matrix(block["embedding"], dimension)),
                    block["radius"].to_numpy(),
                )
                is_link = cosine_upper_bounds(*queries, *targets) >= threshold
                rows, columns = np.nonzero(
                    is_link & (ids[:, None] != block["vec_id"].to_numpy())
                )
                np.add.at(node_counts, rows, 1)
                np.add.at(vector_counts, rows, block["copies"].to_numpy()[columns])
            counts = pa.record_batch(
                [ids, copies, node_counts, vector_counts], schema=_TRUE_LINKS_SCHEMA
            )
            yield counts.filter(node_counts > 0)

        return (
            self.points.mapInArrow(
                count_links, "vec_id long, copies long, nodes long, vectors long"
            )
            .groupBy("vec_id", "copies")
            .agg(F.sum("nodes").alias("nodes"), F.sum("vectors").alias("vectors"))
            .toArrow()
            .cast(_TRUE_LINKS_SCHEMA)
        )


def _symmetrize_edges(graph: DataFrame) -> DataFrame:
    edges = graph.select("vec_id", "other", "is_new")
    return edges.union(edges.select("other", "vec_id", "is_new"))


def _generate_candidates(
    tiles: pa.ListArray, dimension: int, threshold: float, top_k: int
) -> pa.RecordBatch:
    """Return each tile member's ``top_k`` nearest neighbours that improve on its current worst.

    All of its links are also returned, as any of them may be the only edge between two groups.
    """
    *fields, embeddings = tiles.flatten().flatten()
    ids, part, worst_cosine, radius = (field.to_numpy() for field in fields)
    vectors = l2_normalize(to_matrix(embeddings, dimension))
    candidates = []
    for start, end in pairwise(list_bounds(tiles).tolist()):
        tile = slice(start, end)
        cosine = cosine_upper_bounds(
            vectors[tile], radius[tile], vectors[tile], radius[tile]
        )
        np.fill_diagonal(cosine, -np.inf)
        if part[tile].min() != part[tile].max():
            cosine[part[tile, None] == part[tile]] = -np.inf
        is_candidate = cosine > worst_cosine[tile, None]
        is_link = cosine >= threshold
        if end - start > top_k:
            is_candidate &= (
                cosine >= np.partition(cosine, -top_k, axis=1)[:, -top_k, None]
            )
        rows, columns = np.nonzero(is_candidate | is_link)
        candidates.append(
            (ids[start + rows], ids[start + columns], cosine[rows, columns])
        )
    return pa.record_batch(
        list(map(np.concatenate, zip(*candidates))), ["vec_id", "other", "cosine"]
    )
