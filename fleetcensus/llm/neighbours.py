"""Approximate maximum inner product search using a hierarchical k-means tree.

The tree is fitted on a bounded sample and every row is assigned to a leaf. Leaves are stored in
*cells* of bounded size: small leaves share a cell, and a large leaf is hash-partitioned across
several. Each query selects leaves from a priority queue, and blocks of queries are joined to the
cells they probe. The number of leaves to probe is calibrated against brute-force search, so
unclustered data needs more probes instead of losing recall.
"""

import math
from dataclasses import dataclass
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from fleetcensus.llm.arrays import slice_by_rows, run_bounds
from fleetcensus.llm.kmeans_tree import KMeansTree
from fleetcensus.llm.rows import bounded_sample
from fleetcensus.llm.vectors import to_matrix, l2_normalize, filter_valid_vectors
from fleetcensus.workspace import checkpoint

CELL_BYTES = 4 << 20
MAX_CELL_ROWS = 8192
QUERIES_PER_BLOCK = 256

# Floor on the target leaf size, in sample rows, when it is scaled down for a large table.
FINEST_LEAF = 8

_RESULT_SCHEMA = "query_id long, vec_id long, score double, leaf int"
_PROBE_SCHEMA = """
    first_cell long, cells long, query_ids array<long>, queries array<double>,
    visitors array<int>, leaves array<int>
"""
_EXACT_PAIRS = 4096


class Calibration(NamedTuple):
    """The number of leaves to probe per query, and the recall on the calibration queries."""

    leaf_visits: int
    recall: float


@dataclass(frozen=True)
class TreeIndex:
    """Index of valid ``rows`` by leaf, with each leaf's size, first cell and cell count."""

    tree: KMeansTree
    rows: DataFrame
    leaf_sizes: np.ndarray
    first_cell: np.ndarray
    cell_count: np.ndarray

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        branching: int = 16,
        leaf_size: int = 96,
        sample_size: int = 32_768,
        seed: int = 0,
    ) -> "TreeIndex":
        """Index each ``vec_id`` by its ``embedding``, in a tree fitted on ``sample_size`` rows.

        ``leaf_size`` is the target number of rows per leaf in the full table, so the number of
        leaves grows with the table, up to what the sample can support.

        Rows are dropped if the id is null, or if the embedding is null, zero, non-finite or not of
        the most common dimension. Rows that share an id are deduplicated, keeping the greatest
        embedding. Other columns are ignored, regardless of name.
        """
        vectors, count, dimension = filter_valid_vectors(embeddings)
        sample = bounded_sample(vectors, "vec_id", sample_size, seed).toArrow()
        sample_leaf_size = max(
            leaf_size * len(sample) // max(count, 1), min(leaf_size, FINEST_LEAF)
        )
        tree = KMeansTree.fit(
            to_matrix(sample["embedding"], dimension), branching, sample_leaf_size, seed
        )

        def assign_leaves(batches):
            for block in slice_by_rows(batches, _rows_per_cell(dimension)):
                leaves = tree.leaves_of(to_matrix(block["embedding"], dimension))
                yield block.append_column("leaf", pa.array(leaves))

        rows = checkpoint(
            vectors.mapInArrow(assign_leaves, vectors.withColumn("leaf", lit(0)).schema)
        )
        counts = dict(rows.groupBy("leaf").count().collect())
        sizes = np.array(
            [counts.get(leaf, 0) for leaf in range(len(tree.leaf_numbers))]
        )
        return cls(
            tree,
            rows,
            sizes,
            *_assign_leaves_to_cells(sizes, _rows_per_cell(dimension)),
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        target_recall: float = 0.95,
        calibration_size: int = 256,
        seed: int = 1,
    ) -> DataFrame:
        """Find each query's top ``k`` neighbours by inner product, excluding its own id.

        Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score`` (the exact inner product
        in double precision), plus the calibrated ``leaf_visits`` and ``calibrated_recall``. Ties go
        to the smaller id. A query probes extra leaves until it has ``k`` candidates or the index is
        exhausted. Queries are validated like indexed rows. The result is empty if either the index
        or the queries are empty.
        """
        if k < 1:
            raise ValueError("k must be positive")
        valid_queries = filter_valid_vectors(queries, self.tree.centres.shape[1]).rows
        sample = bounded_sample(
            valid_queries, "vec_id", calibration_size, seed
        ).toArrow()
        calibration = self.calibrate(sample, k, target_recall)
        tiles = self._visits(valid_queries, k, calibration.leaf_visits).join(
            self._cells(), "cell"
        )
        candidates = tiles.mapInArrow(
            lambda batches: _search_tiles(batches, k), _RESULT_SCHEMA
        )
        return _global_top_k(candidates, k).select(
            "query_id",
            "rank",
            "vec_id",
            "score",
            lit(calibration.leaf_visits).alias("leaf_visits"),
            lit(calibration.recall).alias("calibrated_recall"),
        )

    def calibrate(self, sample: pa.Table, k: int, target_recall: float) -> Calibration:
        """Increase the number of probed leaves until the sample queries reach ``target_recall``."""
        dimension = self.tree.centres.shape[1]
        ids = sample["vec_id"].to_numpy()
        queries = to_matrix(sample["embedding"], dimension)

        def search_exact(batches):
            for block in slice_by_rows(batches, _rows_per_cell(dimension)):
                rows = _Rows.of(block, dimension)
                yield _local_top_k(queries @ rows.vectors.T, ids, queries, rows, k)

        ground_truth = _global_top_k(
            self.rows.mapInArrow(search_exact, _RESULT_SCHEMA), k
        ).collect()
        if not ground_truth:
            return Calibration(1, 1.0)
        leaf_ranks = {
            query_id: np.argsort(list(self.tree.best_bins(query)))
            for query_id, query in zip(ids.tolist(), l2_normalize(queries))
        }
        required_probes = np.array(
            [leaf_ranks[row.query_id][row.leaf] + 1 for row in ground_truth]
        )
        num_probes = 1
        while (recall := float(np.mean(required_probes <= num_probes))) < min(
            target_recall, 1
        ):
            num_probes = math.ceil(1.05 * num_probes)
        return Calibration(min(num_probes, len(self.first_cell)), recall)

    def _cells(self) -> DataFrame:
        leaves = np.arange(len(self.first_cell), dtype=np.int32)
        layout = pa.table(
            {"leaf": leaves, "first_cell": self.first_cell, "cells": self.cell_count}
        )
        cell = col("first_cell") + pmod(xxhash64("vec_id"), col("cells"))
        row = struct("leaf", "vec_id", "embedding")
        # Safe to broadcast: the layout has one row per leaf, so it is bounded by the sample size.
        return (
            self.rows.join(
                broadcast(self.rows.sparkSession.createDataFrame(layout)), "leaf"
            )
            .groupBy(cell.alias("cell"))
            .agg(sort_array(collect_list(row)).alias("rows"))
        )

    def _visits(self, queries: DataFrame, k: int, num_probes: int) -> DataFrame:
        """Route query blocks to the cells they probe, along with each query's selected leaves."""
        tree = self.tree
        first_cell = self.first_cell
        cell_count = self.cell_count
        sizes = self.leaf_sizes

        def select_leaves(query):
            ranked_leaves = tree.best_bins(query)
            leaves = list(islice(ranked_leaves, num_probes))
            num_candidates = sizes[leaves].sum()
            while (
                num_candidates <= k and (leaf := next(ranked_leaves, None)) is not None
            ):
                leaves.append(leaf)
                num_candidates += sizes[leaf]
            return leaves

        def sort_by_leaf(batch):
            # A cell is read once per block that probes it, so grouping similar queries saves reads.
            query_leaves = tree.leaves_of(
                to_matrix(batch["embedding"], tree.centres.shape[1])
            )
            return batch.take(np.argsort(query_leaves))

        def route_queries(batches):
            for block in slice_by_rows(map(sort_by_leaf, batches), QUERIES_PER_BLOCK):
                ids = block["vec_id"].to_numpy()
                vectors = to_matrix(block["embedding"], tree.centres.shape[1])
                probe_lists = [select_leaves(query) for query in l2_normalize(vectors)]
                leaf_ids = np.concatenate(probe_lists).astype(np.int32)
                order = np.argsort(leaf_ids, kind="stable")
                query_idx = np.repeat(
                    np.arange(len(ids)), [len(leaves) for leaves in probe_lists]
                )
                leaf_ids = leaf_ids[order]
                query_idx = query_idx[order]
                for start, end in pairwise(run_bounds(first_cell[leaf_ids])):
                    unique_idx, local_idx = np.unique(
                        query_idx[start:end], return_inverse=True
                    )
                    yield pa.record_batch(
                        {
                            "first_cell": [first_cell[leaf_ids[start]]],
                            "cells": [cell_count[leaf_ids[start]]],
                            "query_ids": [ids[unique_idx]],
                            "queries": [vectors[unique_idx].ravel()],
                            "visitors": [local_idx.astype(np.int32)],
                            "leaves": [leaf_ids[start:end]],
                        }
                    )

        cells = sequence("first_cell", col("first_cell") + col("cells") - 1)
        return queries.mapInArrow(route_queries, _PROBE_SCHEMA).withColumn(
            "cell", explode(cells)
        )


class _Rows(NamedTuple):
    leaves: np.ndarray
    ids: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, dimension: int) -> "_Rows":
        vectors = to_matrix(batch["embedding"], dimension)
        return cls(batch["leaf"].to_numpy(), batch["vec_id"].to_numpy(), vectors)


def _rows_per_cell(dimension: int) -> int:
    return min(max(CELL_BYTES // (8 * dimension), 1), MAX_CELL_ROWS)


def _assign_leaves_to_cells(
    leaf_sizes: np.ndarray, cell_capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    first_cell = []
    cell_count = []
    total_cells = 0
    remaining_capacity = -1
    for size in leaf_sizes:
        cells_needed = max(-(-size // cell_capacity), 1)
        if size > remaining_capacity:
            total_cells = total_cells + cells_needed
            remaining_capacity = cell_capacity
        remaining_capacity -= size
        first_cell.append(total_cells - cells_needed)
        cell_count.append(cells_needed)
    return np.array(first_cell), np.array(cell_count)


def _search_tiles(batches, k: int):
    for tile in slice_by_rows(batches, 1):
        probe = tile.select(["query_ids", "queries", "visitors", "leaves"])
        ids, queries, query_idx, leaves = (
            column.flatten().to_numpy() for column in probe.columns
        )
        queries = queries.reshape(len(ids), -1)
        rows = _Rows.of(
            pa.RecordBatch.from_struct_array(tile["rows"].flatten()), queries.shape[1]
        )
        scores = np.full((len(ids), len(rows.ids)), -np.inf)
        for start, end in pairwise(run_bounds(leaves)):
            low, high = np.searchsorted(rows.leaves, [leaves[start], leaves[start] + 1])
            active_idx = query_idx[start:end]
            scores[active_idx, low:high] = (
                queries[active_idx] @ rows.vectors[low:high].T
            )
        yield _local_top_k(scores, ids, queries, rows, k)


def _local_top_k(
    scores: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, rows: _Rows, k: int
) -> pa.RecordBatch:
    """Return the top ``k`` rows for each query.

    Matrix multiplication can round identical rows differently, so all candidates above or within
    rounding error of the k-th score are rescored in a fixed summation order before breaking ties.
    """
    scores[query_ids[:, None] == rows.ids] = -np.inf
    kth = max(len(rows.ids) - k, 0)
    tolerance = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(rows.vectors).max()
    threshold = np.partition(scores, kth, axis=1)[:, kth] - tolerance
    query_idx, row_idx = np.nonzero((scores >= threshold[:, None]) & (scores > -np.inf))
    exact_scores = np.empty(len(query_idx))
    for start in range(0, len(query_idx), _EXACT_PAIRS):
        chunk = slice(start, start + _EXACT_PAIRS)
        exact_scores[chunk] = np.cumsum(
            queries[query_idx[chunk]] * rows.vectors[row_idx[chunk]], axis=1
        )[:, -1]
    order = np.lexsort((rows.ids[row_idx], -exact_scores, query_idx))
    top_k = order[np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k]
    return pa.record_batch(
        {
            "query_id": query_ids[query_idx[top_k]],
            "vec_id": rows.ids[row_idx[top_k]],
            "score": exact_scores[top_k],
            "leaf": rows.leaves[row_idx[top_k]],
        }
    )


def _global_top_k(candidates: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return candidates.withColumn("rank", row_number().over(window)).filter(
        col("rank") <= k
    )
