"""Exact Jaccard similarity self-join on word shingles, using set relations to prune work.

Adapts the two techniques of Wang et al., "Leveraging Set Relations in Exact Set Similarity
Join" (VLDB 2017):

- **Index-level skipping.** Each prefix atom's posting list is partitioned into blocks by set size
  and position. A probe is checked against the block header first, and skips the block if even its
  earliest position leaves too few shingles to reach the similarity threshold.
- **Answer-level skipping.** Sets that are likely to be highly similar are grouped into *families*
  of bounded size. Overlaps are computed in full only for a family's pivot, its most central set.
  Overlaps for the other sets are derived from the pivot's and from the few atoms that differ.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from fleetcensus.llm.arrays import enumerate_runs, list_bounds, slice_by_cost
from fleetcensus.llm.rows import texts_by_id
from fleetcensus.llm.shingle_sets import shingle_sets
from fleetcensus.operators.components import component_roots
from fleetcensus.operators.skew import join_lookup, with_group_aggregates
from fleetcensus.workspace import checkpoint

# A home bucket with more sets or atoms than this is split across several families.
FAMILY_SETS = 512
FAMILY_ATOMS = 1 << 18

_CHILDREN_PER_FAMILY = 4
_SIZE_CLASS_RATIO = 1.1
_POSITION_CLASSES = 50
_MATRIX_CELLS = 1 << 21


class SimilarPairs(NamedTuple):
    """All similar pairs in a corpus, with identical sets collapsed into one representative.

    ``pairs`` has ``doc_id`` < ``other_id``, ``overlap`` and ``jaccard`` for representatives.
    ``copies`` maps each exact duplicate's ``doc_id`` to its ``representative``, the smallest id
    with the same set.
    """

    pairs: DataFrame
    copies: DataFrame


def find_similar_pairs(
    documents: DataFrame, width: int = 5, percent: int = 80
) -> SimilarPairs:
    """Find all similar pairs of distinct sets, as defined in :func:`find_duplicate_clusters`."""
    _, duplicates, distinct_sets = _prepare_shingle_sets(
        texts_by_id(documents), width, percent
    )
    families = _group_by_family(distinct_sets)
    unlabelled = distinct_sets.withColumn("label", lit(None).cast("long"))
    candidates = _family_self_pairs(families).union(
        _probe_prefix_index(_build_prefix_index(unlabelled), percent)
    )
    return SimilarPairs(
        _verify(candidates, families, percent, spanning=False), duplicates
    )


def find_duplicate_clusters(
    documents: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Cluster near-duplicate documents, returning ``doc_id``, ``n_shingles`` and ``component_id``.

    A document's shingle set holds its distinct ``width``-word n-grams, with A-Z lower-cased; a
    shorter text is a single shingle. Two documents match if their Jaccard similarity is at least
    ``percent`` / 100. Clusters are the connected components of the match graph, identified by their
    smallest id. A first pass compares each family with itself and one other family. The prefix
    index then yields only pairs that are not yet connected, so the cost of a cluster of near
    duplicates is linear in its size.

    Null and blank texts have no shingles and never match. Long texts are not truncated. Rows with a
    null ``doc_id`` are dropped; rows that share one are deduplicated, keeping the greatest text.
    Empty input returns an empty result. Other columns are ignored, regardless of name.
    """
    texts = texts_by_id(documents)
    sets, duplicates, distinct_sets = _prepare_shingle_sets(texts, width, percent)
    families = _group_by_family(distinct_sets)

    initial_pairs = checkpoint(
        _family_self_pairs(families).union(_pair_families(distinct_sets))
    )
    initial_labels = _label_components(
        _verify(initial_pairs, families, percent, spanning=True)
    )
    labelled = distinct_sets.join(initial_labels, "doc_id", "left")
    new_pairs = _probe_prefix_index(_build_prefix_index(labelled), percent).subtract(
        initial_pairs
    )
    new_edges = _verify(new_pairs, families, percent, spanning=True)
    labels = (
        initial_labels
        if new_edges.isEmpty()
        else _label_components(initial_labels.union(new_edges))
    )

    representative_labels = labels.toDF("representative", "label")
    duplicate_labels = join_lookup(
        duplicates, representative_labels, ["representative"], "left"
    )
    clusters = labels.union(
        duplicate_labels.select("doc_id", coalesce("label", "representative"))
    )
    return (
        texts.select("doc_id")
        .join(sets.select("doc_id", "size"), "doc_id", "left")
        .join(clusters, "doc_id", "left")
        .select(
            "doc_id",
            coalesce("size", lit(0)).alias("n_shingles"),
            coalesce("label", "doc_id").alias("component_id"),
        )
    )


def _prepare_shingle_sets(
    texts: DataFrame, width: int, percent: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all sets, the exact duplicates, and the distinct matchable sets with a ``family``."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive and percent between 1 and 100")
    sets = checkpoint(shingle_sets(texts, width, percent))
    min_id_agg = {"representative": (F.min, "doc_id")}
    matchable = sets.filter(F.size("atoms") > 0)
    matchable = checkpoint(
        with_group_aggregates(
            matchable, ["home", "size", "content"], "doc_id", min_id_agg
        )
    )
    duplicates = matchable.filter("doc_id != representative").select(
        "doc_id", "representative"
    )

    load_agg = {
        "load": (F.sum, greatest(F.size("atoms"), lit(FAMILY_ATOMS // FAMILY_SETS)))
    }
    representatives = matchable.filter("doc_id = representative")
    with_load = with_group_aggregates(representatives, ["home"], "doc_id", load_agg)
    salt = pmod(xxhash64("doc_id"), ceil(col("load") / FAMILY_ATOMS))
    family = struct("load", "home", salt.alias("part")).alias("family")
    distinct_sets = with_load.select(
        family, "doc_id", "size", "atoms", "weights", "remaining"
    )
    return sets, duplicates, checkpoint(distinct_sets)


def _group_by_family(distinct_sets: DataFrame) -> DataFrame:
    member = struct("doc_id", "size", "atoms", "weights")
    return distinct_sets.groupBy("family").agg(collect_list(member).alias("members"))


def _label_components(edges: DataFrame) -> DataFrame:
    """Label each ``doc_id`` in ``edges`` with the smallest id in its connected component."""
    roots = component_roots(edges)
    return roots.union(roots.select("root", "root").distinct()).toDF("doc_id", "label")


def _family_self_pairs(families: DataFrame) -> DataFrame:
    return families.select("family", "family").toDF("light", "heavy")


def _pair_families(distinct_sets: DataFrame) -> DataFrame:
    """Pair each family with one from the highest-load home bucket it shares a prefix atom with.

    That bucket's own families form a tree, and the others are hashed evenly across them, so that
    no single family is paired with a whole cluster.
    """
    prefix_atom = explode(F.slice("atoms", 1, F.size("remaining"))).alias("atom")
    postings = distinct_sets.select("family", prefix_atom).distinct()
    max_part = col("heaviest.part")
    parent_part = max_part - floor(
        (max_part - col("light.part")) / _CHILDREN_PER_FAMILY
    )
    hashed_part = pmod(xxhash64("light"), max_part + 1)
    part = when(col("light.home") == col("heaviest.home"), parent_part).otherwise(
        hashed_part
    )
    return (
        with_group_aggregates(
            postings, ["atom"], "family", {"heaviest": (F.max, "family")}
        )
        .groupBy(col("family").alias("light"))
        .agg(F.max("heaviest").alias("heaviest"))
        .filter("light != heaviest")
        .select("light", col("heaviest").withField("part", part).alias("heavy"))
    )


def _build_prefix_index(labelled: DataFrame) -> DataFrame:
    """Build the inverted prefix index, with one entry per atom, family, label and size class."""
    size_class = floor(log(_SIZE_CLASS_RATIO, "size")).alias("size_class")
    position_class = floor(_POSITION_CLASSES * (1 - col("remaining") / col("size")))
    block = xxhash64("label", "size_class", position_class).alias("block")
    return checkpoint(
        labelled.select("*", posexplode("remaining").alias("place", "from_here"))
        .groupBy(get("atoms", "place").alias("atom"), "family", "label", size_class)
        .agg(
            F.min("size").alias("size"),
            F.max("from_here").cast("long").alias("remaining"),
        )
        .select("atom", block, "family", "label", "size", "remaining")
    )


def _probe_prefix_index(entries: DataFrame, percent: int) -> DataFrame:
    """Find candidate family pairs that may contain a match between different components."""

    def is_candidate(other: str) -> Column:
        max_overlap = least("probe.remaining", f"{other}.remaining")
        total_size = col("probe.size") + col(f"{other}.size")
        is_connected = coalesce(col("probe.label") == col(f"{other}.label"), lit(False))
        return ((100 + percent) * max_overlap >= percent * total_size) & ~is_connected

    entry = struct("family", "label", "size", "remaining")
    header = struct(
        "label", F.min("size").alias("size"), F.max("remaining").alias("remaining")
    )
    headers = entries.groupBy("atom", "block", "label").agg(
        header.alias("header"), F.max("family").alias("heaviest")
    )
    candidate_blocks = (
        entries.select("atom", entry.alias("probe"))
        .join(headers, "atom")
        .filter(is_candidate("header") & (col("probe.family") < col("heaviest")))
    )
    return (
        candidate_blocks.join(
            entries.select("atom", "block", entry.alias("entry")), ["atom", "block"]
        )
        .filter(is_candidate("entry") & (col("probe.family") < col("entry.family")))
        .select(col("probe.family").alias("light"), col("entry.family").alias("heavy"))
        .distinct()
    )


def _verify(
    tiles: DataFrame, families: DataFrame, percent: int, spanning: bool
) -> DataFrame:
    """Find the matches in each family pair. With ``spanning``, reduce them to spanning edges."""

    def verify_batches(batches):
        for batch in batches:
            num_pairs = np.diff(list_bounds(batch["ours"])) * np.diff(
                list_bounds(batch["theirs"])
            )
            for chunk in slice_by_cost(batch, num_pairs, _MATRIX_CELLS):
                family_pairs = zip(
                    _Family.each(chunk["ours"]), _Family.each(chunk["theirs"])
                )
                matches = [
                    _verify_pairs(left, right, percent) for left, right in family_pairs
                ]
                columns = [np.concatenate(column) for column in zip(*matches)]
                if spanning:
                    yield pa.record_batch(
                        _to_star_edges(*columns[:2]), ["doc_id", "other_id"]
                    )
                else:
                    yield pa.record_batch(
                        columns, ["doc_id", "other_id", "overlap", "jaccard"]
                    )

    # Only the lighter family is shuffled once per pair; the heavier one is joined in place.
    joined = tiles.join(families.toDF("light", "theirs"), "light")
    joined = joined.join(families.toDF("heavy", "ours"), "heavy").select(
        "ours", "theirs"
    )
    metric_fields = "" if spanning else ", overlap long, jaccard double"
    # A recomputed task may emit different spanning edges, so checkpoint to keep the result stable.
    return checkpoint(
        joined.mapInArrow(verify_batches, f"doc_id long, other_id long{metric_fields}")
    )


@dataclass(frozen=True)
class _Family:
    """A family's sets as flat arrays. ``member`` is the set index of each atom and weight."""

    doc_id: np.ndarray
    size: np.ndarray
    member: np.ndarray
    atom: np.ndarray
    weight: np.ndarray

    @classmethod
    def each(cls, column: pa.ListArray):
        doc_id, size, atoms, weights = column.flatten().flatten()
        family_bounds = list_bounds(column)
        set_bounds = list_bounds(atoms)
        doc_id, size = doc_id.to_numpy(), size.to_numpy()
        atom = atoms.flatten().to_numpy()
        weight = weights.flatten().to_numpy()
        for start, end in zip(family_bounds, family_bounds[1:]):
            member, _ = enumerate_runs(np.diff(set_bounds[start : end + 1]))
            span = slice(set_bounds[start], set_bounds[end])
            yield cls(
                doc_id[start:end], size[start:end], member, atom[span], weight[span]
            )


def _verify_pairs(
    left: _Family, right: _Family, percent: int
) -> tuple[np.ndarray, ...]:
    overlap = _intersection_sizes(left, right)
    union = left.size[:, None] + right.size - overlap
    matched = 100 * overlap >= percent * union
    if left.doc_id[0] in right.doc_id:
        matched &= left.doc_id[:, None] < right.doc_id
    rows, columns = np.nonzero(matched)
    ids = left.doc_id[rows], right.doc_id[columns]
    return (
        np.minimum(*ids),
        np.maximum(*ids),
        overlap[matched],
        overlap[matched] / union[matched],
    )


def _intersection_sizes(left: _Family, right: _Family) -> np.ndarray:
    """Compute pairwise intersection sizes using a pivot ``P``, the most central set in ``left``.

    With ``^`` the symmetric difference, ``|A & B| = |P & A| + |P & B| - |P| + |(A^P) & (B^P)|``.
    Only the last term depends on both sets, and only on atoms where both differ from the pivot.
    """
    atoms, codes = np.unique(
        np.concatenate([left.atom, right.atom]), return_inverse=True
    )
    num_left = len(left.doc_id)
    left_codes = codes[: len(left.atom)]
    member = np.concatenate([left.member, num_left + right.member])
    weight = np.empty(len(atoms))
    weight[codes] = np.concatenate([left.weight, right.weight])

    centrality = (2 * np.bincount(left_codes)[left_codes] - num_left) * weight[
        left_codes
    ]
    in_pivot = np.zeros(len(atoms), bool)
    in_pivot[
        left_codes[left.member == np.bincount(left.member, centrality).argmax()]
    ] = True
    pivot_overlaps = np.bincount(member, (weight * in_pivot)[codes])
    overlap = (
        pivot_overlaps[:num_left, None]
        + pivot_overlaps[num_left:]
        - weight[in_pivot].sum()
    )

    chunk_size = max(_MATRIX_CELLS // len(pivot_overlaps), 1)
    for start in range(0, len(atoms), chunk_size):
        differs = np.tile(
            in_pivot[start : start + chunk_size], (len(pivot_overlaps), 1)
        )
        in_chunk = (codes >= start) & (codes < start + chunk_size)
        differs[member[in_chunk], codes[in_chunk] - start] ^= True
        shared_idx = np.flatnonzero(
            differs[:num_left].any(0) & differs[num_left:].any(0)
        )
        deltas = differs[:, shared_idx].astype(float)
        overlap += (deltas[:num_left] * weight[start + shared_idx]) @ deltas[
            num_left:
        ].T
    return overlap.astype(np.int64)


def _to_star_edges(left: np.ndarray, right: np.ndarray) -> list[np.ndarray]:
    """Replace the edges with one from each non-root id to the smallest id in its component."""
    ids, nodes = np.unique(np.concatenate([left, right]), return_inverse=True)
    root = np.arange(len(ids))
    endpoints = nodes.reshape(2, -1)
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(root, endpoints.max(0), endpoints.min(0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
    is_child = ids[root] != ids
    return [ids[is_child], ids[root[is_child]]]
