"""Update token counts incrementally after edits, without re-encoding entire documents.

Each document has a segment tree. A leaf covers a short run of pre-tokens, and every node stores the
character and token counts of its subtree. The leaves affected by an edit are found by character
position, with one character of context on either side, because an edit at a leaf boundary can join
or split words. Only those leaves are re-encoded, and only their ancestors' sums are updated.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, crc32, lit, struct, transform

from fleetcensus.llm.arrays import counts_to_bounds, to_list_array
from fleetcensus.llm.rows import deduplicate_by_key, texts_by_id
from fleetcensus.llm.tokenizing import EncodedBatch, Encoder, Vocabulary
from fleetcensus.llm.words import text_chunks

EDITS_SCHEMA = "array<struct<start: long, end: long, text: string>>"

PRE_TOKENS_PER_LEAF = 32

_TREE_SCHEMA = "doc_id long, n_tokens long, text_crc32 long, char_sums array<int>, token_sums array<int>"


def build_trees(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count the tokens in each ``text`` and build the segment tree used by :func:`apply_edits`.

    Returns ``doc_id``, ``n_tokens``, ``text_crc32`` and the tree as ``char_sums`` and
    ``token_sums``. The result contains no text and can be persisted like any other table.

    Null or empty text has zero tokens. Long texts are not truncated. Rows with a null ``doc_id``
    are dropped, and the rest are deduplicated by ``doc_id``, keeping the maximum text. Empty input
    returns an empty result. Other columns are ignored, regardless of name.
    """

    def build_partition(batches):
        encoder = Encoder(vocabulary.definition)
        for chunk in text_chunks(batches):
            encoded = encoder.encode(chunk["text"])
            prefix_sums = _running_totals(encoded)
            trees = [
                SegmentTree.over(_leaf_counts(prefix_sums, *doc_range))
                for doc_range in pairwise(encoded.bounds)
            ]
            yield pa.record_batch(
                _tree_columns(chunk["doc_id"], chunk["text_crc32"], trees)
            )

    texts = texts_by_id(documents).withColumn("text_crc32", crc32("text"))
    return texts.mapInArrow(build_partition, _TREE_SCHEMA)


def apply_edits(
    trees: DataFrame, document_edits: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Apply edits to documents and update their segment trees.

    ``document_edits`` has ``doc_id``, the original ``text``, and ``edits``: a list of ``start``,
    ``end`` (code point offsets into the original text, end exclusive) and the replacement ``text``.
    Returns one row per document with the columns of :func:`build_trees`, the new ``text`` and
    ``reencoded_chars``.

    Edits are applied by start position, with ties in input order. Positions are clamped to the
    text, and an edit that overlaps an earlier one starts where that one ends. An edit with a null
    start is skipped, a null end is an insertion, and a null replacement is a deletion. A document
    whose tree is missing or was built from different text is fully re-encoded. Null texts, null ids
    and duplicate rows are handled as in :func:`build_trees`.
    """

    def update_partition(batches):
        encoder = Encoder(vocabulary.definition)
        for chunk in text_chunks(batches):
            revisions = [_Revision.of(row) for row in chunk.to_pylist()]
            region_texts = [
                region.text for revision in revisions for region in revision.regions
            ]
            encoded = encoder.encode(pa.array(region_texts, pa.large_string()))
            prefix_sums, ranges = _running_totals(encoded), pairwise(encoded.bounds)
            new_trees = [
                revision.updated_tree(prefix_sums, ranges) for revision in revisions
            ]
            texts = [revision.text for revision in revisions]
            checksums = [zlib.crc32(text.encode()) for text in texts]
            reencoded_chars = [
                sum(len(region.text) for region in revision.regions)
                for revision in revisions
            ]
            columns = _tree_columns(chunk["doc_id"], checksums, new_trees)
            yield pa.record_batch(
                {**columns, "text": texts, "reencoded_chars": reencoded_chars}
            )

    edits = transform(
        "edits", lambda edit: struct(edit["start"], edit["end"], edit["text"])
    )
    updates = document_edits.select(
        col("doc_id").cast("long"),
        coalesce("text", lit("")).alias("text"),
        edits.cast(EDITS_SCHEMA).alias("edits"),
    )
    join_keys = ["doc_id", "text_crc32"]
    existing_trees = trees.select(*join_keys, "char_sums", "token_sums")
    return (
        deduplicate_by_key(updates, "doc_id", "text")
        .withColumn("text_crc32", crc32("text"))
        .join(existing_trees, join_keys, "left")
        .dropDuplicates(join_keys)
        .mapInArrow(
            update_partition, f"{_TREE_SCHEMA}, text string, reencoded_chars long"
        )
    )


@dataclass(frozen=True)
class SegmentTree:
    """Character (row 0) and token (row 1) counts per node. Node n has children 2n and 2n + 1."""

    sums: np.ndarray

    @classmethod
    def over(cls, leaves: np.ndarray) -> "SegmentTree":
        """Build a tree from leaf counts, padding with empty leaves to a power of two."""
        width = 1 << max(leaves.shape[1] - 1, 0).bit_length()
        tree = cls(np.zeros((2, 2 * width), np.int32))
        tree.set_leaves(0, leaves)
        return tree

    @property
    def width(self) -> int:
        """The number of leaves, which is also the node index of the first leaf."""
        return self.sums.shape[1] // 2

    def leaf_at(self, position: int) -> tuple[int, int, int]:
        """Return the index, start and end of the leaf at ``position``, clamped to the text."""
        char_sums, node, start = self.sums[0], 1, 0
        position = min(max(position, 0), int(char_sums[1]) - 1)
        while node < self.width:
            node *= 2
            if position >= start + char_sums[node]:
                start = start + int(char_sums[node])
                node = node + 1
        return node - self.width, start, start + int(char_sums[node])

    def set_leaves(self, first_leaf: int, leaves: np.ndarray) -> None:
        """Overwrite consecutive leaves and recompute their ancestors' sums."""
        low = self.width + first_leaf
        high = low + leaves.shape[1]
        self.sums[:, low:high] = leaves
        while low > 1:
            low, high = low // 2, (high + 1) // 2
            children = self.sums[:, 2 * low : 2 * high]
            self.sums[:, low:high] = children[:, ::2] + children[:, 1::2]


@dataclass
class _Region:
    """Leaves ``first`` to ``last``, their range in the original text, and its replacement text."""

    first: int
    last: int
    start: int
    end: int
    edits: list[tuple[int, int, str]]
    text: str = ""


@dataclass(frozen=True)
class _Revision:
    """A document's previous tree, the regions affected by its edits, and its new text."""

    tree: SegmentTree
    regions: list[_Region]
    text: str

    @classmethod
    def of(cls, row: dict) -> "_Revision":
        old_text, regions = row["text"], []
        if row["char_sums"] is None:
            tree = SegmentTree.over(np.array([[len(old_text)], [0]]))
            regions.append(_Region(0, 0, 0, len(old_text), []))
        else:
            tree = SegmentTree(
                np.array([row["char_sums"], row["token_sums"]], np.int32)
            )
        for edit in _normalize_edits(row["edits"] or [], len(old_text)):
            (first, start, _), (last, _, end) = tree.leaf_at(edit[0] - 1), tree.leaf_at(
                edit[1]
            )
            if not regions or regions[-1].last < first:
                regions.append(_Region(first, last, start, end, []))
            regions[-1].last, regions[-1].end = last, end
            regions[-1].edits.append(edit)
        for region in regions:
            region.text = _splice(old_text, region.start, region.end, region.edits)
        changes = [(region.start, region.end, region.text) for region in regions]
        return cls(tree, regions, _splice(old_text, 0, len(old_text), changes))

    def updated_tree(
        self, prefix_sums: np.ndarray, ranges: Iterator[tuple[int, int]]
    ) -> SegmentTree:
        """Consume one pre-token range per region and distribute it across the region's leaves.

        A region that exceeds the capacity of its leaves is split into more leaves. The tree is
        then rebuilt from the leaf counts, which requires no re-encoding.
        """
        tree, segments, cursor = self.tree, [], 0
        leaves = tree.sums[:, tree.width :]
        for region, (low, high) in zip(self.regions, ranges):
            num_leaves = region.last + 1 - region.first
            if high - low <= 2 * PRE_TOKENS_PER_LEAF * num_leaves:
                leaf_bounds = (
                    low + np.arange(num_leaves + 1) * (high - low) // num_leaves
                )
                tree.set_leaves(region.first, np.diff(prefix_sums[:, leaf_bounds]))
            else:
                segments += [
                    leaves[:, cursor : region.first],
                    _leaf_counts(prefix_sums, low, high),
                ]
                cursor = region.last + 1
        if not segments:
            return tree
        new_leaves = np.concatenate([*segments, leaves[:, cursor:]], axis=1)
        return SegmentTree.over(new_leaves[:, new_leaves[0] > 0])


def _normalize_edits(
    edits: list[dict | None], text_length: int
) -> Iterator[tuple[int, int, str]]:
    valid_edits = [edit for edit in edits if edit and edit["start"] is not None]
    cursor = 0
    for edit in sorted(valid_edits, key=lambda edit: edit["start"]):
        start = min(max(edit["start"], cursor), text_length)
        cursor = min(max(edit["end"] or 0, start), text_length)
        yield start, cursor, edit["text"] or ""


def _splice(text: str, start: int, end: int, edits: list[tuple[int, int, str]]) -> str:
    segments = []
    for edit_start, edit_end, replacement in edits:
        segments += [text[start:edit_start], replacement]
        start = edit_end
    return "".join([*segments, text[start:end]])


def _running_totals(encoded: EncodedBatch) -> np.ndarray:
    return np.stack(
        [
            counts_to_bounds(encoded.char_counts()),
            counts_to_bounds(encoded.token_counts),
        ]
    )


def _leaf_counts(prefix_sums: np.ndarray, low: int, high: int) -> np.ndarray:
    return np.diff(prefix_sums[:, [*range(low, high, PRE_TOKENS_PER_LEAF), high]])


def _tree_columns(doc_ids, checksums, trees: list[SegmentTree]) -> dict:
    bounds = counts_to_bounds(np.array([2 * tree.width for tree in trees]))
    char_sums, token_sums = np.concatenate([tree.sums for tree in trees], axis=1)
    return {
        "doc_id": doc_ids,
        "n_tokens": token_sums[bounds[:-1] + 1].astype(np.int64),
        "text_crc32": checksums,
        "char_sums": to_list_array(char_sums, bounds),
        "token_sums": to_list_array(token_sums, bounds),
    }
