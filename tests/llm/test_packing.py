import random
from collections import Counter, defaultdict

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetcensus.llm import queries
from fleetcensus.llm.packing import best_fit, pack_documents
from tests.llm.support import generate_words, table, words

ITEMS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "source": pa.string(),
        "cluster": pa.string(),
    }
)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(
            st.integers(1, 12), st.sampled_from([0, 0, 1, 2, 4]), st.integers(0, 3)
        )
    )
)
def test_best_fit_selects_fullest_compatible_bin(pieces):
    bins = defaultdict(list)
    for piece, (assigned_bin, offset) in zip(
        pieces, best_fit(pieces, 12, 2), strict=True
    ):
        length, cluster, source = piece
        candidate_loads = {
            bin_id: sum(other[0] for other in bin_pieces)
            for bin_id, bin_pieces in bins.items()
            if sum(other[0] for other in bin_pieces) + length <= 12
            and not any(cluster and other[1] == cluster for other in bin_pieces)
            and len({source, *(other[2] for other in bin_pieces)}) <= 2
        }
        assert offset == max(candidate_loads.values(), default=0)
        assert (
            candidate_loads[assigned_bin] == offset
            if candidate_loads
            else assigned_bin not in bins
        )
        bins[assigned_bin].append(piece)


def check_bins(pieces, capacity, max_sources):
    """Assert that all packing constraints hold and return the overall bin utilization."""
    bins = defaultdict(list)
    for piece in pieces:
        assert (piece.bin_id is None) == (piece.length == 0)
        if piece.length:
            bins[piece.bin_id].append(piece)
    for bin_pieces in bins.values():
        used = 0
        for piece in sorted(bin_pieces, key=lambda piece: piece.offset):
            assert piece.offset == used
            used += piece.length
        clusters = [piece.cluster for piece in bin_pieces if piece.cluster is not None]
        assert used <= capacity and len(clusters) == len(set(clusters))
        assert len({piece.source for piece in bin_pieces}) <= max_sources
    return sum(piece.length for piece in pieces) / (capacity * len(bins))


def test_packs_each_piece_once_with_skewed_keys_and_edge_cases(spark, monkeypatch):
    monkeypatch.setattr("fleetcensus.llm.packing.PIECES_PER_SHARD", 500)
    rng = random.Random(0)
    rows = [
        (
            n,
            rng.randint(1, 130),
            rng.choice(["hot", "hot", "a", "b", "c", None]),
            cluster,
        )
        for n, cluster in enumerate(["hot", None, "pair"][n % 3] for n in range(1500))
    ]
    rows += [(-1, 25_000, "a", "long"), (-2, 0, "a", None), (-3, None, None, None)]
    rows += (
        [(-4, -9, "", "")] + [(-5, 30, "a", "twice")] * 2 + [(None, 100, "a", None)] * 3
    )
    pieces = pack_documents(table(spark, rows, ITEMS_SCHEMA), 100, 2).collect()
    check_bins(pieces, 100, 2)

    expected = Counter(
        (doc_id, copy, start, min(max(size or 0, 0) - start, 100))
        for (doc_id, size, _, _), copies in Counter(rows).items()
        for copy in range(copies)
        for start in range(0, max(size or 0, 1), 100)
    )
    assert Counter((p.doc_id, p.copy, p.start, p.length) for p in pieces) == expected
    assert Counter(
        pack_documents(table(spark, rows[::-1], ITEMS_SCHEMA, 7), 100, 2).collect()
    ) == Counter(pieces)


def test_bin_utilization_stays_high_with_many_small_sources(spark, monkeypatch):
    monkeypatch.setattr("fleetcensus.llm.packing.PIECES_PER_SHARD", 1000)
    rows = [(n, 10, f"site{n % 2000}" if n % 3 else None, None) for n in range(30_000)]
    pieces = pack_documents(table(spark, rows, ITEMS_SCHEMA), 200, 2).collect()
    assert check_bins(pieces, 200, 2) > 0.9
    assert max(Counter(piece.bin_id >> 32 for piece in pieces).values()) < 2000


def test_handles_empty_input_and_null_source_and_cluster(spark):
    assert pack_documents(table(spark, [], ITEMS_SCHEMA), 100, 2).isEmpty()
    pieces = pack_documents(
        table(spark, [(1, 5, None, None)] * 2, ITEMS_SCHEMA), 10, 1
    ).collect()
    assert check_bins(pieces, 10, 1) == 1


def test_near_duplicates_never_share_a_sequence(spark, tmp_path):
    text, other_text = (
        " ".join(generate_words(seed, 100)) for seed in ("copied", "other")
    )
    near_duplicates = [
        (1, text),
        (2, text.upper()),
        (3, text.replace(" ", "\t ")),
        (4, f"{text} a"),
    ]
    near_duplicates += [(None, f"{text} b"), (5, f"{text} c")]
    rows = [*near_duplicates, (5, other_text), (6, None)]
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    documents_df = table(spark, [(*row, "web") for row in rows], schema, 1)
    documents_df.write.parquet(str(tmp_path / "documents.parquet"))
    pieces = queries.packed_sequences(spark, str(tmp_path)).collect()
    check_bins(pieces, 2048, 4)
    expected = Counter((doc_id, len(words(text))) for doc_id, text in rows)
    assert Counter((piece.doc_id, piece.length) for piece in pieces) == expected
    assert len({piece.bin_id for piece in pieces if piece.length}) == len(
        near_duplicates
    )


def test_sample_is_fully_packed_with_high_utilization(spark, sample, sample_texts):
    pieces = queries.packed_sequences(spark, sample).collect()
    assert check_bins(pieces, 2048, 4) > 0.95
    packed_lengths = Counter()
    for piece in pieces:
        packed_lengths[piece.doc_id] += piece.length
    assert packed_lengths == {
        doc_id: len(words(text)) for doc_id, text in sample_texts.items()
    }
